"""Declared tables, audit columns and the run context.

Table schemas are the lakehouse's declared ones; every loaded table ends with the
four audit columns that say which run wrote a row and for which business date.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The four run stamps carried by every loaded row, in table order.
AUDIT_COLUMNS = (
    "tech_executor_run_id",
    "tech_processor_run_id",
    "tech_processing_datetime",
    "tech_business_datetime",
)
AUDIT_DDL = (
    "tech_executor_run_id string, tech_processor_run_id string, "
    "tech_processing_datetime timestamp, tech_business_datetime timestamp"
)
ORIGINAL_SUFFIX = "_original"
OPERATION_COLUMN = "tech_operation_type"
# A marker column some extracts carry; it holds no data.
MARKER_COLUMN = "_"


def _ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Who loads, when, and for which business date; turned into literal columns.

    ``load_id`` names the history partition of a snapshot load. It is the same on a
    retry of one load and unique otherwise; it defaults to the executor run id.
    """

    executor_run_id: str
    processor_run_id: str
    processing_datetime: str | datetime
    business_datetime: str | datetime | None
    load_id: str | None = None

    @property
    def partition_id(self) -> str:
        return self.load_id or self.executor_run_id

    def processing_ts(self) -> datetime:
        return _ts(self.processing_datetime)

    def stamp_columns(self) -> list[Column]:
        def ts_lit(v):
            if v is None:
                return F.lit(None).cast("timestamp")
            return F.lit(_ts(v).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

        return [
            F.lit(self.executor_run_id).cast("string").alias(AUDIT_COLUMNS[0]),
            F.lit(self.processor_run_id).cast("string").alias(AUDIT_COLUMNS[1]),
            ts_lit(self.processing_datetime).alias(AUDIT_COLUMNS[2]),
            ts_lit(self.business_datetime).alias(AUDIT_COLUMNS[3]),
        ]


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat column DDL such as 'a int, b decimal(38,3)'."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, dtype = ddl[start:i].strip().partition(" ")
            fields.append((name.strip("`"), dtype.strip()))
            start = i + 1
    return fields


@dataclass(frozen=True)
class TableSpec:
    """A declared table: business columns, key, partitioning and not-null columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    audit: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def business_schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def schema(self) -> StructType:
        if not self.audit:
            return self.business_schema
        return StructType.fromDDL(self.ddl + ", " + AUDIT_DDL)

    @property
    def business_columns(self) -> list[str]:
        return [name for name, _ in ddl_fields(self.ddl)]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SELL_OUT = TableSpec(
    "sell_out",
    "day string, buyerid bigint, outletref string, docref string, productid bigint, doctypeid int, "
    "empref string, qty int, sum decimal(38,3)",
    key=("buyerid", "outletref", "docref", "productid", "doctypeid", "empref"),
    partition_by=("day",),
    not_null=("day",),
)
STOCK_LEVELS = TableSpec(
    "stock_levels",
    "day string, buyerid bigint, productid bigint, qty int, sum decimal(38,3), liters decimal(38,2), promoid int",
    key=("day", "buyerid", "productid"),
    partition_by=("day",),
    not_null=("day",),
)
DOC_HEADERS = TableSpec(
    "doc_headers",
    "docref string, buyerid bigint, day string, docno string, doctypeid int, doctypename string",
    key=("docref",),
    partition_by=("day",),
    not_null=("day", "docref"),
)
SALES_REPS = TableSpec(
    "sales_reps",
    "empref string, buyerid bigint, salerepname string, supervisorname string, salereptype string",
    key=("empref",),
    not_null=("empref", "salerepname"),
)
DISTRIBUTORS = TableSpec(
    "distributors",
    "buyerid bigint, buyername string, buyerstoragename string, activity string, country string, "
    "closingdate string, curname string, curnumber string, pricecurnumber string, tmid int, dmid int, "
    "svid int, geoid string, channel string, buyerregion string, balance string, representation string, "
    "tm string, dm string, sv string, region string, city string",
    key=("buyerid",),
    not_null=("buyerid",),
)
OUTLETS = TableSpec(
    "outlets",
    "outletref string, outletuniqueref string, buyerid bigint, outletname string, outletaddress string, "
    "clientname string, custchain string, categoryid int, edrpou string, region string, area string, "
    "city string, categorytt string, chainname string",
    key=("outletref",),
    not_null=("outletref",),
)
PRODUCTS = TableSpec(
    "products",
    "productid bigint, erpcode string, picture string, productname string, productnamefull string, ean string, "
    "category string, subcategory string, brand string, weight decimal(38,2), package string, "
    "sortorder decimal(38,2), units string, vat decimal(38,1), skuba string, shelflife string, "
    "productgroup string, productsubgroup string, qtybox int, qtypack int, qtyset int, brandid int, "
    "volume int, activity string, country string, color string, brandname string",
    key=("productid",),
    not_null=("productid",),
)
OWNER = TableSpec(
    "owner_current",
    "id string, marker string, is_deleted boolean, name string, created_date timestamp, created_by_id string, "
    "last_modified_date timestamp, last_modified_by_id string, system_modstamp timestamp, "
    "last_activity_date string, product_ref string, country string, owner_ref string, direction string, "
    "current_marketing_cycle boolean, division string",
    key=("id",),
    not_null=("id",),
)

LOADED_TABLES = {
    t.name: t for t in (SELL_OUT, STOCK_LEVELS, DOC_HEADERS, SALES_REPS, DISTRIBUTORS, OUTLETS, PRODUCTS, OWNER)
}

# Report routes and the table each one loads.
ROUTE_TABLES = {"sales": SELL_OUT, "stocks": STOCK_LEVELS, "docs": DOC_HEADERS, "emp": SALES_REPS}
DATED_ROUTES = ("sales", "stocks", "docs")

# The earliest day a backfill asks for when its target is empty.
BACKFILL_FLOOR = "2020-01-01"
