"""Landed report pages: choosing responses, following paging, and parsing records.

A report API answers each page request with ``{"data": [...], "currentPage": n,
"totalPages": t}``; some routes answer with a bare array. Responses are landed
as rows ``(page_id, tenant, route, dt_start, dt_end, page, http_status,
fetched_at, body)``; failed attempts precede their retry and a response may be
landed twice. Everything below works on that landed form with DataFrame
operations: bodies are parsed once with ``parse_json`` into a VARIANT, which keeps
numbers at their written decimal value, and records are exploded per page.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import exact_number
from lakeload.specs import TableSpec

PAGE_COLUMNS = ("page_id", "tenant", "route", "dt_start", "dt_end", "page", "http_status", "fetched_at", "body")
# A requested page is one page of one request: tenant, route and window.
REQUEST_COLUMNS = ("tenant", "route", "dt_start", "dt_end")
PAGES_DDL = (
    "page_id bigint, tenant string, route string, dt_start string, dt_end string, page int, "
    "http_status int, fetched_at timestamp, body string"
)


def successful_pages(pages: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """Responses with status 200, each landed page_id once, optionally for some routes."""
    df = pages.where(F.col("http_status") == 200)
    if routes is not None:
        df = df.where(F.col("route").isin(list(routes)))
    return df.dropDuplicates(["page_id"])


def chosen_responses(pages: DataFrame) -> DataFrame:
    """For every requested page with a 200 response, the response to use and the
    number of attempts (distinct page_ids, any status).

    The latest 200 response wins, ties going to the larger page_id. The choice is
    a grouped ``max_by`` on (fetched_at, page_id), so each group is reduced map-side.
    """
    keys = [F.col(c) for c in REQUEST_COLUMNS] + [F.col("page")]
    ids = pages.select(*REQUEST_COLUMNS, "page", "page_id", "http_status", "fetched_at").dropDuplicates(["page_id"])
    ok = F.col("http_status") == 200
    return (
        ids.groupBy(*keys)
        .agg(
            F.max_by(F.when(ok, F.col("page_id")), F.when(ok, F.struct("fetched_at", "page_id"))).alias("page_id"),
            F.count("*").alias("attempts"),
            F.max(ok.cast("int")).alias("_has_ok"),
        )
        .where(F.col("_has_ok") == 1)
        .drop("_has_ok")
    )


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Add the parsed body and its parts: ``records`` (array of VARIANT, from
    ``data`` of an object body or the body itself when it is an array),
    ``current_page``, ``total_pages`` and ``is_envelope``."""
    v = F.try_parse_json(F.col("body"))
    df = pages.withColumn("_v", v)
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    bare = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    return (
        df.withColumn("records", F.coalesce(data, bare))
        .withColumn("current_page", F.try_variant_get(F.col("_v"), "$.currentPage", "bigint"))
        .withColumn("total_pages", F.try_variant_get(F.col("_v"), "$.totalPages", "bigint"))
        .withColumn(
            "is_envelope",
            data.isNotNull() & F.col("current_page").isNotNull() & F.col("total_pages").isNotNull(),
        )
        .drop("_v")
    )


def readable(parsed: DataFrame) -> DataFrame:
    """The parsed pages as they are; one without a record array fails the job.

    A truncated body, repeated keys or a body beyond the size limit of VARIANT would
    otherwise pass for a page without records.
    """
    problem = F.concat(F.lit("page body holds no readable records: page_id="), F.col("page_id").cast("string"))
    return parsed.where(F.when(F.col("records").isNotNull(), F.lit(True)).otherwise(F.raise_error(problem).cast("boolean")))


def explode_records(parsed: DataFrame, keep: Iterable[str] = PAGE_COLUMNS, outer: bool = False) -> DataFrame:
    """One row per record: the page columns asked for, ``ordinal`` (0-based
    position in its page) and ``rec`` (the record as VARIANT).

    With ``outer``, a page without records still gives one row (``rec`` NULL)
    and ``total_pages`` is kept, so page statistics can be taken from the same
    pass over the bodies as the records.
    """
    cols = [c for c in keep if c != "body"]
    if outer:
        cols.append("total_pages")
        gen = F.posexplode_outer("records")
    else:
        gen = F.posexplode("records")
    return parsed.select(*cols, gen.alias("ordinal", "rec")).withColumn("ordinal", F.col("ordinal").cast("int"))


def record_json(rec: Column) -> Column:
    """A record as JSON text; numbers keep their decimal value."""
    return F.to_json(rec)


def pages_in_sequence(parsed: DataFrame, stop: str = "total") -> DataFrame:
    """Keep the pages a sequential reader would have read, per request.

    ``stop='total'``: read from page 1 while the previous page's currentPage is
    below its totalPages; a body without those fields fails the scan.
    ``stop='empty'``: read from page 1 up to, not including, the first page with
    no records. Either way reading stops at the first missing page number, and a bad
    body on a page that is never read does no harm.

    The cut-off page of each request is found with grouped minima over narrow
    page metadata (no window over a whole request). The bodies are then picked by
    ``page_id``, so a request with very many pages is spread over all tasks.
    """
    req = list(REQUEST_COLUMNS)
    page = F.col("page")
    if stop == "total":
        usable, problem = F.col("is_envelope"), "page body is not an object with data, currentPage and totalPages"
        last = F.when(~usable | (F.col("current_page") >= F.col("total_pages")), page)
    elif stop == "empty":
        usable, problem = F.col("records").isNotNull(), "page body holds no record array"
        # the first empty page is not read
        last = F.when(~usable, page).when(F.size("records") == 0, page - 1)
    else:
        raise ValueError("stop must be 'total' or 'empty'")

    meta_cols = [*req, "page"]
    meta = parsed.select("page_id", *meta_cols, last.alias("_last"))
    present = meta.select(*meta_cols).distinct()
    nxt = present.select(*[F.col(c).alias("_n_" + c) for c in req], (F.col("page") - 1).alias("_n_page"))
    with_next = present.join(
        nxt, on=[F.col(c).eqNullSafe(F.col("_n_" + c)) for c in meta_cols], how="left"
    ).select(*meta_cols, F.col("_n_page").isNotNull().alias("_has_next"))
    # a request's last readable page before a gap: the first page whose successor is absent
    gap_limit = with_next.groupBy(*req).agg(
        F.min(F.when(~F.col("_has_next"), F.col("page"))).alias("_gap_last"),
        F.min("page").alias("_first"),
    )
    stop_limit = meta.groupBy(*req).agg(F.min("_last").alias("_stop_last")).select(
        *[F.col(c).alias("_s_" + c) for c in req], "_stop_last"
    )
    limits = gap_limit.join(stop_limit, on=[F.col(c).eqNullSafe(F.col("_s_" + c)) for c in req]).select(
        *[F.col(c).alias("_l_" + c) for c in req],
        F.when(F.col("_first") != 1, F.lit(0))
        .otherwise(F.least(F.col("_gap_last"), F.coalesce(F.col("_stop_last"), F.col("_gap_last"))))
        .alias("_limit"),
    )
    read = (
        meta.join(limits, on=[F.col(c).eqNullSafe(F.col("_l_" + c)) for c in req])
        .where(page <= F.col("_limit"))
        .select("page_id", "_limit")
    )
    # The check names the limit, so it cannot run before the join has dropped unread pages.
    error = F.concat(F.lit(problem + ": page_id="), F.col("page_id").cast("string"))
    sound = F.when(usable & (page <= F.col("_limit")), F.lit(True)).otherwise(F.raise_error(error).cast("boolean"))
    return parsed.join(read, "page_id").where(sound).select(*parsed.columns)


def record_keys(rec: Column) -> Column:
    """The keys of a record object, as an array of text."""
    return F.json_object_keys(F.to_json(rec))


def validate_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Check and convert records against a declared table.

    Adds one column per business column of ``spec`` (converted exactly, NULL when
    the record is refused) and ``reason``: NULL for a valid record, else
    ``missing_key`` when a declared key is absent, ``extra_key`` when an undeclared
    key is present, ``bad_value`` when a non-NULL value does not convert exactly or
    a not-null column is NULL. Numbers may come as JSON numbers or numeric text;
    decimals must fit the column's scale; text columns take JSON strings as they
    are and JSON numbers or booleans by their text.
    """
    declared = spec.business_columns
    # A record that is not an object has no keys at all.
    keys = F.coalesce(record_keys(F.col("rec")), F.array().cast("array<string>"))
    df = records.withColumn("_keys", keys)
    missing = F.size(F.array_except(F.array(*[F.lit(c) for c in declared]), F.col("_keys"))) > 0
    extra = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(c) for c in declared]))) > 0
    converted = []
    oks = []
    for field in spec.business_schema.fields:
        path = "$." + field.name if field.name.isidentifier() else f"$['{field.name}']"
        raw = F.try_variant_get(F.col("rec"), path, "variant")
        text = F.try_variant_get(F.col("rec"), path, "string")
        is_null = raw.isNull() | F.is_variant_null(raw)
        value, ok = exact_number(text, field.dataType)
        ok = is_null | (text.isNotNull() & ok)
        if field.name in spec.not_null:
            ok = ok & ~is_null
        converted.append(F.when(is_null, F.lit(None).cast(field.dataType)).otherwise(value).alias(field.name))
        oks.append(ok)
    all_ok = oks[0]
    for o in oks[1:]:
        all_ok = all_ok & o
    reason = (
        F.when(missing, F.lit("missing_key"))
        .when(extra, F.lit("extra_key"))
        .when(~all_ok, F.lit("bad_value"))
    )
    base = [c for c in records.columns if c != "rec"]
    return df.select(*base, "rec", *converted, reason.alias("reason"))


def route_records(pages: DataFrame, route: str) -> DataFrame:
    """All records of a route's successful responses, one row each, with the
    page columns, ``ordinal`` and ``rec``."""
    parsed = parse_bodies(successful_pages(pages, [route]))
    return explode_records(parsed)


def valid_records(pages: DataFrame, route: str, spec: TableSpec) -> DataFrame:
    """Records of a route checked against its table; see :func:`validate_records`."""
    return validate_records(route_records(pages, route), spec)


def day_date(day: Column) -> Column:
    """The calendar date of a ``day`` text: its first 10 characters."""
    return F.try_to_date(F.substring(day, 1, 10), "yyyy-MM-dd")


def in_window(day: Column, start: Column, end: Column) -> Column:
    """True when the day's date lies within [start, end] (both inclusive)."""
    d = day_date(day)
    return (d >= F.to_date(start)) & (d <= F.to_date(end))

