"""A Spark data source over a paged report API.

``spark.read.format("paged_report")`` reads one or more routes of a paged API
and returns the responses in the landed-pages form ``(page_id, tenant, route,
dt_start, dt_end, page, http_status, fetched_at, body)``, one row per attempt,
so that the loaders work from landed pages whatever their origin.

The driver asks for page 1 of every route (and date slice) to learn
``totalPages``; the remaining pages are split into input partitions and fetched
by executors, so a long report is read in parallel instead of page after page.
Each page is tried up to ``attempts`` times with a growing pause, and every
attempt is returned, failed ones included. A page that fails its last attempt, or
whose body holds no record array, fails the read, so no report is taken for
complete that is not. Routes whose bodies carry no total
(bare arrays) are read by one partition each, paging until the first empty page.

The option ``requests`` reads exactly the pages it lists, spread over executors. The
driver then asks for nothing, and a page that keeps failing gives its failed attempts as
rows. :func:`land_report` reads whole reports that way: page 1 of every request first,
which tells how many there are, then all others. It lands the responses and fails
if a page never succeeded.

The HTTP client is not part of this module: ``fetch`` names an importable callable
``module:function`` that takes a :class:`PageRequest` and returns ``(http_status,
body_text)``. It must be importable on executors. ``renew`` may name another one that
returns an access token for a request. Each worker keeps its token until the API answers
401 or 403; then it renews the token and repeats the request, which is not counted as an
attempt. Credentials and tokens never appear in options, rows or errors.

Options: ``requests``, or ``routes`` (comma-separated), ``tenant``, ``dt_start`` and
``dt_end`` (both or neither; inclusive) and ``slice_days`` (split the window into date
slices read independently); ``fetch``, ``renew``, ``fetch_config`` (text handed to both,
a base URL or a secret's name, say), ``run_id`` (tells the pages of one run from those of
the next), ``pages_per_partition`` (default 8), ``attempts`` (default 3),
``pause_seconds`` (default 2, doubled per retry).
"""

from __future__ import annotations

import hashlib
import importlib
import json
import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeload.sources.pages import PAGES_DDL, REQUEST_COLUMNS, parse_bodies

#: Answers that ask for another access token, and how many fresh ones are tried for one attempt.
TOKEN_REFUSED, FRESH_TOKENS = (401, 403), 2
_TOKENS: dict[tuple, str] = {}


@dataclass(frozen=True)
class PageRequest:
    """One attempt at one page. ``attempt`` counts from 1; ``token`` is set if tokens are used."""

    tenant: str | None
    route: str
    dt_start: str | None
    dt_end: str | None
    page: int = 1
    attempt: int = 1
    config: str | None = None
    token: str | None = None


class PageFailed(RuntimeError):
    """A page that no attempt could get, or one that cannot be part of a paged report."""


def _load_callable(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _slices(start: str | None, end: str | None, days: int) -> list[tuple[str | None, str | None]]:
    if not start or not end:
        return [(None, None)]
    lo, hi = date.fromisoformat(start), date.fromisoformat(end)
    if days <= 0:
        return [(start, end)]
    out = []
    while lo <= hi:
        top = min(hi, lo + timedelta(days=days - 1))
        out.append((lo.isoformat(), top.isoformat()))
        lo = top + timedelta(days=1)
    return out


def _envelope(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None, None
    if isinstance(doc, list):
        return doc, None, None
    if isinstance(doc, dict):
        return doc.get("data"), doc.get("currentPage"), doc.get("totalPages")
    return None, None, None


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of one request; ``last`` None reads to the first empty page."""

    def __init__(self, route, dt_start, dt_end, first, last, first_tries=None, tenant=None):
        self.tenant, self.route, self.dt_start, self.dt_end = tenant, route, dt_start, dt_end
        self.first, self.last = first, last
        # the driver's attempts at page 1, so the page is not fetched twice
        self.first_tries = first_tries


class PagedReportReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.listed = json.loads(options["requests"]) if "requests" in options else None
        self.routes = [r.strip() for r in options.get("routes", "").split(",") if r.strip()]
        self.fetch_path = options["fetch"]
        self.renew_path = options.get("renew")
        self.fetch_config = options.get("fetch_config")
        self.tenant = options.get("tenant")
        self.run_id = options.get("run_id", "")
        self.attempts = int(options.get("attempts", 3))
        self.pause = float(options.get("pause_seconds", 2))
        self.per_partition = int(options.get("pages_per_partition", 8))
        self.windows = _slices(options.get("dt_start"), options.get("dt_end"), int(options.get("slice_days", 0)))

    def _token(self, request: PageRequest, fresh: bool = False) -> str | None:
        if not self.renew_path:
            return None
        key = (self.renew_path, self.fetch_config, request.tenant)
        if fresh or key not in _TOKENS:
            _TOKENS[key] = _load_callable(self.renew_path)(request)
        return _TOKENS[key]

    def _answer(self, request: PageRequest) -> tuple[int, str]:
        """The API's answer to one attempt, with a fresh token where it refuses the old one."""
        fetch = _load_callable(self.fetch_path)
        try:
            status, body = fetch(replace(request, token=self._token(request)))
            for _ in range(FRESH_TOKENS if self.renew_path else 0):
                if int(status) not in TOKEN_REFUSED:
                    break
                status, body = fetch(replace(request, token=self._token(request, fresh=True)))
            return int(status), body
        except Exception as err:  # a transport error counts as a failed attempt
            return 599, json.dumps({"error": type(err).__name__})

    def _attempts(self, tenant, route, page, dt_start, dt_end):
        """All attempts for one page: list of (status, fetched_at, body)."""
        tries = []
        pause = self.pause
        for attempt in range(1, self.attempts + 1):
            status, body = self._answer(PageRequest(tenant, route, dt_start, dt_end, page, attempt, self.fetch_config))
            tries.append((status, datetime.now(timezone.utc), body))
            if status == 200:
                break
            if attempt < self.attempts:
                time.sleep(pause)
                pause *= 2
        return tries

    def _fetch(self, route, page, dt_start, dt_end):
        """Like ``_attempts``, for a page that has to succeed."""
        tries = self._attempts(self.tenant, route, page, dt_start, dt_end)
        status, _, body = tries[-1]
        if status != 200 or not isinstance(_envelope(body)[0], list):
            what = f"status {status}" if status != 200 else "a body without records"
            raise RuntimeError(f"route {route}, page {page} of {dt_start} to {dt_end}: {what} after {len(tries)} attempts")
        return tries

    def _page_id(self, *request, tenant: str | None = None) -> int:
        """An id of its own for every tenant, run, request, page and attempt."""
        name = json.dumps([tenant or self.tenant, self.run_id, *request])
        return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big") >> 1

    def _split(self, first: int, last: int) -> Iterator[tuple[int, int]]:
        for low in range(first, last + 1, self.per_partition):
            yield low, min(last, low + self.per_partition - 1)

    def partitions(self):
        if self.listed is not None:
            return [
                PageRange(r["route"], r["dt_start"], r["dt_end"], low, high, tenant=r["tenant"])
                for r in self.listed
                for low, high in self._split(r["first"], r["last"])
            ]
        parts = []
        for route in self.routes:
            for dt_start, dt_end in self.windows:
                tries = self._fetch(route, 1, dt_start, dt_end)
                _, _, total = _envelope(tries[-1][2])
                if total is None:
                    parts.append(PageRange(route, dt_start, dt_end, 1, None, tries))
                else:
                    for lo, hi in self._split(1, max(int(total), 1)):
                        parts.append(PageRange(route, dt_start, dt_end, lo, hi, tries if lo == 1 else None))
        return parts

    def read(self, partition: PageRange) -> Iterator[tuple]:
        page = partition.first
        while partition.last is None or page <= partition.last:
            if page == 1 and partition.first_tries is not None:
                tries = partition.first_tries
            elif self.listed is not None:
                tries = self._attempts(partition.tenant, partition.route, page, partition.dt_start, partition.dt_end)
            else:
                tries = self._fetch(partition.route, page, partition.dt_start, partition.dt_end)
            for attempt, (status, at, body) in enumerate(tries):
                yield (
                    self._page_id(partition.route, partition.dt_start, partition.dt_end, page, attempt, tenant=partition.tenant),
                    partition.tenant or self.tenant,
                    partition.route,
                    partition.dt_start,
                    partition.dt_end,
                    page,
                    status,
                    at,
                    body,
                )
            if partition.last is None and not _envelope(tries[-1][2])[0]:
                break
            page += 1


class PagedReportSource(DataSource):
    """``format("paged_report")``: responses of a paged report API as landed rows."""

    @classmethod
    def name(cls) -> str:
        return "paged_report"

    def schema(self) -> str:
        return PAGES_DDL

    def reader(self, schema) -> DataSourceReader:
        return PagedReportReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("paged_report")`` available in this session."""
    spark.dataSource.register(PagedReportSource)


def _progress(landed: DataFrame) -> list:
    """Per request, the furthest of the landed pages, the total it gives, and the first page
    that failed or is no page of a report. One row per request reaches the driver."""
    ok = F.col("http_status") == 200
    pages = parse_bodies(landed).groupBy(*REQUEST_COLUMNS, "page").agg(
        F.max(ok).alias("ok"), F.max(F.when(ok, F.col("is_envelope"))).alias("sound"), F.max(F.when(ok, F.col("total_pages"))).alias("total"),
        F.max_by("http_status", "fetched_at").alias("status"), F.count("*").alias("attempts"),
    )
    bad = ~(F.col("ok") & F.coalesce("sound", F.lit(False)))
    return pages.groupBy(*REQUEST_COLUMNS).agg(
        F.max("page").alias("page"), F.max_by("total", "page").alias("total"), F.min(F.when(bad, F.struct("page", "ok", "status", "attempts"))).alias("failed")
    ).collect()


def land_report(spark: SparkSession, requests: list[PageRequest], path: str, **options) -> DataFrame:
    """Read whole reports into a new folder and return the landed responses.

    ``requests`` names each tenant, route and window once. Every one is read from page 1 until
    ``currentPage`` reaches ``totalPages``: first page 1 of all of them at once, then the other
    pages in parallel, and again if the report has grown meanwhile. Raises :class:`PageFailed`,
    naming route and page, if a page never succeeds or its body is not an object with
    ``data``, ``currentPage`` and ``totalPages``; what has arrived stays in the folder.
    """
    register(spark)
    wanted = [{**{c: asdict(r)[c] for c in REQUEST_COLUMNS}, "first": 1, "last": 1} for r in requests]
    turn = 0
    while wanted:
        turn += 1
        # Landed once: the source is live, and reading it again would fetch again.
        part = f"{path}/turn={turn}"
        spark.read.format("paged_report").options(requests=json.dumps(wanted), **options).load().write.parquet(part)
        wanted = []
        for r in _progress(spark.read.schema(PAGES_DDL).parquet(part)):
            if r["failed"]:
                page, ok, status, attempts = r["failed"]
                what = "its body is not a page of a report" if ok else f"status {status} after {attempts} attempts"
                raise PageFailed(f"route {r['route']}, page {page}, tenant {r['tenant']}, {r['dt_start']} to {r['dt_end']}: {what}")
            if r["page"] < r["total"]:
                wanted.append({**{c: r[c] for c in REQUEST_COLUMNS}, "first": r["page"] + 1, "last": r["total"]})
    return spark.read.schema(PAGES_DDL).parquet(*[f"{path}/turn={k}" for k in range(1, turn + 1)]) if turn else spark.createDataFrame([], PAGES_DDL)
