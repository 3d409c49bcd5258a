"""Metadata and plain-text records derived from the responses of a web archive.

Records are rows: ``record_id``, ``type``, ``target_uri``, ``date`` (text as in the
archive), ``headers`` (the record's other named fields) and ``content``, for a response
the whole HTTP message. Every response gives a metadata record with its HTTP status and
headers, title and digests. One with readable text also gives a conversion record, the
text of the page. Both name the response by ``WARC-Refers-To`` with its address and date.

Ids of new records follow from the response's id, so a repeated run makes the same ones.
A message without an end of its header has an empty body. A null content counts as empty,
and a response without an id gives records that refer to none. A header that was sent several
times is kept as often. Repeated responses give repeated records with equal ids.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import slices

SCHEMA = "record_id string, type string, target_uri string, date string, headers map<string,string>, content binary"
READABLE = ("text/html", "application/xhtml+xml", "text/plain")
#: Tags end before the next one begins, so that a page without closing brackets takes no longer than another.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*+>|\Z)", re.S | re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|td|th|section|article|nav|footer|header|aside|blockquote|pre|title|form|dd|dt)\b|br|hr)(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>", re.I)
TAG = re.compile(r"<[!/?a-zA-Z](?:(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^<>]*+>)")
TITLE, TITLE_END = re.compile(r"<title[^<>]*+>", re.I), re.compile(r"</title", re.I)
CHUNK = re.compile(rb"\s*+([0-9a-fA-F]++)[^\r\n]*+\r\n")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(content: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers with lower-case names (repeated ones, too), and body of an HTTP message."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in fields], body


def decoded_body(headers: dict[str, str], body: bytes) -> bytes:
    """The body without chunks and compression; as it is where they are damaged."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, end = [], 0
        while (size := CHUNK.match(body, end)) and int(size[1], 16):
            end = size.end() + int(size[1], 16)
            parts.append(body[size.end() : end])
        body = b"".join(parts) or body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompress(body, 47)
        except zlib.error:
            return body
    return body


def page_text(page: str) -> str:
    """All visible text of a page, one line per block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page).replace("\n", " "))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_title(page: str) -> str | None:
    start = TITLE.search(page)
    end = start and TITLE_END.search(page, start.end())
    return html.unescape(page[start.end() : end.start()]) if end else None


def _fields(values: Iterable[tuple[str, str | None]]) -> bytes:
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in values if value).encode()


def derive(record_id: str | None, uri: str | None, date: str | None, headers: dict[str, str], message: bytes) -> Iterator[tuple]:
    """The records derived from one response."""
    status, sent, raw = parse_message(message)
    fields = dict(sent)
    kind = fields.get("content-type", "").partition(";")[0].strip().lower()
    source = {"WARC-Refers-To": record_id, "WARC-Refers-To-Target-URI": uri, "WARC-Refers-To-Date": date}
    text = title = None
    if kind in READABLE:
        body = decoded_body(fields, raw)
        named = CHARSET.search(fields.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
        try:
            page = body.decode(named[1] if named else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        text = page_text(page) if kind != "text/plain" else page
        title = page_title(page)
    kept = {"http-status": status, "title": title, "payload-digest": headers.get("WARC-Payload-Digest") or digest(raw)}
    kept["block-digest"] = headers.get("WARC-Block-Digest") or digest(message)
    contents = [("metadata", "application/warc-fields", _fields([*kept.items(), *((f"http-header-{k}", v) for k, v in sent)]))]
    if text:
        contents.append(("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    for name, content_type, content in contents:
        new = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {record_id} {uri} {date}')}>"
        own = {"Content-Type": content_type, "Content-Length": str(len(content)), "WARC-Block-Digest": digest(content)}
        yield new, name, uri, date, own | {k: v for k, v in source.items() if v}, content


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses among ``records``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for part in slices(frames):
            rows = []
            for record_id, uri, date, headers, content in part.itertuples(index=False):
                rows += derive(record_id, uri, date, dict(headers or {}), bytes(content or b""))
            yield pd.DataFrame(rows, columns=names)

    responses = records.filter(F.col("type") == "response")
    return responses.select("record_id", "target_uri", "date", "headers", "content").mapInPandas(run, SCHEMA)


def to_bytes(record: tuple) -> bytes:
    """One record as it stands in an archive file."""
    record_id, kind, uri, date, headers, content = record
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Target-URI": uri, "WARC-Date": date} | dict(headers)
    return b"WARC/1.1\r\n" + _fields(fields.items()) + b"\r\n" + bytes(content) + b"\r\n\r\n"
