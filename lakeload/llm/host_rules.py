"""Quality rules for documents, with a verdict for each host.

Every document is measured and held to simple rules. Failures are counted by host,
and each host's failure rate is shrunk towards what is usual among all hosts, by a
beta prior fitted to the hosts themselves. A host is rejected when its rate is
surely above the limit; a few bad documents from a small host are not enough.

A null text has no words. A document without a host is judged by its own text
alone. Repeated rows are judged, and counted for their host, once per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import blocks, ngram_hashes, word_hashes
from lakeload.sources.scratch import materialize

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
#: Rejected hosts are broadcast up to this many; beyond, the join shuffles.
BROADCAST_HOSTS = 100_000


def repeated_words(grams: np.ndarray, window: int = WINDOW) -> int:
    """Number of words that lie in a window found twice or more, from the windows' hashes."""
    if len(grams) < 2:
        return 0
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(grams) + window, np.int64)
    starts = np.flatnonzero(np.isin(grams, twice))
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure_texts(texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
    """The values of ``MEASURES`` for each text."""
    for block in blocks(texts):
        hashes, begin = word_hashes(block)
        grams = ngram_hashes(hashes, WINDOW)
        for k, text in enumerate(text or "" for text in block):
            yield (
                int(begin[k + 1] - begin[k]),
                len(text) - sum(text.count(c) for c in WHITE_SPACE),
                sum(text.count(c) for c in SYMBOLS),
                duplicate_lines(text),
                repeated_words(grams[begin[k] : max(begin[k], begin[k + 1] - WINDOW + 1)]),
            )


def _measure(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pd.DataFrame(measure_texts(texts), columns=names, dtype="int64")


def measures(text: Column) -> Column:
    """The measures of a text column as one struct."""
    return F.pandas_udf(_measure, MEASURES)(text)


def fails_base_rules(m: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def fails_any_rule(m: Column) -> Column:
    """The base rules, or text that consists largely of symbols."""
    return fails_base_rules(m) | (m["n_symbols"] > m["n_words"])


def host_rates(measured: DataFrame, host: str = "source", measured_as: str = "measures") -> DataFrame:
    """One row per host: documents, failures, and the mean and standard deviation of
    its shrunk failure rate.

    The prior's mean and strength come from the rates of all hosts by the method of
    moments, after taking off the scatter that counting alone causes.
    """
    hosts = materialize(
        measured.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n"), F.sum(fails_any_rule(F.col(measured_as)).cast("long")).alias("failed")),
        "host-rates",
    )
    rate = F.col("failed") / F.col("n")
    seen = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n")), F.sum("failed") / F.sum("n")).first()
    mean, spread, per_document, overall = (float(x or 0) for x in seen)
    mean = min(max(mean or overall, 1e-3), 1 - 1e-3)
    counting = mean * (1 - mean) * per_document
    strength = min(max(mean * (1 - mean) / max(spread - counting, 1e-6) - 1, 2.0), 1000.0)
    a, total = F.col("failed") + mean * strength, F.col("n") + strength
    return hosts.withColumns({"rate": a / total, "deviation": F.sqrt(a * (total - a) / (total * total * (total + 1)))})


def judge(
    measured: DataFrame, rates: DataFrame, host: str = "source", measured_as: str = "measures", limit: float = 0.5
) -> DataFrame:
    """Add ``base_failed`` and ``kept``: false when the document fails the base rules or
    its host's failure rate lies above ``limit`` by two standard deviations."""
    bad = rates.filter(F.col("rate") - 2 * F.col("deviation") > limit).select(F.col("host").alias("_bad_host"))
    if bad.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        bad = F.broadcast(bad)
    failed = fails_base_rules(F.col(measured_as))
    joined = measured.join(bad, measured[host] == bad["_bad_host"], "left")
    return joined.withColumns({"base_failed": failed, "kept": ~failed & F.col("_bad_host").isNull()}).drop("_bad_host")
