"""Allow or block urls by rules, and where no rule fits by the templates of their paths.

The paths of each host form a tree. Going down it, segments that vary become wildcards:
numbers and long identifiers by their shape, others when they are rare among their
siblings. Branches are merged into the wildcard, too, unless their share of blocked urls
clearly differs from their siblings'. Those without labelled urls have a wildcard of
their own, ``?``, beside labelled ones. A path's branches together are its template; what
lies deeper than the tree belongs to its last branch.

The urls that rules decide are labelled ones, and so are those that people have judged. A template is rejected when its share
of blocked urls among them is high, both as it is and smoothed; it is smoothed towards its
host's share, and that towards even odds. Templates without labelled urls are allowed.

Null urls, and those without ``://``, have an empty host and path. Only one row for each
host and shape of path takes part in building the tree, whatever the number of urls.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.sources.scratch import materialize

#: Levels of the tree.
DEPTH = 6
#: Least share of its siblings' urls that a branch needs to stay apart.
LEAST_SHARE = 0.01
#: Standard errors by which its blocked share must differ from its siblings'.
CLEARLY = 2.0
#: Labelled urls that the smoothing counts as, and the share from which templates are rejected.
STRENGTH, REJECT = 5.0, 0.8
ANY = "*"
#: Stands for all branches without labelled urls; no path holds it.
UNLABELLED = "?"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def path_shape(path: Column) -> Column:
    """The first segments of a path, with numbers and long identifiers as wildcards."""
    segments = F.slice(F.filter(F.split(path, "/"), lambda x: x != ""), 1, DEPTH)
    variable = r"^(\d[\d._-]*(\.\w{1,5})?|[0-9a-fA-F-]{16,}|(?=.*\d)[\w-]{20,})$"
    return F.transform(segments, lambda x: F.when(x.rlike(variable), F.lit(ANY)).otherwise(x))


def _templates(shapes: DataFrame) -> DataFrame:
    """Add the ``template`` of every host and shape; ``n``, ``blocked`` and ``labelled`` count its urls."""
    tree = shapes.withColumn("template", F.lit(""))
    counts = ("n", "blocked", "labelled")
    for level in range(DEPTH):
        rows = tree.withColumn("segment", F.get("shape", F.lit(level)))
        branches = rows.filter("segment is not null").groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in counts])
        whole = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
        rest, others = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
        share = F.col("all_blocked") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / rest))
        differs = (F.col("labelled") > 0) & (rest > 0) & (F.abs(F.col("blocked") / F.col("labelled") - others / rest) > CLEARLY * error)
        apart = (
            branches.join(whole, ["host", "template"])
            .withColumn("unknown", (F.col("labelled") == 0) & (F.col("all_labelled") > 0))
            .filter(F.col("unknown") | (F.col("n") >= LEAST_SHARE * F.col("all_n")) & differs)
            .select("host", "template", "segment", F.when(F.col("unknown"), UNLABELLED).otherwise(F.col("segment")).alias("branch"))
        )
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit(ANY))))
        tree = (
            rows.join(apart, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step))
            .select("host", "shape", *counts, "template")
        )
        tree = materialize(tree, "url-templates")
    return tree


def judge_urls(urls: DataFrame, rules: dict[str, str], url: str = "url", allowed: str | None = None) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits, the ``template`` and the ``verdict``.

    ``rules`` maps each rule, like ``example.org/en/``, to ``allow`` or ``block``. The column
    ``allowed``, if named, holds people's judgements: 1 for allow, 0 for block, anything else for
    none. A rule goes before a url's own judgement, and that before its template.
    """
    found = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    found = found.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules))).withColumn("shape", path_shape(F.col("path")))
    verdicts = [F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()]
    if allowed:
        verdicts.append(F.when(F.col(allowed) == 1, F.lit("allow")).when(F.col(allowed) == 0, F.lit("block")))
    found = found.withColumn("_ruled", F.coalesce(*verdicts, F.lit(None).cast("string")))
    shapes = found.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("_ruled") == "block").alias("blocked"), F.count("_ruled").alias("labelled")
    )
    tree = _templates(materialize(shapes, "url-shapes"))
    by_host = tree.groupBy("host").agg(((F.sum("blocked") + STRENGTH / 2) / (F.sum("labelled") + STRENGTH)).alias("usual"))
    purity = (F.sum("blocked") + STRENGTH * F.first("usual")) / (F.sum("labelled") + STRENGTH)
    own = (F.sum("blocked") > 0) & (F.sum("blocked") >= REJECT * F.sum("labelled"))
    rejected = tree.join(by_host, "host").groupBy("host", "template").agg((own & (purity >= REJECT)).alias("_rejected"))
    judged = tree.join(rejected, ["host", "template"]).select("host", "shape", "template", "_rejected")
    verdict = F.coalesce("_ruled", F.when(F.col("_rejected"), "block").otherwise("allow"))
    return found.join(judged, ["host", "shape"], "left").withColumn("verdict", verdict).drop("shape", "_ruled", "_rejected")
