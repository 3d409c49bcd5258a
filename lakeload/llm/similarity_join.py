"""Groups of documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of n-grams reaches a
threshold. The join is exact. Every set is sorted by how common its n-grams are in
the corpus, rarest first; two similar sets then share an n-gram in their first part,
the prefix. Only prefixes are joined. Pairs are dropped early when the sizes differ
too much, when too little of either set follows the shared n-gram, or when sketches of
the sets differ too much. The rest is verified once per pair on the whole sets.

Equal sets are one node from the start. Nodes that share an n-gram are first compared with
a leader, round after round, as long as that joins many of them; nodes already in one
component are never compared again. Each n-gram is finished on its own once few of its nodes are
left apart or leaders no longer help. Nodes that then stay apart from a large component, as
among copies about as similar as the threshold asks, are not compared with all of it, but
with those nodes that differ from its common n-grams in the same way (see ``around_centers``).
So a group of thousands of near copies costs about as many comparisons as it has members,
whatever else the corpus holds. In the end, every pair of nodes from different components that
share a prefix n-gram has been ruled out or compared.

Words are runs of anything but ASCII white space, with A-Z in lower case. A document
with fewer words than n has its whole sequence as one n-gram; one without words links
with nothing. N-grams and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import Versions, small_batches, summed_table, temporary
from lakeload.llm.words import blocks, ngram_hashes, slices, word_hashes
from lakeload.operators.components import connected_components
from lakeload.sources.scratch import materialize

#: Cells of the table that counts n-grams by hash, and of the one that marks sets to verify.
COUNT_BITS, MARK_BITS = 24, 24
#: Counts from here on make no difference to the order of n-grams.
MOST_COUNTED = 255
#: A set's sketch has 2 ** SKETCH_BITS bits.
SKETCH_BITS = 10
#: Leader rounds at most, and the nodes outside an n-gram's largest component that need none.
ROUNDS, FEW = 8, 10
#: Passes in which n-grams are grouped.
PASSES = 4
#: Characters hashed in one go, or one longer text.
BLOCK_CHARS = 1 << 18


def gram_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for block in blocks(texts, BLOCK_CHARS):
        hashes, begin = word_hashes(block, lower=True)
        grams = ngram_hashes(hashes, n)
        for start, stop in zip(begin, begin[1:]):
            if stop - start >= n:
                yield np.unique(grams[start : stop - n + 1])
            else:
                yield ngram_hashes(hashes[start:stop], int(stop - start)) if stop > start else hashes[:0]


def set_hash(grams: np.ndarray) -> np.ndarray:
    """One hash for a whole set, as a signed number."""
    return (ngram_hashes(np.array([len(grams), grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(grams)], np.uint64), 3)).view(np.int64)[0]


def set_sketch(grams: np.ndarray) -> np.ndarray:
    """For every range of hashes, whether the set has an odd number there, as bits of long numbers.

    Two sketches differ in at most as many bits as there are n-grams in only one of the sets.
    """
    counts = np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _count_table(docs: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur in the corpus, by the first bits of their hash."""

    def tabulate(frames: Iterator[pd.DataFrame]) -> np.ndarray | None:
        table = None
        for frame in frames:
            for grams in _joined(gram_sets(frame["text"], n)):
                table = np.zeros(1 << COUNT_BITS, np.uint8) if table is None else table
                cells, counts = np.unique((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), return_counts=True)
                table[cells] = np.minimum(table[cells] + counts, MOST_COUNTED)
        return table

    return summed_table(docs, tabulate, 1 << COUNT_BITS, most=MOST_COUNTED)


def _joined(arrays: Iterator[np.ndarray], size: int = 1 << 18) -> Iterator[np.ndarray]:
    """The arrays end to end, in pieces of about ``size`` values."""
    held, count = [], 0
    for array in arrays:
        held.append(array)
        count += len(array)
        if count >= size:
            yield np.concatenate(held)
            held, count = [], 0
    if held:
        yield np.concatenate(held)


def prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``node`` (hash of the set), ``size``, ``sketch`` and the set's rarest n-grams,
    by rarity."""
    counts = _count_table(docs, n)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            nodes, sizes, sketches, firsts = [], [], [], []
            for grams in gram_sets(frame["text"], n):
                size = len(grams)
                needed = (percent * size + 99) // 100
                order = np.argsort(counts[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                nodes.append(set_hash(grams) if size else 0)
                sizes.append(size)
                sketches.append(set_sketch(grams))
                firsts.append(grams[order[: size - needed + 1]].view(np.int64))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "node": nodes, "size": sizes, "sketch": sketches, "prefix": firsts})

    return docs.mapInPandas(describe, f"doc_id {dict(docs.dtypes)['doc_id']}, node long, size int, sketch array<long>, prefix array<long>")


def whole_sets(docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``node`` and its ``grams`` for the given nodes; ``holder`` names a document of each.

    The holders are marked in a bitmap of fixed size, so that hardly any other text is
    read again or its set shuffled; the join then leaves exactly the nodes.
    """

    def marked(df: DataFrame, holder: Column, *kept: str) -> DataFrame:
        placed = df.withColumn("_place", F.shiftrightunsigned(holder, 64 - MARK_BITS))
        return placed.select(*kept, F.shiftright("_place", 6).alias("word"), F.expr("shiftleft(1L, cast(_place % 64 as int))").alias("bit"))

    # At most 2 ** (MARK_BITS - 6) rows.
    marks = marked(nodes, F.col("holder")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    held = marked(docs, F.xxhash64("doc_id"), "text").join(F.broadcast(marks), "word").filter(F.col("bits").bitwiseAND(F.col("bit")) != 0)

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            found = {set_hash(grams): grams.view(np.int64) for grams in gram_sets(frame["text"], n) if len(grams)}
            yield pd.DataFrame({"node": list(found), "grams": list(found.values())})

    sets = held.select("text").mapInPandas(collect, "node long, grams array<long>")
    return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= percent * (a + b)


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that share a prefix n-gram and pass the
    filters on size and position.

    ``place`` is the n-gram's in a list of ``length``: the whole set, or its differences
    from a set that is the same for both nodes.
    """
    a = left.select("gram", *[F.col(c).alias(f"a_{c}") for c in ("node", "size", "length", "place", "component")])
    b = right.select("gram", *[F.col(c).alias(f"b_{c}") for c in ("node", "size", "length", "place", "component")])
    sizes = (F.col("a_size"), F.col("b_size"))
    # The lists share no more than this if the n-gram is the first that they share.
    rest = F.least(F.col("a_length") - F.col("a_place"), F.col("b_length") - F.col("b_place"))
    differing = F.col("a_length") + F.col("b_length") - 2 * rest
    near = (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing * (100 + percent) <= (100 - percent) * (sizes[0] + sizes[1]))
    return (
        a.join(b, (a["gram"] == b["gram"]) & (F.col("a_component") != F.col("b_component")) & near)
        .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
        .distinct()
    )


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Sets are made only for pairs that may be: at least as many n-grams as bits of the
    sketches differ are in one set only, and half of the rest at most is shared.
    """

    def sides(left: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            left = left.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        return left

    differing = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    sizes = (F.col("a_size"), F.col("b_size"))
    near = sides(pairs, sketches, "size", "sketch").filter(_similar((sizes[0] + sizes[1] - differing) / 2, *sizes, percent))
    near = materialize(near.select("a", "b"), "near-pairs")
    nodes = sketches.select("node", "holder").join(near.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    with temporary(whole_sets(docs, nodes, n), "gram-sets") as sets:
        similar = sides(near, sets, "grams").filter(_similar(overlap, F.size("a_grams"), F.size("b_grams"), percent))
        return materialize(similar.select("a", "b"), "verified")


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that the links between nodes connect."""
    between = links.join(labels.select(F.col("node").alias("a"), F.col("component").alias("from")), "a").join(
        labels.select(F.col("node").alias("b"), F.col("component").alias("to")), "b"
    )
    merged = connected_components(between.select(F.col("from").alias("a"), F.col("to").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    return labels.join(merged, "component", "left").select("node", F.coalesce("_into", "component").alias("component"))


def shared_grams(members: DataFrame) -> DataFrame:
    """``gram``, ``node``, ``size`` and ``place`` for prefix n-grams found in two or more nodes.

    Most n-grams are in one node only, and all of them have to be shuffled to find that
    out. They are taken in passes by their hash, so that only one pass's shuffle files exist at
    a time.
    """
    rows = members.filter("size > 0").select("node", "size", F.posexplode("prefix").alias("place", "gram"))
    found = None
    for turn in range(PASSES):
        some = rows.filter(F.pmod("gram", F.lit(PASSES)) == turn)
        nodes = some.groupBy("gram").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).filter("least < greatest")
        some = materialize(some.join(nodes.select("gram"), "gram").dropDuplicates(["gram", "node"]), "shared-grams")
        found = some if found is None else found.unionByName(some)
    return found


def around_centers(crowd: DataFrame, sketches: DataFrame, docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links between nodes that share an n-gram with the component ``main``, and the
    other pairs of them that may be similar.

    A component's center is the set of n-grams that most of its nodes have. Two nodes differ
    in what sets either of them apart from the center, less twice what does so for both. Nodes
    close enough to it are similar to the closest one for certain. Any other node must share
    differences with every node that it is similar to, so only such nodes meet. Of the lists
    of differences again only the first part is needed.
    """
    members = crowd.select("main", "node", "component").distinct()
    nodes = sketches.select("node", "holder").join(members.select("node").distinct(), "node", "left_semi")
    with temporary(whole_sets(docs, nodes, n), "gram-sets") as sets:
        inside = members.filter("component = main")
        common = inside.join(sets, "node").select("main", F.explode("grams").alias("gram")).groupBy("main", "gram").count()
        common = common.join(inside.groupBy("main").agg(F.count("*").alias("nodes")), "main").filter("2 * count > nodes")
        centers = common.groupBy("main").agg(F.sort_array(F.collect_list(F.struct("count", "gram")), asc=False)["gram"].alias("center"))
        centers = materialize(centers, "centers")
        # Rare differences come first: what the center lacks, then what fewest nodes lack.
        center = F.coalesce("center", F.array().cast("array<long>"))
        differences = F.concat(F.array_except("grams", center), F.array_except(center, "grams"))
        apart = members.join(sets, "node").join(centers, "main", "left")
        apart = materialize(apart.select("main", "node", "component", F.size("grams").alias("size"), differences.alias("differences")), "differences")

    # Two nodes are similar when their slacks and ``each`` of their shared differences add up to 0 or more.
    each = 2 * (100 + percent)
    apart = apart.withColumn("length", F.size("differences"))
    apart = apart.withColumn("slack", (100 - percent) * F.col("size") - (100 + percent) * F.col("length"))
    apart = apart.join(apart.groupBy("main").agg(F.max(F.struct("slack", "node", "component")).alias("closest")), "main")
    most, certain, among = F.col("closest.slack"), F.col("slack") + F.col("closest.slack") >= 0, F.col("component") == F.col("closest.component")
    links = apart.filter(certain & ~among).select(F.col("closest.node").alias("a"), F.col("node").alias("b"))

    # Nodes in the closest one's component are only compared with those that are not.
    shared = F.when(certain | among, F.floor((most - F.col("slack")) / each) + 1).otherwise(F.ceil((-F.col("slack") - most) / each))
    first = F.slice("differences", F.lit(1), F.greatest(F.lit(0), F.col("length") - shared + 1).cast("int"))
    component = F.when(certain, F.col("closest.component")).otherwise(F.col("component")).alias("component")
    rows = apart.select("main", "node", component, F.col("closest.component").alias("joined"), "size", "length", F.posexplode(first).alias("place", "difference"))
    rows = rows.withColumn("gram", F.xxhash64("main", "difference"))
    return links, _candidates(rows.filter("component <> joined"), rows, percent)


def link_components(rows: DataFrame, sketches: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for every node of ``rows``, the shared prefix n-grams."""
    shared, labelled, opened, compared = map(Versions, ("open-rows", "node-labels", "open-grams", "pairs"))
    rows = rows.withColumn("length", F.col("size")).withColumn("before", F.lit(None).cast("long"))
    labels = labelled.replace(rows.select("node").distinct().withColumn("component", F.col("node")))
    for turn in range(ROUNDS + 1):
        placed = rows.join(labels, "node")
        parts = placed.groupBy("gram", "component").agg(
            F.count("*").alias("n"), F.min(F.struct(F.xxhash64(F.lit(turn), "node"), "node")).alias("lead"), F.max("before").alias("before")
        )
        grams = parts.groupBy("gram").agg(
            F.sum("n").alias("n"),
            F.count("*").alias("parts"),
            F.max(F.struct("n", "component")).alias("main"),
            F.min("lead")["node"].alias("leader"),
            F.max("before").alias("before"),
        )
        # An n-gram whose nodes are all in one component has nothing left to compare.
        apart = F.col("n") - F.col("main.n")
        left = apart * F.col("n")
        # Leaders help as long as each round takes away a fifth of what is left to compare. In the
        # first round every n-gram has one: it joins most copies, whose rarer n-grams then need nothing.
        few = F.lit(turn > 0) & (apart <= FEW)
        stuck = F.coalesce(left > 0.8 * F.col("before"), F.lit(False)) | F.lit(turn == ROUNDS)
        # Around a large component, nodes are compared by their differences from its center.
        way = F.when(few, "all").when(stuck & (5 * F.col("main.n") >= F.col("n")), "center").when(stuck, "all").otherwise("leader")
        grams = grams.filter("parts > 1").select("gram", F.col("main.component").alias("main"), "leader", left.alias("left"), way.alias("way"))
        grams = opened.replace(grams)
        if grams.isEmpty():
            break
        rest = placed.drop("before").join(grams, "gram")
        # In the end, any two components meet through a node outside the n-gram's largest one.
        outside = (F.col("way") == "all") & (F.col("component") != F.col("main"))
        pairs = _candidates(rest.filter(F.when(F.col("way") == "leader", F.col("node") == F.col("leader")).otherwise(outside)), rest, percent)
        links = []
        if not grams.filter("way = 'center'").isEmpty():
            certain, others = around_centers(rest.filter("way = 'center'"), sketches, docs, n, percent)
            links.append(certain)
            pairs = pairs.union(others).distinct()
        pairs = compared.replace(pairs)
        if not pairs.isEmpty():
            links.append(_verified(pairs, sketches, docs, n, percent))
        if links:
            labels = labelled.replace(_relabel(labels, reduce(DataFrame.union, links)))
        rows = shared.replace(rows.drop("before").join(grams.filter("way = 'leader'").select("gram", F.col("left").alias("before")), "gram"))
    return labels


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached by links.

    Documents without words keep their own id. Null ids are passed over when the smallest
    is sought; a group with null ids only has none.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with small_batches(docs.sparkSession):
        with temporary(prefixes(docs, n, percent), "prefixes") as described:
            members = materialize(described.select("doc_id", "node", "size"), "set-sizes")
            rows = shared_grams(described)
            sketches = described.select("node", "size", "sketch", F.xxhash64("doc_id").alias("holder")).join(rows.select("node").distinct(), "node", "left_semi")
            sketches = materialize(sketches.dropDuplicates(["node"]), "sketches")
        labels = link_components(rows, sketches, docs, n, percent)
    firsts = members.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = firsts.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_node = named.join(names, "component").select("node", "component_id")
    joined = members.select("doc_id", "node", "size").join(by_node, "node", "left")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("size").cast("long").alias("n_shingles"), own.alias("component_id"))
