"""Near-duplicate documents: a set-similarity join by chosen paths.

Texts with equal shingle sets are joined first and stand for each other. The
remaining sets are dealt to the nodes of independent random trees: a node
gathers the sets that share two minwise tokens, and sets that are alone in their
node leave the tree at once. Small nodes are compared exhaustively on short
sketches. The sets of a larger node are compared with one of them, and those close
to it stay behind: what is like them is like it as well. The others are branched
again by hashes that the node's own path selects. Two sets with the wanted
similarity meet in a given tree with a probability of at least 0.59, so fifteen
trees miss about two such pairs in a million.

What the trees find are only clusters of likely copies. Their full shingle sets
are then compared exactly. A large cluster is split into blocks: every block
meets a pivot block, and the documents that this leaves outside the cluster's
largest component meet all blocks, which loses no link and keeps the work close
to linear even where most documents are copies of one another. Documents already
known to be connected are not compared again, and only the links of a spanning
tree are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import MinHash, mix, shingle_set, sorted_groups
from quarry.operators.components import connected_components
from quarry.session import materialize
from quarry.sources.tables import load

SIMILARITY = 0.8
SHINGLE_WORDS = 5
TREES = 15
ROOT_TOKENS = 2  # minwise tokens that the sets of a first node share
LEVELS = 3
BRANCHES = 2
NODE_SIZE = 512
# Minwise hashes of a set: one byte of each for the sketch; the first ones, whole, choose the first nodes.
SKETCH = 64
# How far the similarity estimated from a sketch may fall below the true one:
# four standard deviations.
SKETCH_MARGIN = 0.2
# Shingles and documents of one block in the exact comparison.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 4096


def first_nodes(tokens: np.ndarray) -> np.ndarray:
    """The set's first node in each tree, from its minwise tokens."""
    nodes = np.arange(TREES, dtype=np.uint64)
    for token in tokens[: TREES * ROOT_TOKENS].reshape(ROOT_TOKENS, TREES):
        nodes = mix(nodes * np.uint64(0x9E3779B97F4A7C15) + token)
    return nodes.view(np.int64)


def shingle_signatures(documents: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: ``id``, ``n`` distinct shingles, ``same`` (a fingerprint of
    the whole set), ``sketch`` and ``nodes``, its first node in each tree; the last
    three NULL without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = MinHash(SKETCH)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                hashes = least(shingles)
                same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), same, (hashes >> np.uint64(56)).astype(np.uint8).tobytes(), first_nodes(hashes)))
            n, same, sketch, nodes = zip(*rows) if rows else ((),) * 4
            columns = [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(sketch, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n", "same", "sketch", "nodes"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), text_col)
    return rows.mapInArrow(sign, "id long, n long, same binary, sketch binary, nodes array<long>")


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from the first member of each component of ``range(count)`` to its
    others. ``similar(i, others)`` tells which of ``others`` are linked with
    ``i``; it is never asked about members known to be connected."""
    links, left = [], np.arange(count)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        waiting = [first]
        while waiting and len(left):
            linked = similar(waiting.pop(), left)
            found = left[linked].tolist()
            links += [(first, i) for i in found]
            waiting += found
            left = left[~linked]
    return links


def as_links(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])


def sketches(group: pa.Table | pa.RecordBatch, column: str = "sketch") -> np.ndarray:
    return np.frombuffer(b"".join(group[column].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)


def likely_links(sets: DataFrame, similarity: float, node_size: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets (``id``, ``sketch``, ``nodes``)
    which are likely to be similar."""
    enough = (similarity - SKETCH_MARGIN) * SKETCH
    # Differences between sketches add up at most: a set with ``enough`` bytes in common
    # with one that is ``close`` to a third has at least ``loose`` in common with the third.
    close, loose = SKETCH - enough / 3, enough * 2 / 3

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = (sketches(batch) == sketches(batch, "lead_sketch")).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(common, pa.int64())], names=[*batch.schema.names[:5], "common"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches):
            if group.num_rows > 1:
                held = sketches(group)
                links = spanning_links(len(held), lambda i, others: (held[others] == held[i]).sum(axis=1) >= enough)
                if links:
                    yield as_links(group["id"].to_numpy(), links)

    def child(branch: int) -> Column:
        first = TREES * ROOT_TOKENS  # the hashes before this have chosen the first nodes
        place = F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(SKETCH - first)).cast("int") + first + 1
        return F.xxhash64("node", F.lit(branch), F.substr("sketch", place, F.lit(1)))

    together = Window.partitionBy("node")
    nodes, links, small = sets.select(F.explode("nodes").alias("node"), "id"), [], []
    for level in range(1, LEVELS + 1):
        shared = nodes.withColumn("size", F.count(F.lit(1)).over(together)).where(F.col("size") > 1)
        # The smallest id leads: it is often the same in all trees, so links repeat and few are left.
        led = shared.join(sets.select("id", "sketch"), "id").withColumn("lead", F.min("id").over(together))
        led = led.withColumn("lead_sketch", F.min_by("sketch", "id").over(together)).select("node", "id", "sketch", "size", "lead", "lead_sketch")
        led = materialize(led.mapInArrow(match, "node long, id long, sketch binary, size long, lead long, common long"), "nodes")
        small.append(led.where(F.col("size") <= node_size).select("node", "id", "sketch"))
        large = led.where(F.col("size") > node_size)
        if large.isEmpty():
            break
        if level == LEVELS:  # sets that share this many hashes are one cluster
            links.append(large.select(F.col("id").alias("a"), F.col("lead").alias("b")))
            break
        # Looser links are needed only where other sets than the lead stay behind.
        followed = large.where((F.col("common") >= close) & (F.col("id") != F.col("lead"))).select("node").distinct()
        looser = large.where((F.col("common") >= loose) & (F.col("common") < enough)).join(followed, "node", "left_semi")
        for part in (large.where(F.col("common") >= enough), looser):
            links.append(part.select(F.col("id").alias("a"), F.col("lead").alias("b")))
        branches = F.array(*(child(branch) for branch in range(1, BRANCHES + 1)))
        nodes = large.where(F.col("common") < close).select(F.explode(branches).alias("node"), "id")
    ordered = reduce(DataFrame.unionAll, small).repartition("node").sortWithinPartitions("node", "id")
    return reduce(DataFrame.unionAll, links, ordered.mapInArrow(compare, "a long, b long"))


def exact_links(placed: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents within each group
    of ``placed`` (``cluster``, ``part``, ``id``, ``sketch``, ``text``)."""
    percent = round(similarity * 100)
    enough = (similarity - SKETCH_MARGIN) * SKETCH

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys=2):
            ids, held = group["id"].to_numpy(), sketches(group)
            sets = [shingle_set(text.as_py(), width) for text in group["text"]]
            sizes = np.array([len(s) for s in sets])

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                linked = (held[others] == held[i]).sum(axis=1) >= enough
                close = others[linked]
                if len(close):
                    flat = np.concatenate([sets[j] for j in close])
                    at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
                    starts = np.concatenate([[0], np.cumsum(sizes[close])[:-1]])
                    common = np.add.reduceat((sets[i][at] == flat).astype(np.int64), starts)
                    linked[linked] = 100 * common >= percent * (sizes[i] + sizes[close] - common)
                return linked

            if links := spanning_links(len(ids), similar):
                yield as_links(ids, links)

    ordered = placed.select("cluster", "part", "id", "sketch", "text").repartition("cluster", "part")
    return ordered.sortWithinPartitions("cluster", "part", "id").mapInArrow(compare, "a long, b long")


def confirmed_links(
    clusters: DataFrame, texts: DataFrame, width: int, similarity: float, block_shingles: int, block_documents: int
) -> DataFrame:
    """Exact links within ``clusters`` (``id``, ``cluster``, ``n``, ``sketch``),
    compared on the full sets of ``texts`` (``id``, ``text``)."""
    share = F.greatest(F.sum("n") / block_shingles, F.count(F.lit(1)) / block_documents)
    sizes = clusters.groupBy("cluster").agg(F.ceil(share).cast("int").alias("blocks"))
    members = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = materialize(members.join(texts, "id"), "members")
    # Block 0 is the pivot: it goes along with every other block.
    parts = F.when((F.col("block") > 0) | (F.col("blocks") == 1), F.array("block")).otherwise(F.sequence(F.lit(1), F.col("blocks") - 1))
    links = materialize(exact_links(members.withColumn("part", F.explode(parts)), width, similarity), "links")
    split = members.where(F.col("blocks") > 1)
    if split.isEmpty():
        return links

    joined = connected_components(links).withColumnRenamed("node", "id")
    narrow = split.select("id", "cluster", "blocks").join(joined, "id", "left")
    narrow = materialize(narrow.withColumn("component", F.coalesce("component", "id")), "split")
    largest = narrow.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    outside = narrow.join(largest, "cluster").where(F.col("component") != F.col("main")).select("id", "cluster")
    rests = outside.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block_documents).cast("int").alias("rests"))
    rest = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rests")).cast("int")
    outside = materialize(outside.join(rests, "cluster").select("id", rest.alias("rest")), "outside")

    every = split.join(rests, "cluster").join(outside, "id", "left")
    meets = F.sequence(F.lit(0), F.col("rests") - 1)
    own = F.transform(meets, lambda r: r * F.col("blocks") + F.col("block"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.col("rest") * F.col("blocks") + b)
    parts = F.array_distinct(F.concat(own, F.coalesce(others, F.array().cast("array<int>"))))
    return links.unionAll(exact_links(every.withColumn("part", F.explode(parts)), width, similarity))


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    node_size: int = NODE_SIZE,
    block_shingles: int = BLOCK_SHINGLES,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Per document: ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id among the documents it is connected with, itself included.

    Documents are linked if their sets of ``width``-word shingles have at least
    the given Jaccard similarity, in whole per cent. A text with fewer words is
    one shingle; one without words (NULL included) is linked with nothing. Ids
    are integers; rows with a NULL id are linked with nothing either and come
    back with a NULL component. An empty table gives no rows.
    """
    signed = materialize(shingle_signatures(documents, id_col, text_col, width), "signatures")
    equal = signed.where(F.col("same").isNotNull() & F.col("id").isNotNull()).groupBy("same")
    sets = equal.agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes"))
    sets = materialize(sets, "sets")

    likely = connected_components(likely_links(sets.drop("same"), similarity, node_size))
    clusters = sets.select("id", "n", "sketch").join(likely.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = confirmed_links(clusters, texts, width, similarity, block_shingles, block_documents)
    joined = connected_components(links).select(F.col("node").alias("first"), "component")

    firsts = sets.select("same", F.col("id").alias("first"))
    classes = firsts.join(joined, "first", "left").select("same", F.coalesce("component", "first").alias("component_id"))
    return signed.select("id", "n", "same").join(classes, "same", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by two-word shingles;
    ``kept`` marks the one document of each group that stays."""
    found = near_duplicates(load(spark, base_dir, "documents"), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
