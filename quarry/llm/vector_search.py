"""Exact top-k search by inner product with KD-trees, one per shard.

Vectors are hashed into shards of bounded size. A task builds the KD-tree of a
shard by median splits, with the tight bounding box of every node, and answers
a block of queries: a query visits nodes best first, by the largest inner
product that a node's box allows, and stops where no box can reach its present
k-th score. Every query first searches its own shard. The k-th score found there
goes along to all other shards, which then return only what can still enter the
result. Queries are a stated set that meets all rows in blocks; nothing is
broadcast or gathered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import sorted_groups
from quarry.session import materialize
from quarry.sources.tables import load

NEIGHBOURS = 20
SHARD_ROWS = 20_000
QUERY_BLOCK = 2_000
LEAF = 256
SCALE = 64
# Integers up to this size are exact in floating point.
EXACT = 2**53
LOWEST = -(2**63)


class KDTree:
    """Rows of a matrix in leaves of at most ``leaf`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors = ids, vectors
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray | None] = []
        low, high, least = [], [], []

        def grow(rows: np.ndarray) -> int:
            node = len(self.children)
            held = vectors[rows]
            low.append(held.min(axis=0))
            high.append(held.max(axis=0))
            least.append(ids[rows].min())
            self.children.append(None)
            self.members.append(rows)
            if len(rows) > leaf:
                widest = int((high[node] - low[node]).argmax()) if vectors.shape[1] else 0
                order = held[:, widest].argsort(kind="stable") if vectors.shape[1] else np.arange(len(rows))
                half = len(rows) // 2  # by position, so equal vectors are split as well
                self.members[node] = None
                self.children[node] = grow(rows[order[:half]]), grow(rows[order[half:]])
            return node

        grow(np.arange(len(ids)))
        self.low, self.high, self.least = np.array(low), np.array(high), np.array(least)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each node (columns) allows each query (rows)."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows that score at least ``floor``,
        ties by id, leaving out the id ``own``."""
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=self.vectors.dtype)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < floor:
                break
            if len(ids) == k and -bound == scores[-1] and self.least[node] > ids[-1]:
                continue
            if self.children[node] is not None:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            rows = self.members[node]
            found = self.vectors[rows] @ query
            good = (found >= floor) & (self.ids[rows] != own)
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[rows[good]]]), np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def search_shards(rows: DataFrame, k: int) -> DataFrame:
    """Best matches inside each group of ``rows`` (``size``, ``shard``,
    ``block``, ``id``, ``vector``, ``is_query``, ``floor``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys=3):
            asks = group["is_query"].to_numpy()
            if not asks.any() or asks.all():
                continue
            ids = group["id"].to_numpy()
            matrix = np.array(group["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
            largest = float(np.abs(matrix.astype(float)).max(initial=0))
            if largest**2 * matrix.shape[1] < EXACT:
                matrix = matrix.astype(float)
            held = np.flatnonzero(~asks)
            held = held[np.unique(ids[held], return_index=True)[1]]
            tree = KDTree(ids[held], matrix[held])
            queries, floors = matrix[asks], group["floor"].to_numpy()[asks]
            bounds = tree.bounds(queries)
            found = [(own, *tree.search(q, own, b, k, f)) for own, q, b, f in zip(ids[asks], queries, bounds, floors)]
            columns = [np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])]
            columns += [np.concatenate([i for _, i, _ in found]), np.concatenate([s for _, _, s in found]).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "id", "score"])

    keys = ["size", "shard", "block"]
    ordered = rows.select(*keys, "id", "vector", "is_query", "floor").repartition(*keys).sortWithinPartitions(*keys, "id", "vector")
    return ordered.mapInArrow(search, "query_id long, id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` holds an integer ``id`` and ``vector``, an array of integers;
    ``is_query`` chooses the query rows. A query never finds its own id. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores rank by
    id, and fewer than ``k`` candidates are all returned. Rows with a NULL id,
    vector or component take no part. Only vectors of one length are compared.
    If an id is repeated, only its smallest vector is kept. Products must fit
    64-bit integers.
    """
    usable = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    base = usable.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("is_query"))
    base = materialize(base.withColumn("size", F.size("vector").cast("long")), "vectors")
    count, asked = base.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-count // shard_rows) or 1, -(-asked // query_block) or 1

    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    rows = base.withColumns({"home": home, "floor": F.lit(LOWEST).cast("long")})
    queries = rows.where("is_query").dropDuplicates(["id"]).withColumn("block", block)
    stored = rows.withColumns({"is_query": F.lit(False), "shard": F.col("home")})
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = search_shards(stored.unionByName(queries.withColumn("shard", F.col("home"))), k)
    if shards > 1:
        found = materialize(found, "home")
        kth = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
        bounded = queries.join(kth, F.col("id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("kth", "floor"))
        away = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
        elsewhere = bounded.drop("kth", "query_id").withColumn("shard", F.explode(away))
        found = found.unionAll(search_shards(stored.unionByName(elsewhere), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, by the inner product of
    components scaled to integers. Vectors with a component that is missing or
    not finite take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = load(spark, base_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
