"""Benchmark items inside training documents: containment search by minwise
hashes, partitioned by size.

A short item and a long document have almost no Jaccard similarity, even if the
document holds the whole item. So items are partitioned into classes by their
number of shingles, and for each class a document is read in overlapping
windows twice as long as the class's largest item. A passage then lies wholly
in one window and makes up a fair part of it, and the two share a minwise hash
with near certainty. Every pair found that way is verified by the exact share of
the item's shingles that the whole document holds.

Documents are read once per block of items and never shuffled. A block of items
is the only broadcast data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shingles import MinHash, shingle_hashes, text_words, word_hashes
from quarry.sources.tables import load

CONTAINMENT = 0.8
SHINGLE_WORDS = 5
# A window shares at least 19 % of its union with an item that it holds to the
# wanted degree, so all of 64 hashes differ about once in a million cases.
HASHES = 64
# Items searched for in one pass over the documents; more items take more passes.
ITEM_BLOCK = 20_000
SLICE = 1 << 15
PUNCTUATION = re.compile(r"[!-/:-@\[-`{-~]+")


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without regard to case and ASCII punctuation."""
    return word_hashes(text_words(PUNCTUATION.sub(" ", text) if text else None))


class ItemIndex:
    """Benchmark items by shingle width and size class."""

    def __init__(self, items: list[tuple[object, str | None]], width: int, hashes: int = HASHES):
        self.least = MinHash(hashes)
        self.items: list[tuple[object, np.ndarray]] = []
        tokens: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
        for key, text in items:
            words = plain_words(text)
            if len(words):
                shingles = np.unique(shingle_hashes(words, width))
                size = 1 << int(len(shingles) - 1).bit_length()  # the next power of two
                tokens.setdefault((min(width, len(words)), size), []).append((self.least(shingles), len(self.items)))
                self.items.append((key, shingles))
        self.classes = {}
        for group, members in tokens.items():
            values = np.concatenate([t for t, _ in members])
            owners = np.repeat([i for _, i in members], hashes)
            order = np.argsort(values, kind="stable")
            # A small table of first bits spares most windows the search.
            known = np.zeros(1 << 20, dtype=bool)
            known[values >> np.uint64(44)] = True
            self.classes[group] = values[order], owners[order], known

    def candidates(self, shingles: np.ndarray, size: int, values: np.ndarray, owners: np.ndarray, known: np.ndarray) -> set[int]:
        """Items of one class that share a minwise hash with a window."""
        # SLICE is a multiple of every class up to its own size, so blocks never straddle a cut.
        cut = max(SLICE, size)
        blocks = [self.least.per_block(shingles[i : i + cut], size) for i in range(0, len(shingles), cut)]
        least = np.concatenate(blocks, axis=1)
        windows = np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least
        found = self.least.tokens(windows).ravel()
        found = found[known[found >> np.uint64(44)]]
        first = np.searchsorted(values, found)
        hits = np.unique(found[values[np.minimum(first, len(values) - 1)] == found])
        return {int(i) for hit in hits for i in owners[np.searchsorted(values, hit) : np.searchsorted(values, hit, side="right")]}

    def search(self, text: str | None, containment: float) -> list[tuple[object, int, int]]:
        """``(item, its shingles, those that the text holds)`` of each item found."""
        words, found = plain_words(text), []
        for width in {width for width, _ in self.classes}:
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            near = set().union(*(self.candidates(shingles, size, *index) for (w, size), index in self.classes.items() if w == width))
            if near:
                held = np.unique(shingles)
                for i in sorted(near):
                    key, wanted = self.items[i]
                    common = int((held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted).sum())
                    if common >= containment * len(wanted) - 1e-9:
                        found.append((key, len(wanted), common))
        return found


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """One row per document and item it holds: both ids, ``item_shingles``,
    ``shared_shingles`` and ``containment``, their ratio.

    Items shorter than ``width`` words are searched for as one shingle of all
    their words. Items and documents without words match nothing. An item that
    is listed twice is found twice.
    """
    rows = items.select(item_col, item_text_col)
    schema = T.StructType([documents.schema[id_col], items.schema[item_col]])
    schema = schema.add("item_shingles", "long").add("shared_shingles", "long").add("containment", "double")
    context = documents.sparkSession.sparkContext

    def matches(block: list[tuple]) -> DataFrame:
        index = context.broadcast(ItemIndex(block, width))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in index.value.search(text.as_py(), containment)]
                if found:
                    at, item, wanted, common = zip(*found)
                    share = [c / w for c, w in zip(common, wanted)]
                    columns = [batch.column(0).take(pa.array(at)), *map(pa.array, (item, wanted, common, share))]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return documents.select(id_col, text_col).mapInArrow(search, schema)

    blocks, block = [], []
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        if len(block) == item_block:
            blocks.append(matches(block))
            block = []
    if block or not blocks:
        blocks.append(matches(block))
    return reduce(DataFrame.unionAll, blocks)


def without_items(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = contained_items(documents, items, id_col, **options).select(F.col(id_col).alias("_found")).distinct()
    return documents.join(found, F.col(id_col) == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which items of the ``benchmark`` table."""
    return contained_items(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
