"""Importance resampling towards a target distribution, by hashed word n-grams.

Documents that read like the target texts get high weights. Every word and every
pair of neighbouring words falls into one of 10,000 buckets. A bucket's gain is
the logarithm of how much more common it is in the target texts than in the
corpus; a document's weight is the mean gain of its features. With Gumbel noise
added, the highest scores are a sample without replacement in proportion to the
weights.

Weights are exact integers. The gains are cut into signed planes of one bit per
bucket once. A document's bucket counts become planes too, and the bits that a
pair of planes shares, times a power of two, add up to the sum of its gains.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sharding import with_prefix_sums
from quarry.llm.shingles import LOWER
from quarry.session import materialize
from quarry.sources.tables import load

BUCKETS = 10_000
SCALE = 1000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
# Words are digits, small letters and everything beyond ASCII; all else becomes a blank.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in LOWER)
# Words of a text that are hashed at a time.
RUN_WORDS = 1_000_000


def bucket_counts(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and how many words and word pairs fall into each bucket."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for first in range(0, len(words), RUN_WORDS):
        run = words[first : first + RUN_WORDS + 1]
        single = [crc32(word) for word in run]
        # A pair's checksum goes on from that of its first word.
        pairs = [crc32(b" " + word, before) for word, before in zip(run[1:], single)]
        found = np.array(single[:RUN_WORDS] + pairs, dtype=np.int64) % BUCKETS
        counts += np.bincount(found, minlength=BUCKETS)
    return len(words), counts


def bucket_totals(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features in each bucket over all ``texts``; every task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += bucket_counts(text.as_py())[1]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    sums = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, dtype=np.int64)
    totals[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's logarithmic gain in thousandths, rounded down. One feature is
    added to every bucket, so that none is empty."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((target + 1.0) * all_corpus) / ((corpus + 1.0) * all_target)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of every value, packed into 64-bit words."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    planes = (values[None, :] >> np.arange(bits)[:, None]) & 1
    padded = np.pad(planes.astype(np.uint8), ((0, 0), (0, -len(values) % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def sliced_sum(counts: np.ndarray, raised: np.ndarray, lowered: np.ndarray) -> int:
    """The sum of counts times gains. ``raised`` and ``lowered`` are the planes
    of the positive gains and of the negated negative ones."""
    total = 0
    for k, plane in enumerate(bit_planes(counts)):
        for sign, gains in ((1, raised), (-1, lowered)):
            shared = np.bitwise_count(gains & plane).sum(axis=1, dtype=np.int64)
            total += sign * sum(int(n) << (j + k) for j, n in enumerate(shared.tolist()))
    return total


def gumbel_noise(key: object, seed: int) -> int:
    """Noise in thousandths that depends on ``key`` and ``seed`` alone."""
    draw = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((draw + 0.5) / 4294967296)))


def importance_scores(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every
    document. Without words the weight is 0. A NULL id is drawn as ``None``."""
    schema = documents.select(id_col, *(F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight", "score"))).schema
    raised, lowered = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, counts = bucket_counts(text.as_py())
                features = int(counts.sum())
                weight = sliced_sum(counts, raised, lowered) // features if features else 0
                rows.append((words, features, weight, weight + gumbel_noise(key, seed)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return documents.select(id_col, text_col).mapInArrow(weigh, schema)


def resample(
    documents: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those
    most like the texts of ``target`` most often.

    One row per document: ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank``, from 1 in order of falling scores, ties to the smaller id; NULL if
    it is not drawn. NULL and empty texts have no features. Equal texts have
    equal weights, but noise of their own. The same ids, texts and seed always
    give the same draw. An empty table gives no rows; with an empty target,
    features that are rare in the corpus weigh more.
    """
    gains = bucket_gains(bucket_totals(documents, text_col), bucket_totals(target, text_col))
    scored = materialize(importance_scores(documents, gains, id_col, text_col, seed), "scores")
    long = F.col("n_words") >= min_words
    drawn = scored.where(long).count() * percent // 100
    order = [F.when(long, 0).otherwise(1), -F.col("score"), F.col(id_col)]
    place = F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank")
    ranked = with_prefix_sums(scored, order, F.lit(1))
    return ranked.select(*(F.col("row")[c].alias(c) for c in (id_col, "n_features", "weight", "score")), place)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn towards the ``benchmark`` texts."""
    return resample(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
