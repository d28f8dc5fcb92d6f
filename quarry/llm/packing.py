"""Packing token pieces into fixed-length sequences as a cutting-stock problem.

Only the histogram of piece lengths reaches the Spark driver: at most
``capacity / LENGTH_STEP`` counts, whatever the size of the corpus. A linear
program over filling patterns ("two pieces of this length and one of that
fill a sequence") is solved by column generation: the duals price each
length, and a knapsack dynamic program finds the best new pattern. Whole
multiples of the patterns are kept, the few pieces left over are packed
greedily, and pieces, ranked within their length, take the places that the
patterns hold for them. Short pieces are planned in bundles of one length that
need no rounding, so a table of very short texts leaves no padding either.
"""

from __future__ import annotations

from collections import defaultdict, deque
from math import gcd

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.sharding import row_columns, with_prefix_sums
from quarry.llm.tokens import token_pieces
from quarry.session import materialize
from quarry.sources.tables import load

SEQUENCE_TOKENS = 1024
# Lengths are rounded up to multiples of this for planning, which costs at
# most this many tokens per piece and keeps the linear program small.
LENGTH_STEP = 8
# Pieces of up to this many tokens are bundled.
SHORT_TOKENS = 64
# The linear program stops this close to its optimum.
OPTIMALITY_GAP = 5e-4

Pattern = dict[int, int]


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity (``sizes`` ascending)."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = int(np.searchsorted(sizes, room, side="right"))
        value[room] = value[room - 1]
        if fitting:
            worth = prices[:fitting] + value[room - sizes[:fitting]]
            item = int(worth.argmax())
            if worth[item] > value[room]:
                value[room], choice[room] = worth[item], item
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def filling_patterns(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns (size to number of pieces) with the times each is used, which
    together place exactly ``counts`` pieces of every size.

    Sizes lie between 1 and ``capacity``. Revised simplex method: the basis
    holds one pattern per size, and each step swaps in the pattern that the
    knapsack program finds most underpriced.
    """
    counts = {size: n for size, n in sorted(counts.items()) if n > 0}
    if not counts:
        return []
    sizes, demand = np.array(list(counts)), np.array(list(counts.values()), dtype=float)
    alone = capacity // sizes
    basis, inverse, used = np.diag(alone).astype(float), np.diag(1 / alone), demand / alone
    for _ in range(100 * len(sizes)):
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + OPTIMALITY_GAP:  # no solution is shorter than the present one divided by value
            break
        entering = inverse @ pattern
        limits = np.where(entering > 1e-9, used / np.maximum(entering, 1e-9), np.inf)
        out = int(limits.argmin())
        step = limits[out]
        used = np.maximum(used - step * entering, 0)
        used[out] = step
        basis[:, out] = pattern
        row = inverse[out] / entering[out]
        inverse -= np.outer(entering, row)
        inverse[out] = row

    plan: list[tuple[Pattern, int]] = []
    left = dict(counts)

    def take(pattern: Pattern, times: int) -> None:
        times = min([times, *(left[size] // n for size, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for size, n in pattern.items():
                left[size] -= n * times

    for column, times in zip(basis.T, used):
        take({int(size): int(n) for size, n in zip(sizes, column) if n}, int(times + 1e-6))
    for size in reversed(list(counts)):
        while left[size]:
            pattern, room = {}, capacity
            for other in reversed(list(counts)):
                if fit := min(left[other], room // other):
                    pattern[other] = fit
                    room -= fit * other
            take(pattern, left[size])
    return plan


def planned_places(counts: dict[int, int], capacity: int, step: int) -> list[tuple[int, int, int, int, int]]:
    """Which pieces of each class go where: class, first and end rank in it,
    pieces per sequence, first sequence.

    ``counts`` has the pieces of each class: lengths up to ``SHORT_TOKENS``, and
    above it ``SHORT_TOKENS`` plus the length in whole steps, rounded up.
    """
    waiting: dict[int, deque] = defaultdict(deque)  # by size in steps: class, pieces per bundle, bundles
    for kind, n in sorted(counts.items()):
        if kind > SHORT_TOKENS:
            waiting[kind - SHORT_TOKENS].append([kind, 1, n])
            continue
        bundle = step // gcd(kind, step)
        if bundle * kind > capacity:
            bundle = n + 1
        elif n >= bundle:
            waiting[bundle * kind // step].append([kind, bundle, n // bundle])
        if n % bundle:
            waiting[-(-kind // step)].append([kind, 1, n % bundle])

    places, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    sizes = {size: sum(n for _, _, n in held) for size, held in waiting.items()}
    for pattern, times in filling_patterns(sizes, capacity // step):
        for size, each in pattern.items():
            done, missing = 0, each  # whole sequences, and bundles that the next one still lacks
            while done < times:
                kind, bundle, n = waiting[size][0]
                whole = min(times - done, n // each) if missing == each else 0
                taken = whole * each or min(missing, n)
                places.append((kind, ranks[kind], ranks[kind] + taken * bundle, (each if whole else taken) * bundle, sequence + done))
                ranks[kind] += taken * bundle
                waiting[size][0][2] -= taken
                if taken == n:
                    waiting[size].popleft()
                if whole:
                    done += whole
                else:
                    missing -= taken
                    if not missing:
                        done, missing = done + 1, each
        sequence += times
    return places


def pack(pieces: DataFrame, order: list[str], length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences
    of at most ``capacity`` tokens, gapless from 0.

    ``order`` decides which piece takes which place among pieces of one
    length; rows equal in it may swap places. Every length must lie between
    1 and ``capacity``. An empty table gives no rows. Columns of ``pieces``
    that are called ``sequence_id`` or ``offset`` are replaced. ``pieces`` is
    read twice, so pass a stored table.
    """
    step = LENGTH_STEP if capacity % LENGTH_STEP == 0 else 1

    def kind(length: Column) -> Column:
        return F.when(length <= SHORT_TOKENS, length).otherwise(F.ceil(length / step) + SHORT_TOKENS).cast("int")

    held = pieces.groupBy(kind(F.col(length_col)).alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.min(length_col).alias("least"), F.max(length_col).alias("most")
    ).collect()
    if any(row["least"] is None or not 1 <= row["least"] <= row["most"] <= capacity for row in held):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    counts = {row["kind"]: row["n"] for row in held}
    firsts = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    places = [(k, firsts[k] + a, firsts[k] + b, each, s) for k, a, b, each, s in planned_places(counts, capacity, step)]
    # A few rows per length and pattern; their number does not depend on that of the pieces.
    spans = pieces.sparkSession.createDataFrame(places, "kind int, from long, to long, each int, sequence long")

    ranked = with_prefix_sums(pieces, [kind(F.col(length_col)), *map(F.col, order)], F.col(length_col))
    # Classes follow each other in rank order, so the rank alone finds the span; the class makes it a hash join.
    own = kind(F.col("weight")) == F.col("kind")
    placed = ranked.join(F.broadcast(spans), own & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
    sequence = F.col("sequence") + F.floor((F.col("rank") - F.col("from")) / F.col("each"))
    earlier = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return placed.withColumn("sequence_id", sequence).withColumn("offset", offset).select(
        *row_columns(pieces, ["sequence_id", "offset"]), "sequence_id", "offset"
    )


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (a
    checksum of its ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``. The ids themselves are reproducible from
    the text and are not shuffled. A NULL text counts as empty.
    """
    pieces = token_pieces(documents, SEQUENCE_TOKENS, tokenizer_dir=tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(materialize(pieces, "pieces"), ["doc_id", "start"])


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packing plan of the whole ``documents`` table."""
    return packed_documents(load(spark, base_dir, "documents"))
