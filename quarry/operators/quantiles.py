"""Exact and approximate medians per group that never gather a group's rows
into one task.

``exact_median_by`` first folds the rows into a histogram of distinct
``(key, value)`` pairs with their counts (map-side combine), then ranks the
histogram with a range-partitioned sort: a group with many distinct values is
split over several tasks, each task computes running counts for its slice,
and per-slice offsets (one row per task and group) turn those into ranks
within the group. Only the histogram rows at the middle ranks are kept. The
range-sorted histogram is checkpointed, so the input is read once and the
lineage is cut before the ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def value_histogram(
    df: DataFrame, keys: str | Sequence[str], value: Column | str, sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """``(keys..., _v, _c)``: each distinct non-NULL value per key and how often
    it occurs, plus the per-bucket sums named in ``sums``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    extra = dict(sums or {})
    rows = df.select(*keys, v.alias("_v"), *[c.alias(n) for n, c in extra.items()]).where(F.col("_v").isNotNull())
    return rows.groupBy(*keys, "_v").agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(n).alias(n) for n in extra]
    )


def _ranked_histogram(hist: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The rows of a ``value_histogram`` with the ranks ``_lo`` to ``_hi`` that
    their values take within the key, and the key's value count ``_n``."""
    # The range-sorted histogram is read twice (running counts and per-slice
    # totals), so it is checkpointed once instead of being recomputed.
    sliced = materialize(
        hist.select(*keys, "_v", "_c", *carry)
        .repartitionByRange(*keys, "_v")
        .withColumn("_slice", F.spark_partition_id())
    )
    running = Window.partitionBy("_slice", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_run", F.sum("_c").over(running))

    per_slice = sliced.groupBy("_slice", *keys).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice",
        *keys,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # NULL is a group of its own, so the keys are matched null-safely.
    o = offsets.select(
        F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)], "_off", "_n"
    )
    cond = F.col("_slice") == F.col("_o_slice")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{i}"))
    return local.join(o, cond).select(
        *keys,
        "_v",
        "_c",
        *carry,
        (F.col("_off") + F.col("_run")).alias("_hi"),
        (F.col("_off") + F.col("_run") - F.col("_c") + 1).alias("_lo"),
        "_n",
    )


def _value_at(rank: Column) -> Column:
    """Aggregate: the key's value at a 1-based rank of a ranked histogram."""
    return F.min(F.when((F.col("_lo") <= rank) & (rank <= F.col("_hi")), F.col("_v")))


def median_from_histogram(
    hist: DataFrame,
    keys: str | Sequence[str],
    out: str = "median",
    lower: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Median per key from a ``value_histogram`` (see ``exact_median_by``).

    Columns named in ``carry`` are summed per key on the way, and the key's
    value count is returned as ``_count``, so totals and means need no
    second pass over the data.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    carry = list(carry)
    middle = _ranked_histogram(hist, keys, carry).groupBy(*keys).agg(
        # The lower and upper middle values.
        _value_at(F.floor((F.col("_n") + 1) / 2)).alias("_m1"),
        _value_at(F.floor(F.col("_n") / 2) + 1).alias("_m2"),
        F.sum("_c").alias("_count"),
        *[F.sum(c).alias(c) for c in carry],
    )
    passed = ["_count", *carry] if carry else []
    if lower:
        return middle.select(*keys, F.col("_m1").alias(out), *passed)
    m1 = F.col("_m1").cast("double")
    m2 = F.col("_m2").cast("double")
    return middle.select(*keys, (m1 + (m2 - m1) * F.lit(0.5)).alias(out), *passed)


def quantiles_by(
    df: DataFrame, keys: str | Sequence[str], value: str, quantiles: Mapping[str, float], count: str = "count"
) -> DataFrame:
    """Exact quantiles of ``value`` per key, NULLs ignored, and the value count.

    ``quantiles`` names each output column with its share ``p``. Among n sorted
    values it lies at position ``1 + (n - 1) * p``, interpolated linearly.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    parts, results = [F.sum("_c").alias(count)], []
    for i, (name, p) in enumerate(quantiles.items()):
        position = 1 + (F.col("_n") - 1) * F.lit(p)
        parts += [
            _value_at(F.floor(position)).cast("double").alias(f"_a{i}"),
            _value_at(F.ceil(position)).cast("double").alias(f"_b{i}"),
            F.max(position - F.floor(position)).alias(f"_f{i}"),
        ]
        results.append((F.col(f"_a{i}") + (F.col(f"_b{i}") - F.col(f"_a{i}")) * F.col(f"_f{i}")).alias(name))
    found = _ranked_histogram(value_histogram(df, keys, value), keys).groupBy(*keys).agg(*parts)
    return found.select(*keys, count, *results)


def exact_median_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    out: str = "median",
    lower: bool = False,
) -> DataFrame:
    """Median of ``value`` per key, NULLs ignored; keys with no value are absent.

    With ``lower=False`` the two middle values of an even count are
    interpolated (1, 2, 3, 10 give 2.5). With ``lower=True`` the result is
    the smallest value ``c`` with at least half of the values ``<= c``
    (1, 2, 3, 10 give 2), always one of the values.
    """
    return median_from_histogram(value_histogram(df, keys, value), keys, out, lower)


def approx_median_by(
    df: DataFrame, keys: str | Sequence[str], value: str, out: str = "median", accuracy: int = 10000
) -> DataFrame:
    """Approximate median per key: one of the values, with rank error at most
    ``n / accuracy``. It is a mergeable sketch, so it aggregates map-side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias(out))
    )


def mean_median_by(
    df: DataFrame,
    key: str,
    value: str,
    median_of: Column | None = None,
    mean: str = "mean",
    median: str = "median",
    count: str | None = None,
) -> DataFrame:
    """Mean of ``value`` and exact interpolated median of ``median_of``
    (default: the value itself) per key, over rows with a non-NULL value.

    Mean, median and the optional row ``count`` all come from one histogram,
    so the input is scanned once.
    """
    target = F.col(value) if median_of is None else median_of
    present = df.where(F.col(value).isNotNull())
    hist = value_histogram(present, key, target, sums={"_s": F.col(value)})
    both = median_from_histogram(hist, key, out=median, carry=["_s"])
    cols = [key] + ([F.col("_count").alias(count)] if count is not None else [])
    return both.select(*cols, (F.col("_s") / F.col("_count")).alias(mean), median)
