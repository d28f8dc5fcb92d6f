"""Daily series: one value per key and day, a shared calendar, pair alignment
and pairwise Pearson correlation.

Series stay in long form ``(key, date, value)`` and are joined by day, so a
key with most of the rows is still split over many tasks. The one place
series become matrices is ``pair_correlation_blocked``, inside a group that
holds one slice of days of two blocks of at most a few hundred keys each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Hash buckets used to split one day's keys for pair alignment (see align_pairs).
PAIR_BUCKETS = 8


def daily_max(df: DataFrame, key: str, date: str, value: str, out: str | None = None) -> DataFrame:
    """One row per ``(key, date)`` with the largest non-NULL ``value`` that day."""
    return df.groupBy(key, date).agg(F.max(value).alias(out or value)).where(F.col(out or value).isNotNull())


def densify_daily(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Every key on one calendar from the table's first to last date, inclusive.

    ``value`` is the day's largest value, NULL on days without one. Only the
    two calendar bounds reach the Spark driver; the calendar is generated per
    key inside the tasks, and the observed values are joined on
    ``(key, date)``.
    """
    bounds = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).first()
    observed = df.groupBy(key, date).agg(F.max(value).alias(value))
    if bounds is None or bounds["lo"] is None:
        return observed  # an empty table has an empty calendar
    calendar = (
        df.select(key)
        .distinct()
        .select(key, F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias(date))
    )
    return calendar.join(observed, [key, date], "left")


def daily_returns(daily: DataFrame, key: str, date: str, value: str, out: str = "ret") -> DataFrame:
    """``value(d) / value(d - 1) - 1`` per key, where both days exist and the
    earlier value is not 0. ``daily`` must hold one row per ``(key, date)``."""
    earlier = daily.select(
        F.col(key).alias("_pk"), F.date_add(F.col(date), 1).alias("_pd"), F.col(value).alias("_prev")
    )
    joined = daily.join(earlier, (F.col(key) == F.col("_pk")) & (F.col(date) == F.col("_pd")))
    return joined.where(F.col("_prev") != 0).select(
        key, date, (F.try_divide(F.col(value), F.col("_prev")) - F.lit(1)).alias(out)
    )


def align_pairs(
    daily: DataFrame,
    key: str,
    date: str,
    value: str,
    buckets: int = PAIR_BUCKETS,
    names: tuple[str, str] = ("name_a", "name_b"),
    values: tuple[str, str] = ("close_a", "close_b"),
) -> DataFrame:
    """For every pair of keys ``a < b``, their values on each day both have one.

    ``daily`` holds one row per ``(key, date)``. A plain self-join on the
    date would send all of one day's keys to one task, and a day on which
    most keys trade would then do most of the quadratic work alone. The first
    keys of the pairs are therefore hashed into ``buckets`` groups, and each
    group meets its own copy of the day's rows.

    The result has a row per pair and day, far more than ``daily``. Both sides
    are sorted by key, so its rows come in long runs of the same first key and
    value, followed by the same second ones; stored in columns, these take a
    fraction of the room that unordered pairs need.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    left = daily.select(F.col(date).alias("_d"), bucket.alias("_ba"), F.col(key).alias("_ka"), F.col(value).alias("_va"))
    right = daily.select(F.col(date).alias("_e"), every.alias("_bb"), F.col(key).alias("_kb"), F.col(value).alias("_vb"))
    left = left.repartition("_d", "_ba").sortWithinPartitions("_d", "_ba", "_ka")
    right = right.repartition("_e", "_bb").sortWithinPartitions("_e", "_bb", "_kb")
    cond = (F.col("_d") == F.col("_e")) & (F.col("_ba") == F.col("_bb")) & (F.col("_ka") < F.col("_kb"))
    return left.hint("merge").join(right, cond).select(
        F.col("_ka").alias(names[0]),
        F.col("_kb").alias(names[1]),
        F.col("_d").alias(date),
        F.col("_va").alias(values[0]),
        F.col("_vb").alias(values[1]),
    )


def pair_correlation(
    aligned: DataFrame,
    names: tuple[str, str] = ("name_a", "name_b"),
    values: tuple[str, str] = ("close_a", "close_b"),
    min_days: int = 2,
) -> DataFrame:
    """Pearson r per pair over its aligned days: ``(name_a, name_b, r, days)``.

    Population covariance over the product of population standard
    deviations, from Spark's mergeable central-moment aggregates (stable,
    and exactly zero spread for a constant series). Pairs with fewer than
    ``min_days`` days or a constant series are left out; r is clipped to
    [-1, 1] against rounding.
    """
    x, y = F.col(values[0]), F.col(values[1])
    stats = aligned.groupBy(*names).agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    kept = stats.where((F.col("days") >= min_days) & (F.col("_vx") > 0) & (F.col("_vy") > 0))
    r = F.col("_cov") / (F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy")))
    return kept.select(*names, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)).alias("r"), "days")


# Keys per block for blocked pair statistics (see pair_correlation_blocked).
PAIR_BLOCK_SIZE = 256
# Blocks that even a few keys are spread over, so that several tasks share the work.
MIN_PAIR_BLOCKS = 6
# Calendar days whose values one task multiplies at a time.
SLICE_DAYS = 1024
PAIR_SUMS = ["days", "sum_a", "sum_b", "square_a", "square_b", "product"]


def value_ranges(x: np.ndarray, present: np.ndarray, others: np.ndarray, variances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest value of each column of ``x`` over the days it
    shares with each column of ``others``. Where the variance shows that the
    values differ, infinities stand in for both."""
    low, high = np.full(variances.shape, -np.inf), np.full(variances.shape, np.inf)
    size = np.abs(np.where(present, x, 0)).max(axis=0, initial=0)
    for i, j in zip(*np.nonzero(variances <= 1e-9 * size[:, None] ** 2)):
        shared = x[present[:, i] & others[:, j], i]
        low[i, j], high[i, j] = shared.min(initial=np.inf), shared.max(initial=-np.inf)
    return low, high


def _block_pair_sums(key: str, date: str, value: str):
    """The per-group function of ``pair_correlation_blocked``: for every key pair
    of two blocks, sums over the shared days of one slice, as matrix products."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ga, gb = int(pdf["_ga"].iloc[0]), int(pdf["_gb"].iloc[0])
        days, day = np.unique(pdf[date].to_numpy(), return_inverse=True)

        def matrix(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            own = (pdf["_blk"] == block).to_numpy()
            names, column = np.unique(pdf.loc[own, key].to_numpy(dtype=object), return_inverse=True)
            x = np.full((len(days), len(names)), np.nan)
            x[day[own], column] = pdf.loc[own, value]
            return names, ~np.isnan(x), x

        names_a, present_a, x_a = matrix(ga)
        names_b, present_b, x_b = (names_a, present_a, x_a) if ga == gb else matrix(gb)
        a, b = np.where(present_a, x_a, 0.0), np.where(present_b, x_b, 0.0)
        here_a, here_b = present_a.astype(float), present_b.astype(float)
        n = here_a.T @ here_b
        sums = [n, a.T @ here_b, here_a.T @ b, (a * a).T @ here_b, here_a.T @ (b * b), a.T @ b]
        some = np.maximum(n, 1)
        low_a, high_a = value_ranges(x_a, present_a, present_b, (sums[3] - sums[1] ** 2 / some) / some)
        low_b, high_b = (r.T for r in value_ranges(x_b, present_b, present_a, ((sums[4] - sums[2] ** 2 / some) / some).T))
        # Within one block each unordered pair once: partners after i.
        i, j = np.nonzero(np.triu(n, 1) if ga == gb else n)
        found = {name: part[i, j] for name, part in zip(PAIR_SUMS, sums)}
        ranges = {"low_a": low_a, "high_a": high_a, "low_b": low_b, "high_b": high_b}
        return pd.DataFrame({"a": names_a[i], "b": names_b[j]} | found | {name: part[i, j] for name, part in ranges.items()})

    return run


def pair_correlation_blocked(
    daily: DataFrame,
    key: str,
    date: str,
    value: str,
    block_size: int = PAIR_BLOCK_SIZE,
    min_days: int = 2,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Pearson r of ``value`` for every pair of keys over the days both have
    one: ``(name_a, name_b, r, days)`` with ``name_a < name_b``.

    ``daily`` holds one row per ``(key, date)``, a date or a day number, and is stored first, so its source
    is read once. All-pairs work is quadratic in the number of keys, so keys are
    hashed into blocks of about ``block_size``, and days are cut into slices.
    Each pair of blocks becomes one group per slice: a few matrix products give
    the sums of all its pairs, and the slices' sums are added up. So a task never
    needs a whole history, and no aligned rows are shuffled. Values are taken
    relative to their key's mean, which keeps the sums exact enough. Pairs with
    fewer than ``min_days`` shared days, or with a series that is constant on
    them, are left out; r is clipped to [-1, 1].
    """
    day = F.unix_date(date) if daily.schema[date].dataType.typeName() == "date" else F.col(date)
    stored = materialize(daily.select(F.col(key), day.alias(date), F.col(value).cast("double").alias(value)), "daily")
    stored = stored.where(~F.isnan(value))  # a NaN counts as a day without a value
    centres = stored.groupBy(key).agg(F.avg(value).alias("_mean"))
    keys = centres.count()
    blocks = max(1, min(keys, MIN_PAIR_BLOCKS), math.ceil(keys / block_size))
    routed = (
        stored.join(centres, key)
        .withColumn("_blk", F.pmod(F.xxhash64(key), F.lit(blocks)))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .select(
            key, date, (F.col(value) - F.col("_mean")).alias(value), "_blk",
            F.least("_blk", "_other").alias("_ga"),
            F.greatest("_blk", "_other").alias("_gb"),
            F.floor(F.col(date) / slice_days).alias("_slice"),
        )
    )
    schema = "a string, b string, " + ", ".join(f"{name} double" for name in (*PAIR_SUMS, "low_a", "high_a", "low_b", "high_b"))
    sums = routed.groupBy("_ga", "_gb", "_slice").applyInPandas(_block_pair_sums(key, date, value), schema)
    pairs = sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in PAIR_SUMS),
        *((F.min(name) if name.startswith("low") else F.max(name)).alias(name) for name in ("low_a", "high_a", "low_b", "high_b")),
    )
    n = F.col("days")
    spread_a, spread_b = F.col("square_a") - F.col("sum_a") ** 2 / n, F.col("square_b") - F.col("sum_b") ** 2 / n
    r = (F.col("product") - F.col("sum_a") * F.col("sum_b") / n) / (F.sqrt(spread_a) * F.sqrt(spread_b))
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread_a > 0) & (spread_b > 0)
    return pairs.where((n >= min_days) & varied).select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)).alias("r"),
        n.cast("long").alias("days"),
    )
