"""Global and per-group top-k, and ordered lists of a group's ranked values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    ``k`` rows per task, so nothing but the candidates is shuffled.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(rank)


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each ``key`` by ``order`` (a total order).

    The ``row_number() <= n`` filter is planned as a group limit that is
    applied before the shuffle as well as after it.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def ordered_list(df: DataFrame, key: str, value: str, rank: str, sep: str = ", ", out: str = "values") -> DataFrame:
    """Per key, the non-NULL ``value``s joined with ``sep`` in ``rank`` order.

    Meant for small groups, such as the output of ``top_n_per_group``.
    """
    ranked = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(ranked, lambda x: x["v"]), sep).alias(out))
