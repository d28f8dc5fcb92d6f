"""Contiguous shards of nearly equal size, from a global prefix sum.

Rows are put in key order by a range-partitioned exchange. Every partition
sums its own sizes, the few per-partition totals are added up into offsets,
and offset plus running sum gives each row its place on one global byte
line. The line is cut at equal targets, so shards are contiguous in key order
and their sizes differ by less than two rows. No partition ever sees another
partition's rows, and only sizes and keys are exchanged unless the caller
passes more columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import load

SHARDS = 40
ROW_OVERHEAD = 16


def with_prefix_sums(df: DataFrame, order: Sequence[Column], weight: Column) -> DataFrame:
    """``row`` (all columns of ``df``, as a struct), ``rank`` (rows before this
    one), ``weight`` and ``before`` (the total weight of those rows) in the
    global order of ``order``.

    Rows that are equal in ``order`` are placed by a hash of the whole row
    and, if that is equal too, in any order. The hash also lets the exchange
    split a key that holds most of the rows. NULL weights count as 0; NULL
    keys come first.
    """
    row = F.struct(*df.columns)
    placed = df.select(
        row.alias("row"),
        F.struct(*(c.alias(f"k{i}") for i, c in enumerate(order)), F.xxhash64(row).alias("tie")).alias("place"),
        F.coalesce(weight.cast("long"), F.lit(0)).alias("weight"),
    )
    slices = materialize(placed.repartitionByRange("place").withColumn("slice", F.spark_partition_id()), "prefix")
    totals = slices.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    # One row per partition of the exchange: the only part that is added up in one task.
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w")
    )
    inside = Window.partitionBy("slice").orderBy("place")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        slices.withColumns({"i": F.row_number().over(inside), "sum": F.sum("weight").over(running)})
        .join(F.broadcast(offsets), "slice")
        .select("row", (F.col("n") + F.col("i") - 1).alias("rank"), "weight", (F.col("w") + F.col("sum") - F.col("weight")).alias("before"))
    )


def row_columns(df: DataFrame, replaced: Sequence[str]) -> list[Column]:
    """The columns of ``df`` out of its ``row`` struct, but for those that a result replaces."""
    return [F.col("row")[c].alias(c) for c in df.columns if c not in replaced]


def balanced_shards(df: DataFrame, order: Sequence[str], size: Column, shards: int = SHARDS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless
    position in the shard, both following ``order``.

    A row belongs to the shard in which its middle byte falls, so shard sizes
    differ from the mean by less than one row. An empty table gives no rows;
    if all sizes are 0, every row is in shard 0. Columns of ``df`` that are
    called ``shard`` or ``slot`` are replaced.
    """
    placed = materialize(with_prefix_sums(df, [F.col(c) for c in order], size), "placed")
    total = placed.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("total"))
    middle = (F.col("before") * 2 + F.col("weight")).cast("decimal(38,0)")
    cut = (middle * shards / (F.col("total").cast("decimal(38,0)") * 2)).cast("int")
    shard = F.when(F.col("total") > 0, F.least(cut, F.lit(shards - 1))).otherwise(0)
    cuts = placed.join(F.broadcast(total)).withColumn("shard", shard)
    first = cuts.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = F.col("rank") - F.col("first")
    return cuts.join(F.broadcast(first), "shard").select(*row_columns(df, ["shard", "slot"]), "shard", slot.alias("slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard by size: UTF-8 bytes of its text plus a fixed
    overhead. Texts are measured before the exchange and never shuffled."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = load(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return balanced_shards(documents, ["doc_id"], F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
