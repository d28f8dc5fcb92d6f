"""A live board of distinct incidents per district, crime type and day.

Reports may arrive at any time and repeat, so the stream remembers every
incident it has counted: each one passes on once, in the micro-batch that first
brings it. A micro-batch stores only its additions, and the board is their sum.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incidents import CRIME_TYPE_LOOKUP_SQL, crime_type_lookup, with_district
from quarry.session import checkpoint_root
from quarry.sources.tables import load

BOARD_KEY = ["district", "crime_type", "day"]


def first_reports(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Each numbered incident once per district, crime type and day. Rows whose
    code is not in ``codes`` drop; no row is too late."""
    rows = with_district(incidents.select("incident_number", "offense_code", "district", "occurred_on_date"))
    typed = rows.where(F.col("incident_number").isNotNull()).join(crime_type_lookup(codes), F.col("offense_code") == F.col("code"))
    return typed.select("district", "crime_type", F.to_date("occurred_on_date").alias("day"), "incident_number").dropDuplicates()


def update_board(spark: SparkSession, incidents: DataFrame, codes: DataFrame, state_dir: str) -> DataFrame:
    """Take in all incident rows that have arrived and return the board.

    ``state_dir`` keeps the progress, the counted incidents and the additions of
    each micro-batch; a later call with the same folder goes on from there. A
    micro-batch that is run again after a failure replaces its own additions.
    """
    additions = f"{state_dir}/additions"

    def store(batch: DataFrame, epoch: int) -> None:
        batch.groupBy(*BOARD_KEY).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{additions}/epoch={epoch}")

    writer = first_reports(incidents, codes).writeStream.queryName("incident_live_board").option("checkpointLocation", f"{state_dir}/checkpoint")
    writer.foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
    schema = "district string, crime_type string, day date, n bigint"
    folder = spark._jvm.org.apache.hadoop.fs.Path(additions)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        stored = spark.createDataFrame([], schema)
    else:
        stored = spark.read.schema(schema).parquet(additions)
    return stored.groupBy(*BOARD_KEY).agg(F.sum("n").alias("incidents"))


def incident_live_board_from_tables(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored incidents through the board until all are taken in.

    Name a ``state_dir`` in shared storage to resume in a later session; by
    default the state lives as long as the session's checkpoint folder.
    """
    state_dir = state_dir or f"{checkpoint_root(spark)}/incident-live-board-{zlib.crc32(base_dir.encode()):08x}"
    schema = load(spark, base_dir, "incidents").schema
    # A pattern that only the table itself matches, whether it is a file or a folder of files.
    rows = spark.readStream.schema(schema).parquet(f"{base_dir.rstrip('/')}/incidents.parque[t]")
    return update_board(spark, rows, load(spark, base_dir, "offense_codes"), state_dir)


# The board after all rows of ``incidents`` have arrived.
INCIDENT_LIVE_BOARD_SQL = (
    f"WITH lookup AS ({CRIME_TYPE_LOOKUP_SQL}) SELECT coalesce(district, 'Unknown') AS district, crime_type, "
    "CAST(occurred_on_date AS DATE) AS day, count(DISTINCT incident_number) AS incidents FROM incidents "
    "JOIN lookup ON offense_code = code WHERE incident_number IS NOT NULL GROUP BY 1, 2, 3"
)
