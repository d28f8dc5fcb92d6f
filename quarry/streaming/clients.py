"""Running mean age per gender over a stream of client lines.

The stream is parsed with the same column expressions as the batch parser,
so malformed lines are filtered out instead of stopping the query. The
aggregate keeps one (sum, count) state row per gender in the state store;
that state is never evicted, which suits a low-cardinality key such as
gender. Every micro-batch emits the complete current table, and all progress
lives in the query's own checkpoint folder, so a stopped or restarted query
resumes without losing or recounting lines. The number of state partitions
is fixed by the checkpoint at the first start (from
``spark.sql.shuffle.partitions``); for a key with a handful of values a small
setting at that first start keeps each micro-batch cheap.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.clients import mean_age_by_gender, parse_client_lines
from quarry.session import checkpoint_root, remove_now

LINE_SCHEMA = "value STRING"
# The newest stored tables that a running stream leaves in place.
KEPT_SNAPSHOTS = 2


def read_line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options: str) -> DataFrame:
    """An unbounded stream of lines in a ``value`` column.

    ``fmt`` is ``"text"`` or ``"parquet"`` for files arriving in ``path``
    (``pathGlobFilter`` picks files within a folder), or ``"socket"`` with
    ``host`` and ``port`` options.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "socket":
        reader = reader.schema(LINE_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def running_mean_age(lines: DataFrame) -> DataFrame:
    """Streaming ``(gender, avg_age)`` over all well-formed lines seen so far."""
    return mean_age_by_gender(parse_client_lines(lines))


def write_snapshots(
    result: DataFrame,
    checkpoint: str,
    query_name: str,
    sink: str = "memory",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    **trigger: object,
) -> StreamingQuery:
    """Start the query, emitting the whole result table after each micro-batch.

    ``sink`` is ``"memory"`` (a table named ``query_name``) or ``"console"``;
    ``foreach_batch`` replaces it with a function of ``(batch, epoch_id)``
    for writing snapshots to external storage. ``trigger`` is passed to
    ``DataStreamWriter.trigger``, e.g. ``availableNow=True``.
    """
    writer = (
        result.writeStream.outputMode("complete")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.foreachBatch(foreach_batch) if foreach_batch is not None else writer.format(sink)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_snapshot(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Take in all lines that have arrived and return the running table.

    ``state_dir`` keeps the progress, the running sums and the last snapshots of
    each call: an older one goes once ``KEPT_SNAPSHOTS`` newer ones are complete.
    A later call with the same folder goes on from there and, if nothing new has
    arrived, returns the same table again.
    """
    snapshots = f"{state_dir}/snapshots"
    stored_now: list[str] = []

    def store(batch: DataFrame, epoch: int) -> None:
        path = f"{snapshots}/epoch={epoch}"
        batch.write.mode("overwrite").parquet(path)
        stored_now.append(path)
        if len(stored_now) > KEPT_SNAPSHOTS:
            remove_now(spark, stored_now.pop(0))

    result = running_mean_age(lines)
    write_snapshots(result, f"{state_dir}/checkpoint", "running_gender_age", foreach_batch=store, availableNow=True).awaitTermination()
    folder = spark._jvm.org.apache.hadoop.fs.Path(snapshots)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], result.schema)
    stored = spark.read.parquet(snapshots)
    last = stored.agg(F.max("epoch").alias("epoch"))
    return stored.join(F.broadcast(last), "epoch").select(*result.columns)


def running_gender_age_from_tables(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored client lines through the job until all are consumed
    and return the final running table.

    Name a ``state_dir`` in shared storage to resume in a later session; by
    default the state lives as long as the session's checkpoint folder.
    """
    state_dir = state_dir or f"{checkpoint_root(spark)}/running-gender-age-{zlib.crc32(base_dir.encode()):08x}"
    # A pattern that only the table itself matches, whether it is a file or a folder of files.
    lines = read_line_stream(spark, "parquet", f"{base_dir.rstrip('/')}/client_lines.parque[t]")
    return latest_snapshot(spark, lines, state_dir)
