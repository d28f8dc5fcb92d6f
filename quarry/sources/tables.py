"""Table sources.

All readers return lazy DataFrames: nothing is scanned until an action runs,
so filters and projections written later still reach the file scan
(``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types of a daily price file, in file order.
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by qualified (``db.table``) or bare name."""
    return spark.table(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row.

    Give ``schema`` in production: inference costs a full extra pass over the
    files. Without it the types are inferred, as a quick exploration would.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, header: bool, line_breaks: bool = False
) -> DataFrame:
    """Read back CSV written by this package's writers, keeping '' and NULL apart.

    Spark writes an empty string as ``""`` and NULL as an empty field; with
    the default reader both come back as NULL. Naming a NULL marker that
    never occurs makes the reader return '' for the quoted field and NULL
    for the empty one. With ``line_breaks``, values may hold line ends; each file
    is then read by one task.
    """
    return (
        spark.read.option("header", header)
        .option("nullValue", "\u0001")
        .option("multiLine", line_breaks)
        .schema(schema)
        .csv(path)
    )


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily price CSV (header skipped) with the seven fixed column types.

    Fields that do not parse become NULL instead of failing the job, so the
    completeness filter of the price jobs drops those rows.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .schema(PRICE_SCHEMA)
        .csv(path)
    )
