"""IPv4 address columns: integer to dotted text and back, and the export job
that adds the dotted form to an integer table and writes one headerless CSV.

Both conversions are pure column expressions, so they run in the scan's
code-generated stage with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ipv4 import MAX_IPV4, ipv4_from_long, ipv4_to_long
from quarry.session import fresh_path
from quarry.sources.sinks import write_csv_headerless
from quarry.sources.tables import load, read_exported_csv

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("ip_value", T.LongType()),
        T.StructField("ip", T.StringType()),
    ]
)


def decode_ipv4(df: DataFrame, col: str, out: str = "ip") -> DataFrame:
    """Add the dotted form of integer column ``col``; NULL outside 0 .. 2^32 - 1."""
    return df.withColumn(out, ipv4_from_long(F.col(col)))


def encode_ipv4(df: DataFrame, col: str, out: str = "ip_value") -> DataFrame:
    """Add the integer value of dotted-quad column ``col``; NULL when invalid."""
    return df.withColumn(out, ipv4_to_long(F.col(col)))


def ip_decode_export(numbers: DataFrame) -> DataFrame:
    """``rec_id, ip_value`` and the dotted form ``ip`` of each integer address."""
    return decode_ipv4(numbers.select("rec_id", "ip_value"), "ip_value", "ip")


def ip_encode(addresses: DataFrame) -> DataFrame:
    """``rec_id, ip_text`` and the integer value ``ip_value`` of each dotted address."""
    return encode_ipv4(addresses.select("rec_id", "ip_text"), "ip_text", "ip_value")


def address_inventory(numbers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every valid address of either table once, with its rows in each of them."""
    texts = ip_encode(addresses).select("ip_value", F.lit(False).alias("is_number"))
    rows = numbers.select(F.col("ip_value").cast("long"), F.lit(True).alias("is_number")).union(texts)
    counts = rows.where(F.col("ip_value").between(0, MAX_IPV4)).groupBy("ip_value").agg(
        F.count_if("is_number").alias("number_rows"), F.count_if(~F.col("is_number")).alias("text_rows")
    )
    return decode_ipv4(counts, "ip_value", "ip").select("ip_value", "ip", "number_rows", "text_rows")


def ip_decode_export_job(numbers: DataFrame, out_path: str) -> None:
    """Write ``rec_id, ip_value, ip`` as one CSV file without a header; fails if it exists."""
    write_csv_headerless(ip_decode_export(numbers), out_path, single_file=True)


def ip_decode_export_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "ip-export")
    ip_decode_export_job(load(spark, base_dir, "ip_numbers"), out)
    return read_exported_csv(spark, out, DECODED_SCHEMA, header=False)


def address_inventory_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return address_inventory(load(spark, base_dir, "ip_numbers"), load(spark, base_dir, "ip_addresses"))


def ip_encode_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_encode(load(spark, base_dir, "ip_addresses"))


# ---------------------------------------------------------------- the same conversions in SQL
#
# Stated over the tables ``ip_numbers`` and ``ip_addresses``.

IP_DECODE_EXPORT_SQL = (
    "SELECT rec_id, ip_value, CASE WHEN ip_value BETWEEN 0 AND 4294967295 THEN "
    "CAST((ip_value >> 24) & 255 AS VARCHAR) || '.' || CAST((ip_value >> 16) & 255 AS VARCHAR) || '.' || "
    "CAST((ip_value >> 8) & 255 AS VARCHAR) || '.' || CAST(ip_value & 255 AS VARCHAR) END AS ip FROM ip_numbers"
)

_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
IP_ENCODE_SQL = (
    "SELECT rec_id, ip_text, CASE WHEN regexp_matches(ip_text, '" + _QUAD + "') AND "
    + " AND ".join(f"CAST(regexp_extract(ip_text, '{_QUAD}', {i}) AS BIGINT) <= 255" for i in (1, 2, 3, 4))
    + " THEN "
    + " + ".join(
        f"CAST(regexp_extract(ip_text, '{_QUAD}', {i}) AS BIGINT) * {m}"
        for i, m in ((1, 16777216), (2, 65536), (3, 256), (4, 1))
    )
    + " END AS ip_value FROM ip_addresses"
)

ADDRESS_INVENTORY_SQL = (
    f"WITH numbers AS (SELECT ip_value, ip FROM ({IP_DECODE_EXPORT_SQL}) WHERE ip IS NOT NULL), "
    f"texts AS (SELECT ip_value FROM ({IP_ENCODE_SQL}) WHERE ip_value IS NOT NULL), "
    "found AS (SELECT ip_value, 1 AS number_row, 0 AS text_row FROM numbers UNION ALL SELECT ip_value, 0, 1 FROM texts) "
    "SELECT ip_value, concat_ws('.', (ip_value >> 24) & 255, (ip_value >> 16) & 255, (ip_value >> 8) & 255, ip_value & 255) AS ip, "
    "CAST(sum(number_row) AS BIGINT) AS number_rows, CAST(sum(text_row) AS BIGINT) AS text_rows FROM found GROUP BY ip_value"
)
