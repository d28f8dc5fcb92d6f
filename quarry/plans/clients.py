"""Client lines ``name gender age [more words]``: parsing, the quarantine of
lines that do not parse, and the running mean age per gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.clients import client_fields, parsed_age
from quarry.sources.tables import load


def parse_client_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Well-formed lines as ``name, gender, age``; works on batch and stream."""
    return lines.select(*client_fields(F.col(col))).where(F.col("age").isNotNull())


def client_line_rejects(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines ``parse_client_lines`` drops, unchanged."""
    return lines.where(parsed_age(F.col(col)).isNull()).select(col)


def mean_age_by_gender(clients: DataFrame) -> DataFrame:
    """Mean age per gender, gender compared verbatim."""
    return clients.groupBy("gender").agg(F.avg("age").alias("avg_age"))


def parse_client_lines_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_client_lines(load(spark, base_dir, "client_lines"))


def client_line_rejects_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_line_rejects(load(spark, base_dir, "client_lines"))


# ---------------------------------------------------------------- the same rules in SQL
#
# Stated over the table ``client_lines``.

_PIECES = "string_split(value, ' ')"
_THIRD = f"CASE WHEN len({_PIECES}) >= 3 THEN {_PIECES}[3] END"
_AGE = f"CASE WHEN regexp_matches({_THIRD}, '^[+-]?[0-9]+$') THEN TRY_CAST({_THIRD} AS INTEGER) END"

PARSE_CLIENT_LINES_SQL = (
    f"SELECT {_PIECES}[1] AS name, {_PIECES}[2] AS gender, {_AGE} AS age FROM client_lines WHERE {_AGE} IS NOT NULL"
)
CLIENT_LINE_REJECTS_SQL = f"SELECT value FROM client_lines WHERE {_AGE} IS NULL"
RUNNING_GENDER_AGE_SQL = f"SELECT gender, avg(age) AS avg_age FROM ({PARSE_CLIENT_LINES_SQL}) GROUP BY gender"
