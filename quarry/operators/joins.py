"""Joins: lookups, deduplicated dimension pairs, and
the calendar-day self-join of a daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join of a large fact table to a lookup; unmatched facts drop.

    Spark broadcasts the lookup if its size in bytes allows, and otherwise
    shuffles both sides.
    """
    return facts.join(dim, facts[left_key] == dim[right_key], "inner")


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct ``(a, b)`` pairs with both values present."""
    return df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()


def with_previous_day(df: DataFrame, key: str, date: str, value: str, prev: str = "prev_value") -> DataFrame:
    """Each row with its key's ``value`` exactly one calendar day earlier.

    Rows without such a day drop; repeated rows on either day give every
    combination. The join key is ``(key, date)``, so a key with most of the
    rows is still spread over many tasks, one slice of days each.
    """
    earlier = df.select(
        F.col(key).alias("_pk"),
        F.date_add(F.col(date), 1).alias("_pd"),
        F.col(value).alias(prev),
    )
    joined = df.join(earlier, (F.col(key) == F.col("_pk")) & (F.col(date) == F.col("_pd")), "inner")
    return joined.drop("_pk", "_pd")
