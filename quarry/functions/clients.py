"""Parsing of client lines ``name gender age [more words]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An age: an optional sign and ASCII digits (range-checked by the cast).
AGE_PATTERN = r"^[+-]?[0-9]+\z"


def line_pieces(value: Column) -> Column:
    """Pieces of a line split on each single space (a tab is not a separator)."""
    return F.split(value, " ", -1)


def parsed_age(value: Column) -> Column:
    """The third piece as a 32-bit integer, or NULL when the line is malformed."""
    third = F.get(line_pieces(value), 2)
    return F.when(third.rlike(AGE_PATTERN), third.try_cast("int"))


def client_fields(value: Column) -> list[Column]:
    """``name``, ``gender`` and ``age`` columns of a line (age NULL when malformed)."""
    pieces = line_pieces(value)
    return [
        F.get(pieces, 0).alias("name"),
        F.get(pieces, 1).alias("gender"),
        parsed_age(value).alias("age"),
    ]
