"""Row filters that split a raw table into accepted rows and a quarantine.

Each accept/reject pair uses one predicate, so together the two outputs hold
every input row exactly once. The predicates are plain column expressions,
which Spark evaluates inside the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import leading_date, strip_whitespace


def keep_valid_dates(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` text starts with a real yyyy-MM-dd date; columns unchanged.

    The explicit NOT NULL test is implied by the date test but, unlike it,
    can be pushed into the Parquet scan.
    """
    return df.where(F.col(col).isNotNull() & leading_date(F.col(col)).isNotNull())


def invalid_date_rows(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The rows ``keep_valid_dates`` drops, with ``reason``: 'null', 'empty' or 'invalid'."""
    c = F.col(col)
    reason = (
        F.when(c.isNull(), "null")
        .when(strip_whitespace(c) == "", "empty")
        .otherwise("invalid")
    )
    return df.where(leading_date(c).isNull()).select(*keep, col, reason.alias("reason"))


def _complete(df: DataFrame, cols: Sequence[str] | None) -> Column:
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    ok = F.lit(True)
    for name in cols:
        c = F.col(name)
        ok = ok & c.isNotNull()
        if types[name] == "string":
            ok = ok & (c != "")
    # Never NULL (each '' test sits behind its column's NOT NULL test), so
    # its negation selects exactly the other rows. Kept as a plain
    # conjunction so the NOT NULL tests are pushed into the Parquet scan.
    return ok


def complete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with every field of ``cols`` (default: all) non-NULL and no string ''."""
    return df.where(_complete(df, cols))


def incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The rows ``complete_rows`` drops, unchanged."""
    return df.where(~_complete(df, cols))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL per column, e.g. ``{"district": "Unknown"}``."""
    return df.na.fill(dict(values))

