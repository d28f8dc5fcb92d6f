"""String transforms for packed lists and coded names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_list_entries(c: Column, word: str, sep: str = ",") -> Column:
    """Number of entries of a ``sep``-separated list equal to ``word``.

    Entries are trimmed of surrounding blanks and compared case-sensitively;
    a NULL list gives NULL and '' gives 0.
    """
    # Guarded so a NULL list is NULL whatever the session's size-of-NULL setting.
    return F.when(c.isNotNull(), F.size(F.filter(F.split(c, sep), lambda e: F.trim(e) == F.lit(word))))


def category_prefix(c: Column, sep: str = " - ") -> Column:
    """The text before the first ``sep``, or the whole text when it has none."""
    return F.split_part(c, F.lit(sep), F.lit(1))
