"""Sinks. Like a plain ``DataFrameWriter``, none of them overwrites: writing to
an existing table or path fails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Materialise ``df`` as the new catalog table ``name`` (CREATE TABLE AS).

    Fails if the table exists. With ``path`` the table is external and its
    files live there, e.g. on shared storage.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def _one_sorted_file(df: DataFrame, order_by: Sequence[str | Column] | None, single_file: bool) -> DataFrame:
    # A single output file means a single writer task, which also sorts.
    # Everything before its shuffle stays parallel.
    if single_file:
        one = df.repartition(1)
        return one.sortWithinPartitions(*order_by) if order_by else one
    if order_by:
        return df.orderBy(*order_by)
    return df


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    order_by: Sequence[str | Column] | None = None,
    single_file: bool = False,
) -> None:
    """Export CSV, optionally sorted and as one part file. Fails if ``path`` exists.

    Blanks around values are kept.
    """
    out = _one_sorted_file(df, order_by, single_file)
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("errorifexists").options(header=header, **blanks).csv(path)


def write_csv_headerless(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Export CSV without a header row, as one file by default."""
    write_csv(df, path, header=False, single_file=single_file)


def write_text(
    df: DataFrame,
    path: str,
    text_col: str = "line",
    order_by: Sequence[str | Column] | None = None,
    single_file: bool = False,
) -> None:
    """Export the string column ``text_col`` as text lines, optionally in
    ``order_by`` order and as one file. Fails if ``path`` exists."""
    out = _one_sorted_file(df, order_by, single_file).select(text_col)
    out.write.mode("errorifexists").text(path)
