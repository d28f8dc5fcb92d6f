"""Whole reports and jobs, composed from the operators.

Each module covers one data set. Its functions come in two layers: the
report itself, a function of DataFrames, and a ``*_from_tables`` function of
``(spark, base_dir)`` that loads the Parquet tables stored under
``base_dir`` and calls it. ``*_SQL`` constants state the same report in SQL
over tables registered under their own names; the tests run them in DuckDB
and compare.
"""
