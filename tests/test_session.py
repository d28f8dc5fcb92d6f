"""Scratch locations and checkpoints."""

from __future__ import annotations

from quarry.session import checkpoint_root, fresh_name, fresh_path, materialize


def test_fresh_locations_never_repeat(spark):
    assert fresh_path(spark, "x") != fresh_path(spark, "x")
    assert fresh_name("t") != fresh_name("t")
    assert fresh_path(spark, "x").startswith(checkpoint_root(spark))


def test_materialize_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
