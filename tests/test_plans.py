"""Physical-plan properties the reports rely on at scale: column pruning and
filter pushdown into the Parquet scan, broadcast lookups, no pair products,
and partial top-k."""

from __future__ import annotations

import contextlib
import io

from quarry.plans import incidents as I
from quarry.plans import loans as L
from quarry.plans import prices as P
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_loan_reports_read_only_the_columns_they_use(spark):
    text = plan(L.loans_by_country_from_tables(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<country:string,dt:string>" in text


def test_complete_price_rows_push_not_null_filters_into_the_scan(spark):
    text = plan(P.price_range_from_tables(spark, data_dir("sf0.01")))
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")][0]
    for c in ("trade_date", "open", "high", "low", "close", "volume", "name"):
        assert f"IsNotNull({c})" in pushed


def test_code_lookup_is_broadcast(spark):
    text = plan(I.incidents_with_crime_type_from_tables(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_pair_work_has_no_product_join(spark):
    for df in (P.pairwise_correlation_from_tables(spark, data_dir("sf0.01")),
               P.aligned_pairs_from_tables(spark, data_dir("sf0.01"))):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_keeps_only_candidates_per_task(spark):
    assert "TakeOrderedAndProject" in plan(P.top_price_range_from_tables(spark, data_dir("sf0.01")))


def test_per_district_ranking_is_limited_before_the_shuffle(spark):
    text = plan(I.top_crime_types_per_district_from_tables(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2


def test_clean_loans_push_the_date_presence_test_into_the_scan(spark):
    text = plan(L.loan_profile_from_tables(spark, data_dir("sf0.01")))
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")][0]
    assert "IsNotNull(dt)" in pushed
