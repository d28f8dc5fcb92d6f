"""Loan reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from quarry.plans import loans as L
from tests.compare import assert_same
from tests.conftest import data_dir

# (report over the stored tables, its SQL, whether row order is part of the answer)
CASES = [
    (L.loan_clean_table_from_tables, L.LOAN_CLEAN_TABLE_SQL, False),
    (L.loan_profile_from_tables, L.LOAN_PROFILE_SQL, False),
    (L.loan_missing_counts_from_tables, L.LOAN_MISSING_COUNTS_SQL, False),
    (L.loan_epoch_seconds_from_tables, L.LOAN_EPOCH_SECONDS_SQL, False),
    (L.loans_by_country_from_tables, L.LOANS_BY_COUNTRY_SQL, True),
    (L.loans_by_region_from_tables, L.LOANS_BY_REGION_SQL, True),
    (L.loans_by_region_fan_out_from_tables, L.LOANS_BY_REGION_FAN_OUT_SQL, True),
    (L.borrower_gender_totals_from_tables, L.BORROWER_GENDER_TOTALS_SQL, False),
    (L.female_majority_countries_from_tables, L.FEMALE_MAJORITY_COUNTRIES_SQL, True),
    (L.loan_gender_counts_from_tables, L.LOAN_GENDER_COUNTS_SQL, False),
    (L.loan_sum_by_sector_from_tables, L.LOAN_SUM_BY_SECTOR_SQL, True),
    (L.loan_mean_median_by_sector_from_tables, L.LOAN_MEAN_MEDIAN_BY_SECTOR_SQL, True),
    (L.loan_sum_by_region_from_tables, L.LOAN_SUM_BY_REGION_SQL, True),
    (L.loan_sum_by_region_fan_out_from_tables, L.LOAN_SUM_BY_REGION_FAN_OUT_SQL, True),
    (L.loan_region_sector_summary_from_tables, L.LOAN_REGION_SECTOR_SUMMARY_SQL, False),
    (L.loan_monthly_volume_from_tables, L.LOAN_MONTHLY_VOLUME_SQL, False),
    (L.funding_delay_by_sector_from_tables, L.FUNDING_DELAY_BY_SECTOR_SQL, False),
    (L.loan_country_report_from_tables, L.LOAN_COUNTRY_REPORT_SQL, False),
    (L.loan_invalid_dates_from_tables, L.LOAN_INVALID_DATES_SQL, False),
    (L.loan_partner_report_from_tables, L.LOAN_PARTNER_REPORT_SQL, False),
    (L.repayment_interval_mix_from_tables, L.REPAYMENT_INTERVAL_MIX_SQL, False),
    (L.lender_count_by_country_from_tables, L.LENDER_COUNT_BY_COUNTRY_SQL, False),
    (L.loan_term_by_activity_from_tables, L.LOAN_TERM_BY_ACTIVITY_SQL, False),
    (L.lender_concentration_from_tables, L.LENDER_CONCENTRATION_SQL, False),
    (L.lending_by_place_from_tables, L.LENDING_BY_PLACE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, folder, report, sql, ordered):
    assert_same(report(spark, data_dir(folder)), duck(folder), sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_is_a_value_near_the_middle_rank(spark, duck, folder):
    got = {r["sector"]: r["loan_median_approx"] for r in L.loan_median_by_sector_approx_from_tables(spark, data_dir(folder)).collect()}
    con = duck(folder)
    values = {}
    for sector, amount in con.sql(f"SELECT sector, loan_amount FROM ({L.CLEAN_LOANS_SQL}) WHERE loan_amount IS NOT NULL").fetchall():
        values.setdefault(sector, []).append(amount)
    assert set(got) == set(values)
    for sector, vals in values.items():
        m, n = got[sector], len(vals)
        assert m in vals
        assert sum(v < m for v in vals) <= n / 2 + n / 100
        assert sum(v <= m for v in vals) >= n / 2 - n / 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_loans_are_whole_rows_with_the_highest_lender_count(spark, duck, folder):
    current = L.loan_current_table_from_tables(spark, data_dir(folder))
    got = [tuple(r) for r in current.collect()]
    con = duck(folder)
    assert set(got) <= set(con.sql(L.CLEAN_LOANS_SQL).fetchall())
    counts = {r[current.columns.index("loan_id")]: r[current.columns.index("lender_count")] for r in got}
    assert len(counts) == len(got)
    assert counts == dict(con.sql(f"SELECT loan_id, max(lender_count) FROM ({L.CLEAN_LOANS_SQL}) GROUP BY 1").fetchall())
    assert sorted(map(str, L.current_loans(current).collect())) == sorted(map(str, current.collect()))


def test_mean_counts_amounts_beyond_the_integer_range(spark):
    clean = spark.createDataFrame([("food", 1.9), ("food", 2.9), ("food", 3e20), ("arts", -1.5), ("arts", None)], "sector string, loan_amount double")
    found = [tuple(r) for r in L.loan_mean_median_by_sector(clean).collect()]
    assert found == [("food", 1e20, 2.0), ("arts", -1.5, -1.0)]
