"""Incident reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from quarry.plans import incidents as I
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (I.district_report_from_tables, I.DISTRICT_REPORT_SQL, True),
    (I.district_report_fan_out_from_tables, I.DISTRICT_REPORT_FAN_OUT_SQL, True),
    (I.district_totals_from_tables, I.DISTRICT_TOTALS_SQL, False),
    (I.monthly_incident_counts_from_tables, I.MONTHLY_INCIDENT_COUNTS_SQL, False),
    (I.median_monthly_count_from_tables, I.MEDIAN_MONTHLY_COUNT_SQL, False),
    (I.crime_type_lookup_from_tables, I.CRIME_TYPE_LOOKUP_SQL, False),
    (I.crime_type_frequency_from_tables, I.CRIME_TYPE_FREQUENCY_SQL, False),
    (I.crime_type_frequency_fan_out_from_tables, I.CRIME_TYPE_FREQUENCY_FAN_OUT_SQL, False),
    (I.top_crime_types_per_district_from_tables, I.TOP_CRIME_TYPES_PER_DISTRICT_SQL, False),
    (I.district_centroids_from_tables, I.DISTRICT_CENTROIDS_SQL, False),
    (I.incidents_with_crime_type_from_tables, I.INCIDENTS_WITH_CRIME_TYPE_SQL, False),
    (I.crime_type_monthly_trend_from_tables, I.CRIME_TYPE_MONTHLY_TREND_SQL, False),
    (I.incident_hour_profile_from_tables, I.INCIDENT_HOUR_PROFILE_SQL, False),
    (I.offense_group_share_from_tables, I.OFFENSE_GROUP_SHARE_SQL, False),
    (I.street_hotspots_from_tables, I.STREET_HOTSPOTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, folder, report, sql, ordered):
    assert_same(report(spark, data_dir(folder)), duck(folder), sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_incidents_estimate_within_five_percent(spark, duck, folder):
    got = {r["district"]: r["distinct_incidents"] for r in I.district_distinct_incidents_approx_from_tables(spark, data_dir(folder)).collect()}
    exact = dict(
        duck(folder)
        .sql("SELECT coalesce(district, 'Unknown'), count(DISTINCT incident_number) FROM incidents GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)
