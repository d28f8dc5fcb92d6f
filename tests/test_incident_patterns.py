"""Related incidents, filing delays and the live board against SQL and by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.plans import incident_patterns as P
from quarry.streaming import incidents as S
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (P.crime_type_pairs_from_tables, P.CRIME_TYPE_PAIRS_SQL),
    (P.repeat_incidents_from_tables, P.REPEAT_INCIDENTS_SQL),
    (P.reporting_lag_from_tables, P.REPORTING_LAG_SQL),
    (S.incident_live_board_from_tables, S.INCIDENT_LIVE_BOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, folder, report, sql):
    assert_same(report(spark, data_dir(folder)), duck(folder), sql)


@pytest.mark.parametrize("seed", range(3))
def test_repeats_on_a_busy_street(spark, seed):
    # Made-up incidents: few numbers and many equal times, so that runs of one incident occur.
    rng = random.Random(seed)
    start = dt.datetime(2017, 3, 1)
    rows = [(f"I{rng.randrange(4)}", 1, "MAIN ST", start + dt.timedelta(hours=12 * rng.randrange(120))) for _ in range(40)]
    incidents = spark.createDataFrame(rows, "incident_number string, offense_code int, street string, occurred_on_date timestamp_ntz")
    codes = spark.createDataFrame([(1, "THEFT - BIKE")], "code int, name string")
    events = {(r[0], r[3]) for r in rows}
    repeated = sum(any(n != number and at < t <= at + dt.timedelta(days=2) for n, t in events) for number, at in events)
    assert [tuple(r)[:3] for r in P.repeat_incidents(incidents, codes, days=2).collect()] == [("THEFT", len(events), repeated)]


def test_board_goes_on_after_a_stop(spark, scratch):
    schema = "incident_number string, offense_code int, district string, occurred_on_date timestamp_ntz"
    codes = spark.createDataFrame([(1, "THEFT - BIKE"), (2, "THEFT - CAR"), (3, None)], "code int, name string")

    def board(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/rows")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/rows")
        return {tuple(r)[:2]: r["incidents"] for r in S.update_board(spark, stream, codes, f"{scratch}/state").collect()}

    day = dt.datetime(2018, 5, 1, 23, 30)
    assert board([("a", 1, "A1", day), ("a", 2, "A1", day), ("b", 9, "A1", day)]) == {("A1", "THEFT"): 1}
    later = [("a", 1, "A1", day), ("b", 1, "A1", day), ("c", 3, None, day), (None, 1, "B2", day)]
    assert board(later) == {("A1", "THEFT"): 2, ("Unknown", None): 1}
    assert board([]) == {("A1", "THEFT"): 2, ("Unknown", None): 1}
