"""Small hand-built tables with the awkward rows each operator must handle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_median_by
from quarry.plans import incidents as I
from quarry.plans import loans as L
from quarry.plans import prices as P

LOAN_SCHEMA = (
    "loan_id long, funded_amount double, loan_amount double, activity string, sector string, use string, "
    "country_code string, country string, region string, currency string, partner_id long, posted_time string, "
    "disbursed_time string, funded_time string, term_in_months int, lender_count int, tags string, "
    "borrower_genders string, repayment_interval string, dt string"
)


def loan(spark_rows):
    """Made-up loan rows for the tests, from (loan_id, loan_amount, sector, country, borrower_genders, dt, posted, funded)."""
    out = []
    for i, amount, sector, country, genders, dt_text, posted, funded in spark_rows:
        out.append((i, amount, amount, "a", sector, None, "XX", country, None, "USD", None, posted, None, funded,
                    12, 1, None, genders, "monthly", dt_text))
    return out


def test_valid_dates(spark):
    texts = ["2020-03-04", "n/a", "", None, "2020", "04/03/2021", "2021-02-31", "2021-03-04 ", " 2021-03-04",
             "2021-03-04T10:00", "2021-03-04x", "2020-02-29", "2021-02-29", "\t2021-03-05\n", "2021-03-04 12:00"]
    rows = loan([(i, 100.0, "s", "c", "female", t, None, None) for i, t in enumerate(texts)])
    raw = spark.createDataFrame(rows, LOAN_SCHEMA)
    kept = sorted(r["dt"] for r in L.clean_loans(raw).collect())
    assert kept == sorted(["2020-03-04", "2021-03-04 ", " 2021-03-04", "2021-03-04T10:00", "2020-02-29",
                           "\t2021-03-05\n", "2021-03-04 12:00"])
    reasons = {r["dt"]: r["reason"] for r in L.loan_invalid_dates(raw).collect()}
    assert reasons[None] == "null" and reasons[""] == "empty" and reasons["2021-02-31"] == "invalid"
    assert len(reasons) + len(kept) == len(texts)


def test_epoch_seconds_ignore_session_zone(spark):
    rows = loan([
        (1, 1.0, "s", "c", None, "2014-01-01", "2020-01-01 00:00:00+00:00", ""),
        (2, 1.0, "s", "c", None, "2014-01-01", "2020-01-01 00:00:00-05:30", "2020-01-01 00:00:00"),
        (3, 1.0, "s", "c", None, "2014-01-01", "2020-02-31 00:00:00+00:00", None),
    ])
    out = {r["loan_id"]: r for r in L.loan_epoch_seconds(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()}
    assert out[1]["dt_unix"] == 1388534400
    assert out[1]["posted_time_unix"] == 1577836800
    assert out[2]["posted_time_unix"] == 1577836800 + 5 * 3600 + 1800
    assert out[1]["funded_time_unix"] is None and out[2]["funded_time_unix"] is None
    assert out[3]["posted_time_unix"] is None


def test_gender_counts(spark):
    lists = ["male, female, female", "", None, "female,male", "Female", "female, 0, 1, male", " male "]
    rows = loan([(i, 1.0, "s", "c", g, "2020-01-01", None, None) for i, g in enumerate(lists)])
    out = {r["loan_id"]: (r["female_num"], r["male_num"]) for r in L.loan_gender_counts(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()}
    assert out == {0: (2, 1), 1: (0, 0), 2: (None, None), 3: (1, 1), 4: (0, 0), 5: (1, 1), 6: (0, 1)}


def test_female_majority_skips_ties_and_empty(spark):
    rows = loan([
        (1, 1.0, "s", "even", "female, male", "2020-01-01", None, None),
        (2, 1.0, "s", "none", "", "2020-01-01", None, None),
        (3, 1.0, "s", "more", "female, female, male", "2020-01-01", None, None),
    ])
    out = [tuple(r) for r in L.female_majority_countries(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()]
    assert out == [("more", pytest.approx(2 / 3))]


def test_mean_and_truncated_median(spark):
    rows = loan([(1, 1.9, "s", "c", None, "2020-01-01", None, None), (2, 2.9, "s", "c", None, "2020-01-01", None, None),
                 (3, None, "s", "c", None, "2020-01-01", None, None)])
    out = L.loan_mean_median_by_sector(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()
    assert [(r["sector"], r["loan_avg"], r["loan_median"]) for r in out] == [("s", pytest.approx(2.4), 1.5)]


def test_region_join_counts_each_loan_once(spark):
    rows = loan([(1, 100.0, "s", "C1", None, "2020-01-01", None, None)])
    regions = spark.createDataFrame(
        [(i, "C1", "W") for i in range(3)] + [(9, None, "W"), (10, "C2", "V")],
        "location_id long, country string, world_region string",
    )
    clean = spark.createDataFrame(rows, LOAN_SCHEMA)
    assert [tuple(r) for r in L.loans_by_region(clean, regions).collect()] == [("W", 1)]
    assert [tuple(r) for r in L.loan_sum_by_region(clean, regions).collect()] == [("W", 100.0)]
    assert [tuple(r) for r in L.loans_by_region_fan_out(clean, regions).collect()] == [("W", 3)]
    assert [tuple(r) for r in L.loan_sum_by_region_fan_out(clean, regions).collect()] == [("W", 300.0)]


def test_exact_median_spans_many_slices(spark):
    # One key with many distinct values, so its histogram spans every slice.
    df = spark.range(0, 10001).select(F.lit("hot").alias("k"), F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("small", 1), ("small", 2), ("small", 3), ("small", 10), (None, 4), (None, 9), (None, 5)], "k string, v long")
    ).repartition(8)
    interpolated = {r["k"]: r["median"] for r in exact_median_by(df, "k", "v").collect()}
    lower = {r["k"]: r["median"] for r in exact_median_by(df, "k", "v", lower=True).collect()}
    assert interpolated == {"hot": 5000.0, "small": 2.5, None: 5.0}
    assert lower == {"hot": 5000, "small": 2, None: 5}


PRICE_SCHEMA = "trade_date date, open double, high double, low double, close double, volume double, name string"


def price(name, day, close, low=None, high=None):
    return (day, close, high if high is not None else close, low if low is not None else close, close, 1.0, name)


def test_range_and_gain_edges(spark):
    thu, fri, mon = dt.date(2021, 1, 7), dt.date(2021, 1, 8), dt.date(2021, 1, 11)
    rows = [price("A", thu, 10.0), price("A", fri, 11.0), price("A", mon, 22.0),
            price("B", thu, 1.0), price("B", fri, 2.0),
            (thu, 10.0, 12.0, 10.0, 11.0, 1.0, "R"), (fri, 11.0, 15.0, 11.0, 12.0, 1.0, "R"),
            (thu, None, 1.0, 1.0, 1.0, 1.0, "X"), (thu, 1.0, 1.0, 1.0, 1.0, 1.0, "")]
    complete = P.prices_complete_rows(spark.createDataFrame(rows, PRICE_SCHEMA))
    assert complete.count() == 7
    ranges = {r["name"]: r["price_range"] for r in P.price_range(complete).collect()}
    assert ranges["R"] == 5.0
    seeded = {r["name"]: r["price_range"] for r in P.price_range_zero_seeded(complete).collect()}
    assert seeded["R"] == 15.0
    gains = {r["name"]: r["max_gain"] for r in P.max_daily_gain(complete).collect()}
    assert gains["A"] == pytest.approx(0.1) and gains["B"] == pytest.approx(1.0)


def test_densify_and_correlation_edges(spark):
    d = [dt.date(2021, 1, i) for i in range(1, 5)]
    rows = [price("A", d[0], 1.0), price("A", d[2], 3.0), price("B", d[1], 2.0)]
    dense = P.densify_daily_close(P.prices_complete_rows(spark.createDataFrame(rows, PRICE_SCHEMA)))
    assert dense.count() == 6 and dense.where(F.col("close").isNull()).count() == 3
    rows = [price(n, d[i], v) for n, vals in {"A": [1, 2, 3], "B": [2, 4, 6], "C": [3, 2, 1], "K": [5, 5, 5]}.items()
            for i, v in enumerate(vals)] + [price("S", d[0], 1.0), price("N", d[0], -1.0), price("N", d[1], -2.0)]
    corr = {(r["name_a"], r["name_b"]): r["r"] for r in
            P.pairwise_correlation(spark.createDataFrame([tuple(map(lambda x: float(x) if isinstance(x, int) else x, r)) for r in rows], PRICE_SCHEMA)).collect()}
    assert corr == {("A", "B"): pytest.approx(1.0), ("A", "C"): pytest.approx(-1.0), ("B", "C"): pytest.approx(-1.0)}


INCIDENT_SCHEMA = (
    "incident_number string, offense_code int, district string, year int, month int, lat double, long double"
)


def test_district_report_edges(spark):
    # Made-up incident rows for the test.
    rows = []
    # Monthly counts 1, 2, 3, 10 in D1; crime types b 5, a 5, c 2, d 2 and NULL 2 over the same rows.
    month_sizes = {1: 1, 2: 2, 3: 3, 4: 10}
    codes_cycle = [2] * 5 + [1] * 5 + [3] * 2 + [4] * 2 + [5] * 2
    k = 0
    for m, n in month_sizes.items():
        for _ in range(n):
            rows.append((f"I{k}", codes_cycle[k], "D1", 2021, m, 42.0, -71.0))
            k += 1
    rows.append(("I99", 999, "D2", 2021, 1, None, None))  # D2 has no known code
    rows.append((None, 1, None, 2021, 1, -1.0, -1.0))  # no district, no number
    codes = spark.createDataFrame(
        [(1, "a - x"), (2, "b"), (3, "c - y - z"), (4, "d-e"), (5, None), (1, "z - later")], "code int, name string"
    )
    incidents = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    report = {r["district"]: r for r in I.district_report(incidents, codes).collect()}
    assert set(report) == {"D1", "Unknown"}
    d1 = report["D1"]
    assert d1["crimes_total"] == 16 and d1["crimes_monthly"] == 2
    assert d1["frequent_crime_types"] == "a, b, c"
    assert report["Unknown"]["crimes_total"] == 0 and report["Unknown"]["frequent_crime_types"] == "a"
    fan = {r["district"]: r["frequent_crime_types"] for r in I.district_report_fan_out(incidents, codes).collect()}
    assert fan["D1"] == "a, b, z"


def test_null_crime_type_is_skipped_not_replaced(spark):
    freq = spark.createDataFrame(
        [("D", "b", 5), ("D", "a", 5), ("D", None, 4), ("D", "c", 1), ("E", None, 3)],
        "district string, crime_type string, crime_type_frequency long",
    )
    out = {r["district"]: r["frequent_crime_types"] for r in I.top_crime_types(freq).collect()}
    assert out == {"D": "a, b", "E": ""}


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_bucketed_pair_alignment_equals_plain_self_join(spark, buckets):
    from quarry.operators.series import align_pairs

    # Day 0 holds every ticker (a hot day); the other days hold a few each.
    rows = [(f"T{i:02d}", dt.date(2021, 1, 1), float(i)) for i in range(40)]
    rows += [(f"T{i:02d}", dt.date(2021, 1, 1 + d), float(i * d)) for d in range(1, 6) for i in range(d, 40, 7)]
    daily = spark.createDataFrame(rows, "name string, trade_date date, close double")
    got = sorted(tuple(r) for r in align_pairs(daily, "name", "trade_date", "close", buckets=buckets).collect())
    a, b = daily.alias("a"), daily.alias("b")
    plain = a.join(b, (F.col("a.trade_date") == F.col("b.trade_date")) & (F.col("a.name") < F.col("b.name"))).select(
        F.col("a.name"), F.col("b.name"), F.col("a.trade_date"), F.col("a.close"), F.col("b.close")
    )
    assert got == sorted(tuple(r) for r in plain.collect())
    assert len(got) == 40 * 39 // 2 + sum(len(range(d, 40, 7)) * (len(range(d, 40, 7)) - 1) // 2 for d in range(1, 6))


def test_aligned_pairs_come_in_runs_of_the_same_first_key(spark):
    from quarry.operators.series import align_pairs

    rows = [(f"T{i:02d}", dt.date(2021, 1, 1 + d), float(i * d)) for d in range(5) for i in range(40)]
    daily = spark.createDataFrame(rows, "name string, trade_date date, close double")
    parts = align_pairs(daily, "name", "trade_date", "close").rdd.map(lambda r: (r[2], r[0], r[1])).glom().collect()
    runs = [here[:2] for part in parts for before, here in zip([(None,) * 3, *part], part) if here[:2] != before[:2]]
    assert len(runs) == len(set(runs)) == 5 * 39
    assert all(a[2] < b[2] for part in parts for a, b in zip(part, part[1:]) if a[:2] == b[:2])


@pytest.mark.parametrize(("block_size", "slice_days"), [(1, 1024), (3, 4), (7, 1), (256, 10), (256, 1024)])
def test_blocked_correlation_equals_aligned_moments(spark, block_size, slice_days):
    import random

    from quarry.operators.series import align_pairs, pair_correlation, pair_correlation_blocked

    rng = random.Random(block_size)
    rows = []
    for t in range(25):
        for d in range(30):
            if rng.random() < 0.7:
                # Some tickers are flat throughout, some flat on a stretch of days.
                v = 5.0 if t % 9 == 0 else (2.0 if t % 7 == 0 and d < 15 else round(rng.uniform(1, 100), 2))
                rows.append((f"T{t:02d}", dt.date(2021, 1, 1) + dt.timedelta(days=d), v))
    daily = spark.createDataFrame(rows, "name string, trade_date date, close double")
    blocked = {(r[0], r[1]): (r[2], r[3]) for r in
               pair_correlation_blocked(daily, "name", "trade_date", "close", block_size=block_size, slice_days=slice_days).collect()}
    moments = {(r[0], r[1]): (r[2], r[3]) for r in pair_correlation(align_pairs(daily, "name", "trade_date", "close")).collect()}
    assert blocked.keys() == moments.keys()
    for pair, (r, n) in moments.items():
        assert blocked[pair][1] == n
        assert blocked[pair][0] == pytest.approx(r, rel=1e-9, abs=1e-12)


def test_mean_and_median_with_a_hot_key_match_brute_force(spark):
    import numpy as np

    from quarry.operators.quantiles import mean_median_by

    # A third of the rows share one key; values are spread so its histogram spans every slice.
    df = spark.range(0, 300000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        ((F.col("id") * 7919) % 100003 / F.lit(7.0)).alias("v"),
    )
    got = {r["k"]: (r["mean"], r["median"], r["n"]) for r in mean_median_by(df, "k", "v", count="n").collect()}
    pdf = df.toPandas()
    for key, vals in pdf.groupby("k")["v"]:
        arr = vals.to_numpy()
        mean, median, n = got[key]
        assert n == len(arr)
        assert mean == pytest.approx(arr.mean(), rel=1e-12)
        assert median == pytest.approx(float(np.median(arr)), rel=1e-12)


def test_exports_keep_blanks_around_values(spark, scratch):
    from quarry.sources.sinks import write_csv
    from quarry.sources.tables import read_exported_csv

    rows = [(" A1 ", "THEFT "), ("A1", "THEFT")]
    write_csv(spark.createDataFrame(rows, "district string, kind string"), scratch + "/out", order_by=["district"], single_file=True)
    back = read_exported_csv(spark, scratch + "/out", "district string, kind string", header=True)
    assert [tuple(r) for r in back.collect()] == sorted(rows)


def test_a_key_without_any_number_has_no_correlation(spark):
    from quarry.operators.series import pair_correlation_blocked

    rows = [(k, d, float("nan") if k == "N" else d * (1.0 if k == "A" else -2.0)) for k in "ABN" for d in range(5)]
    found = pair_correlation_blocked(spark.createDataFrame(rows, "k string, d int, v double"), "k", "d", "v").collect()
    assert [(r["name_a"], r["name_b"], round(r["r"], 9), r["days"]) for r in found] == [("A", "B", -1.0, 5)]


def test_a_district_with_a_line_break_survives_the_export(spark, scratch):
    # Made-up incidents: the district's name holds a line break, a quote and a comma.
    names = ["A\n1", 'B "2", c', "D4"]
    rows = [(f"I{i}", 1, names[i % 3], dt.datetime(2021, 1 + i % 4, 1), 2021, 1 + i % 4, 42.0, -71.0) for i in range(24)]
    schema = "incident_number string, offense_code int, district string, occurred_on_date timestamp_ntz, year int, month int, lat double, long double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/incidents.parquet")
    spark.createDataFrame([(1, "LARCENY - OTHER")], "code int, name string").write.parquet(f"{scratch}/offense_codes.parquet")
    found = I.district_report_from_tables(spark, scratch).collect()
    assert sorted((r["district"], r["crimes_total"]) for r in found) == sorted((name, 8) for name in names)


@pytest.mark.parametrize("shifted", [False, True])
def test_largest_gain_over_repeated_days_equals_all_combinations(spark, shifted):
    import random

    rng = random.Random(5)
    closes = [-3.0, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 4.0]
    rows = [(f"T{t}", dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(6)), rng.choice(closes)) for t in range(40) for _ in range(9)]
    days = spark.createDataFrame(rows, "name string, trade_date date, close double")
    expected = {}
    for name, day, close in rows:
        for other, before, previous in rows:
            divisor = previous - 1 if shifted else previous
            if name == other and before == day - dt.timedelta(days=1) and divisor:
                gain = close / divisor if shifted else close / divisor - 1
                expected[name] = max(expected.get(name, gain), gain)
    assert {r["name"]: r["max_gain"] for r in P.max_daily_gain(days, shifted).collect()} == expected
