"""Readers and writers: typed CSV input, single sorted files, no overwrite."""

from __future__ import annotations

import os

import pytest

from quarry.plans import incidents as I
from quarry.plans import loans as L
from quarry.plans import prices as P
from quarry.session import fresh_name
from quarry.sources import read_prices_csv, save_table, write_csv, write_text
from tests.conftest import data_dir


def _one_part(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1, parts
    with open(os.path.join(folder, parts[0])) as fh:
        return fh.read().splitlines()


def test_price_csv_drops_unusable_rows(spark, scratch):
    path = os.path.join(scratch, "prices.csv")
    with open(path, "w") as fh:
        # Made-up price lines for the test, with an empty open, an empty name and a word as a price.
        fh.write("date,open,high,low,close,volume,Name\n")
        fh.write("2021-01-04,1.0,2.0,0.5,1.5,100,AAA\n")
        fh.write("2021-01-05,,2.0,0.5,1.5,100,AAA\n")
        fh.write("2021-01-05,1.0,2.0,0.5,1.5,100,\n")
        fh.write("2021-01-06,abc,2.0,0.5,1.5,100,AAA\n")
        fh.write("2021-01-05,1.0,3.0,0.5,2.5,100,AAA\n")
    complete = P.prices_complete_rows(read_prices_csv(spark, path))
    assert sorted(r["close"] for r in complete.collect()) == [1.5, 2.5]


def test_price_leaderboard_job_writes_three_ordered_lines(spark, scratch):
    src = os.path.join(scratch, "prices")
    spark.read.parquet(data_dir("sf0.01") + "/stock_prices.parquet").write.option("header", True).csv(src)
    out = os.path.join(scratch, "board")
    P.price_leaderboard_job(spark, src, out)
    lines = _one_part(out)
    assert [ln.split(" - ")[0] for ln in lines] == ["2a", "2b", "3"]
    with pytest.raises(Exception):
        P.price_leaderboard_job(spark, src, out)


def test_district_report_job_reads_csv_and_writes_one_sorted_file(spark, scratch):
    inc = os.path.join(scratch, "incidents")
    codes = os.path.join(scratch, "codes")
    spark.read.parquet(data_dir("sf0.01") + "/incidents.parquet").write.option("header", True).csv(inc)
    spark.read.parquet(data_dir("sf0.01") + "/offense_codes.parquet").write.option("header", True).csv(codes)
    out = os.path.join(scratch, "report")
    I.district_report_job(spark, inc, codes, out)
    lines = _one_part(out)
    assert lines[0] == "district,crimes_total,crimes_monthly,frequent_crime_types,lat,lng"
    districts = [ln.split(",")[0] for ln in lines[1:]]
    assert districts == sorted(districts) and len(districts) > 0
    with pytest.raises(Exception):
        I.district_report_job(spark, inc, codes, out)


def test_clean_table_is_new_and_refuses_overwrite(spark, scratch):
    source = fresh_name("raw_loans")
    spark.read.parquet(data_dir("odd") + "/loans.parquet").createOrReplaceTempView(source)
    target = fresh_name("clean_loans")
    table = L.build_clean_loan_table(spark, source, target, os.path.join(scratch, target))
    assert table.count() == L.clean_loans(spark.table(source)).count()
    with pytest.raises(Exception):
        save_table(spark.table(source), target)


def test_write_text_and_csv_refuse_existing_paths(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "line string, pos int")
    out = os.path.join(scratch, "t")
    write_text(df, out, text_col="line", order_by=["pos"], single_file=True)
    assert _one_part(out) == ["a", "b"]
    with pytest.raises(Exception):
        write_text(df, out, text_col="line")
    out2 = os.path.join(scratch, "c")
    write_csv(df, out2, header=True, order_by=["line"], single_file=True)
    assert _one_part(out2) == ["line,pos", "a,1", "b,2"]


def test_exported_csv_keeps_empty_strings_apart_from_null(spark, scratch):
    from quarry.plans import incidents as inc
    from quarry.sources.tables import read_exported_csv

    df = spark.createDataFrame(
        [("A", 1, 2, "", None, 1.5), ("", 0, 0, "x, y", 42.123456789012345, None), ("C,D", 1, 1, 'q "z"', -1.0, 0.0)],
        inc.REPORT_SCHEMA,
    )
    out = os.path.join(scratch, "r")
    inc.write_district_report(df, out)
    back = read_exported_csv(spark, out, inc.REPORT_SCHEMA, header=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_loan_reports_job_reads_the_stored_clean_table(spark, scratch):
    source = fresh_name("raw_loans")
    regions = fresh_name("places")
    spark.read.parquet(data_dir("odd") + "/loans.parquet").createOrReplaceTempView(source)
    spark.read.parquet(data_dir("odd") + "/region_locations.parquet").createOrReplaceTempView(regions)
    clean = fresh_name("clean_loans")
    out = os.path.join(scratch, "reports")
    L.loan_reports_job(spark, source, regions, clean, out, os.path.join(scratch, clean))
    assert sorted(os.listdir(out)) == sorted(L.loan_reports(spark.table(clean), spark.table(regions)))
    got = sorted(map(tuple, spark.read.parquet(os.path.join(out, "loans_by_country")).collect()))
    want = sorted(map(tuple, L.loans_by_country(L.clean_loans(spark.table(source))).collect()))
    assert got == want
