"""Client-line parsing, its quarantine, and the streaming running mean."""

from __future__ import annotations

import os

import pytest

from quarry.plans import clients as C
from quarry.streaming import clients as S
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_sql(spark, duck, folder):
    assert_same(C.parse_client_lines_from_tables(spark, data_dir(folder)), duck(folder), C.PARSE_CLIENT_LINES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_match_sql(spark, duck, folder):
    assert_same(C.client_line_rejects_from_tables(spark, data_dir(folder)), duck(folder), C.CLIENT_LINE_REJECTS_SQL)


def test_parse_edges(spark):
    # Made-up client lines for the test, well-formed and deliberately malformed.
    lines = ["ana F 30", "ana F 30 vip", " ana F 30", "ana  F 30", "ana F", "ana F old", "ana F 7.5", "",
             "ana\tF 30", "bo M +41", "cy f -3", "di X 2147483648", "ed M 2147483647", "fa F 30 ", "gu F 030"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(tuple(r) for r in C.parse_client_lines(df).collect())
    assert got == sorted([("ana", "F", 30), ("ana", "F", 30), ("bo", "M", 41), ("cy", "f", -3),
                          ("ed", "M", 2147483647), ("fa", "F", 30), ("gu", "F", 30)])
    rejects = sorted(r["value"] for r in C.client_line_rejects(df).collect())
    assert len(rejects) + len(got) == len(lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, duck, folder):
    assert_same(S.running_gender_age_from_tables(spark, data_dir(folder)), duck(folder), C.RUNNING_GENDER_AGE_SQL)


def test_stream_resumes_after_restart(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    checkpoint = os.path.join(scratch, "checkpoint")

    def run(name):
        lines = S.read_line_stream(spark, "text", source)
        q = S.write_snapshots(S.running_mean_age(lines), checkpoint, name, availableNow=True)
        q.awaitTermination()
        return {r["gender"]: r["avg_age"] for r in spark.table(name).collect()}

    with open(os.path.join(source, "1.txt"), "w") as fh:
        fh.write("a F 10\na F\n")
    assert run("restart_one") == {"F": 10.0}
    with open(os.path.join(source, "2.txt"), "w") as fh:
        fh.write("b F 20 x\nc M 7.5\n")
    assert run("restart_two") == {"F": 15.0}


def test_stream_over_many_micro_batches_equals_batch(spark, scratch):
    source = os.path.join(scratch, "lines")
    os.makedirs(source)
    table = spark.read.parquet(data_dir("sf0.01") + "/client_lines.parquet")
    rows = [r["value"] for r in table.collect()]
    for i in range(5):
        with open(os.path.join(source, f"part-{i}.txt"), "w") as fh:
            fh.write("\n".join(rows[i::5]) + "\n")
    lines = S.read_line_stream(spark, "text", source, maxFilesPerTrigger="1")
    query = S.write_snapshots(S.running_mean_age(lines), os.path.join(scratch, "ckpt"), "many_batches", availableNow=True)
    query.awaitTermination()
    assert len(query.recentProgress) >= 5
    streamed = {r["gender"]: r["avg_age"] for r in spark.table("many_batches").collect()}
    text = spark.read.text(source)
    batch = {r["gender"]: r["avg_age"] for r in C.mean_age_by_gender(C.parse_client_lines(text)).collect()}
    assert streamed.keys() == batch.keys()
    for g, v in batch.items():
        assert streamed[g] == pytest.approx(v, rel=1e-12)


def test_snapshots_can_go_to_a_batch_function(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    for i, text in enumerate(["a F 10\nb M 20\n", "c F 30\n"]):
        with open(os.path.join(source, f"{i}.txt"), "w") as fh:
            fh.write(text)
    seen = []

    def keep(batch, epoch):
        seen.append((epoch, sorted(tuple(r) for r in batch.collect())))

    lines = S.read_line_stream(spark, "text", source, maxFilesPerTrigger="1")
    S.write_snapshots(
        S.running_mean_age(lines), os.path.join(scratch, "ckpt"), "to_function", foreach_batch=keep, availableNow=True
    ).awaitTermination()
    # Every micro-batch hands over the whole running table; files may be taken in either order.
    assert [epoch for epoch, _ in seen] == [0, 1]
    assert seen[0][1] in ([("F", 10.0), ("M", 20.0)], [("F", 30.0)])
    assert seen[1][1] == [("F", 20.0), ("M", 20.0)]


def test_a_table_of_several_files_is_read_whole_and_resumed(spark, scratch):
    table = spark.read.parquet(data_dir("sf0.01") + "/client_lines.parquet")
    folder = os.path.join(scratch, "client_lines.parquet")
    table.repartition(3).write.parquet(folder)
    batch = {r["gender"]: r["avg_age"] for r in C.mean_age_by_gender(C.parse_client_lines(table)).collect()}

    def run():
        found = S.running_gender_age_from_tables(spark, scratch, state_dir=os.path.join(scratch, "state"))
        return {r["gender"]: r["avg_age"] for r in found.collect()}

    assert run() == pytest.approx(batch)
    assert run() == pytest.approx(batch)  # a restart without new lines
    spark.createDataFrame([("new Q 41",)], "value string").write.mode("append").parquet(folder)  # a made-up line
    assert run() == pytest.approx(batch | {"Q": 41.0})


def test_old_snapshots_go_and_a_restart_returns_the_whole_table(spark, scratch):
    source, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    os.makedirs(source)
    for i in range(8):  # made-up lines
        with open(os.path.join(source, f"{i}.txt"), "w") as fh:
            fh.write(f"a F {10 + i}\nb M 20\n")
    lines = S.read_line_stream(spark, "text", source, maxFilesPerTrigger="1")
    expected = {"F": 13.5, "M": 20.0}
    for _ in range(2):
        assert {r["gender"]: r["avg_age"] for r in S.latest_snapshot(spark, lines, state).collect()} == expected
        assert len([f for f in os.listdir(os.path.join(state, "snapshots")) if f.startswith("epoch=")]) == S.KEPT_SNAPSHOTS
