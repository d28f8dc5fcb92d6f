"""IPv4 conversions against SQL, hand-built edge cases and a round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import addresses as A
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_export_matches_sql(spark, duck, folder):
    assert_same(A.ip_decode_export_from_tables(spark, data_dir(folder)), duck(folder), A.IP_DECODE_EXPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_matches_sql(spark, duck, folder):
    assert_same(A.ip_encode_from_tables(spark, data_dir(folder)), duck(folder), A.IP_ENCODE_SQL)


def test_decode_edges(spark):
    df = spark.createDataFrame(
        [(1, 0), (2, 4294967295), (3, None), (4, -1), (5, 4294967296), (6, 3232235521)], "rec_id long, ip_value long"
    )
    got = {r["rec_id"]: r["ip"] for r in A.ip_decode_export(df).collect()}
    assert got == {1: "0.0.0.0", 2: "255.255.255.255", 3: None, 4: None, 5: None, 6: "192.168.0.1"}


def test_encode_edges(spark):
    # Made-up addresses for the test, valid and deliberately malformed.
    texts = ["192.168.0.1", "1.2.3", "0.0.0.256", "010.0.0.1", "1.2.3.4 ", "1.2.3.4.5", "-1.2.3.4", "1..3.4", "", None,
             "255.255.255.255", "a.b.c.d", "1.2.3.٤"]
    df = spark.createDataFrame(list(enumerate(texts)), "rec_id long, ip_text string")
    got = [r["ip_value"] for r in A.ip_encode(df).orderBy("rec_id").collect()]
    assert got == [3232235521, None, None, 167772161, None, None, None, None, None, None, 4294967295, None, None]


def test_round_trip(spark):
    df = spark.range(0, 4294967296, 4294967296 // 5000).select(F.col("id").alias("ip_value"))
    decoded = A.decode_ipv4(df, "ip_value", "ip")
    back = A.encode_ipv4(decoded, "ip", "again")
    assert back.where(F.col("ip_value") != F.col("again")).count() == 0
    assert back.where(F.col("again").isNull()).count() == 0


def test_export_writes_one_headerless_file_and_refuses_overwrite(spark, scratch):
    import os

    df = spark.createDataFrame([(1, 1), (2, 256)], "rec_id long, ip_value long")
    out = os.path.join(scratch, "ips")
    A.ip_decode_export_job(df, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert sorted(fh.read().split()) == ["1,1,0.0.0.1", "2,256,0.0.1.0"]
    with pytest.raises(Exception):
        A.ip_decode_export_job(df, out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_matches_sql(spark, duck, folder):
    assert_same(A.address_inventory_from_tables(spark, data_dir(folder)), duck(folder), A.ADDRESS_INVENTORY_SQL)
