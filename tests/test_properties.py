"""Column rules checked against plain-Python versions of the same rules on
many generated values, evaluated by Spark in one pass each."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from quarry.functions.clients import client_fields
from quarry.functions.dates import leading_date, offset_timestamp_epoch_seconds
from quarry.functions.ipv4 import ipv4_from_long, ipv4_to_long
from quarry.functions.text import count_list_entries

RNG = random.Random(7)


def _strings(alphabet: str, n: int, max_len: int) -> list[str]:
    return ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(0, max_len))) for _ in range(n)]


def _eval(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def py_client(line):
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if len(pieces) < 3 or not re.fullmatch(r"[+-]?[0-9]+", pieces[2]):
        return None
    age = int(pieces[2])
    if not -(2**31) <= age < 2**31:
        return None
    return (pieces[0], pieces[1], age)


def test_client_lines_follow_the_split_rule(spark):
    lines = _strings(" aF1+-\t90\n", 3000, 12) + ["a F 2147483648", "a F -2147483648", "a F 99999999999", "a F 30\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = [tuple(r) if r["age"] is not None else None
           for r in df.orderBy("i").select(*client_fields(F.col("value"))).collect()]
    assert got == [py_client(v) for v in lines]


def py_ipv4_text(text):
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", text)
    if not m or any(int(g) > 255 for g in m.groups()):
        return None
    a, b, c, d = (int(g) for g in m.groups())
    return ((a * 256 + b) * 256 + c) * 256 + d


def test_ipv4_text_rule(spark):
    texts = _strings("0123456789.. 5\n", 3000, 16) + ["1.2.3.4", "255.255.255.255", "256.1.1.1", "001.002.003.004", "1.2.3.4\n"]
    assert _eval(spark, texts, ipv4_to_long) == [py_ipv4_text(t) for t in texts]


def test_ipv4_numbers_decode_and_encode_back(spark):
    nums = [RNG.randint(-5, 2**32 + 5) for _ in range(3000)] + [0, 2**32 - 1, 2**32, -1]
    decoded = _eval(spark, nums, ipv4_from_long, "long")
    for n, text in zip(nums, decoded):
        if 0 <= n < 2**32:
            assert text == ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))
            assert py_ipv4_text(text) == n
        else:
            assert text is None


def test_entry_counts_match_python(spark):
    tokens = ["female", "male", "Female", " male", "male ", "", "0", "femalex"]
    lists = [",".join(RNG.choice(tokens) for _ in range(RNG.randint(0, 5))) for _ in range(2000)] + [None]
    got = _eval(spark, lists, lambda c: F.struct(count_list_entries(c, "female"), count_list_entries(c, "male")))
    for value, counts in zip(lists, got):
        if value is None:
            assert tuple(counts) == (None, None)
        else:
            entries = [e.strip(" ") for e in value.split(",")]
            assert tuple(counts) == (entries.count("female"), entries.count("male"))


def py_leading_date(text):
    t = re.sub(r"^\s+|\s+$", "", text)
    if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def test_leading_dates_match_calendar(spark):
    texts = []
    for _ in range(3000):
        y, m, d = RNG.randint(1999, 2025), RNG.randint(0, 13), RNG.randint(0, 32)
        tail = RNG.choice(["", " ", "T", "x", " 10:00", "\t", "/"])
        head = RNG.choice(["", " ", "\n"])
        texts.append(f"{head}{y:04d}-{m:02d}-{d:02d}{tail}")
    texts += ["2020", "n/a", "", "04/03/2021"]
    assert _eval(spark, texts, leading_date) == [py_leading_date(t) for t in texts]


def test_offset_timestamps_match_python(spark):
    texts = []
    for _ in range(2000):
        y, mo, d = RNG.randint(2019, 2024), RNG.randint(1, 12), RNG.randint(1, 31)
        h, mi, s = RNG.randint(0, 24), RNG.randint(0, 59), RNG.randint(0, 59)
        sign, oh, om = RNG.choice("+-"), RNG.randint(0, 14), RNG.choice([0, 30, 45])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{sign}{oh:02d}:{om:02d}")
    texts += ["2020-01-01 00:00:00", "", "2020-01-01T00:00:00+00:00", "2020-01-01 00:00:00+00:00\n"]

    def py(t):
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2})", t)
        if not m:
            return None
        try:
            local = dt.datetime(*(int(g) for g in m.groups()[:6]), tzinfo=dt.timezone.utc)
        except ValueError:
            return None
        offset = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9)))
        return int((local - (offset if m.group(7) == "+" else -offset)).timestamp())

    assert _eval(spark, texts, offset_timestamp_epoch_seconds) == [py(t) for t in texts]
