"""Archives and chat records read back exactly; vector search against brute force."""

from __future__ import annotations

import gzip
import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.chat import canonical_turns, conversation_digests, format_turns, read_turns, unknown_records
from quarry.llm.vector_search import top_k
from quarry.llm.web_archive import gzip_members, parse_record, read_archives, record, write_archives

PAGES = [
    (1, "http://a.example/ü?q=1 2\r\nX: y", "<p>" + "same " * 40),
    (2, None, "<p>" + "same " * 40),
    (3, "http://b.example", "short"),
    (4, "http://b.example", "short"),
    (5, "", None),
    (None, "http://c.example", "no id " * 30),
    (2, None, "<p>" + "same " * 40),
]


def test_archives_are_read_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "record_id long, uri string, html string")
    pages = pages.select("record_id", "uri", F.encode("html", "UTF-8").alias("payload"), F.lit(1).alias("payload_digest2"))
    archives = write_archives(pages, f"file://{scratch}/archives", archive_bytes=300)
    rows = read_archives(archives).collect()
    assert len(rows) == len(PAGES) and archives.count() > 1
    texts = {i: (t or "").encode() for i, _, t in PAGES}
    for r in rows:
        assert r["payload_bytes"] == len(texts[r["record_id"]])
        assert r["refers_to"] == (1 if r["record_id"] == 2 else None)
        assert r["payload"] == (None if r["record_type"] == "revisit" else texts[r["record_id"]])
    assert not any("\n" in (r["uri"] or "") for r in rows)
    assert write_archives(pages.limit(0), f"file://{scratch}/none").collect() == []


def test_damaged_archives_are_noticed():
    good = record(1, "u", b"payload", "239f59ed55e737c77147cf55ad0c1b030b6d7ee748a7426952f9b852d5a935e5", None, "2020-01-01T00:00:00Z")
    assert parse_record(good)["payload"] == b"payload"
    for bad in (good.replace(b"payload\r\n", b"payl0ad\r\n"), good[:-5]):
        with pytest.raises(ValueError):
            parse_record(bad)

    class Stream:
        def __init__(self, content: bytes):
            self.content = content

        def read(self, n: int) -> bytes:
            part, self.content = self.content[:7], self.content[7:]
            return part

    packed = gzip.compress(b"one") + gzip.compress(b"") + gzip.compress(b"three" * 100)
    assert list(gzip_members(Stream(packed))) == [b"one", b"", b"three" * 100]
    with pytest.raises(ValueError):
        list(gzip_members(Stream(packed[:-9])))


# Made-up chat records, one per layout, then records that no layout describes.
RECORDS = [
    {"conv_id": 1, "turn": 0, "role": "user", "text": "</s>[INST] \\ ok <\\s> [/INST]"},
    {"id": 1, "index": 1, "from": "gpt", "value": "fine</s>\\"},
    {"id": 2, "index": 0, "prompt": "p", "completion": None},
    {"meta": {"id": 3, "index": 0}, "instruction": "do", "output": "done"},
    {"meta": {"id": 4, "index": 2}, "messages": [{"role": "odd\nrole<s>", "content": "a"}, {"role": "assistant", "content": "b"}]},
    {"conv_id": None, "turn": None, "role": None, "text": None},
]
UNKNOWN = ['{"other": 1}', "no json", None, "[]"]


def test_layouts_become_canonical_turns(spark):
    records = spark.createDataFrame([(json.dumps(r),) for r in RECORDS] + [(u,) for u in UNKNOWN], "record string")
    turns = canonical_turns(records)
    wanted = {
        (1, 0, 0, "user", RECORDS[0]["text"]), (1, 1, 0, "assistant", "fine</s>\\"), (2, 0, 0, "user", "p"), (2, 0, 1, "assistant", ""),
        (3, 0, 0, "user", "do"), (3, 0, 1, "assistant", "done"), (4, 2, 0, "odd\nrole<s>", "a"), (4, 2, 1, "assistant", "b"), (None, None, 0, "", ""),
    }
    assert {tuple(r) for r in turns.collect()} == wanted
    assert {r["record"] for r in unknown_records(records).collect()} == set(UNKNOWN)

    back = read_turns(format_turns(turns)).collect()
    assert {(r["conv_id"], r["turn"], r["part"], r["role"], r["text"]) for r in back} == wanted
    for r in back:
        inner = r["formatted"][3:-4] if r["role"] == "assistant" else r["formatted"][6:-7]
        assert not any(marker in inner for marker in ("<s>", "</s>", "[INST]", "[/INST]"))
        assert r["learned"] == (r["text"] if r["role"] == "assistant" else "")
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(records).collect()}
    assert digests == {1: (2, 9), 2: (2, 0), 3: (2, 4), 4: (2, 1), None: (1, 0)}
    assert conversation_digests(records.limit(0)).collect() == []


def test_long_records_are_read_like_short_ones(spark, monkeypatch):
    records = spark.createDataFrame([(json.dumps(r),) for r in RECORDS] + [(u,) for u in UNKNOWN], "record string")
    turns, left = (sorted(map(str, df.collect())) for df in (canonical_turns(records), unknown_records(records)))
    monkeypatch.setattr("quarry.llm.chat.LONG_RECORD", 1)
    assert sorted(map(str, canonical_turns(records).collect())) == turns
    assert sorted(map(str, unknown_records(records).collect())) == left


def test_a_turn_beyond_the_limit_of_the_json_parser(spark):
    """Made-up chat: one answer of 20,000,001 characters next to a short question."""
    answer = F.repeat(F.when(F.col("id") >= 0, "a\\<s>b"), 20_000_001 // 6 + 1).substr(1, 20_000_001)
    turns = spark.range(2).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") == 0, "why?").otherwise(answer).alias("text"),
    )
    text = ("a\\<s>b" * 3_333_334)[:20_000_001]
    (found,) = conversation_digests(turns.select(F.to_json(F.struct("*")).alias("record"))).collect()
    assert (found["n_turns"], found["loss_chars"]) == (2, 20_000_001)
    assert found["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert found["turns_sha256"] == hashlib.sha256(f"user\nwhy?\nassistant\n{text}\n".encode()).hexdigest()


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (700, 6))
    vectors[100:300] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (902, [1, 2]), (905, [3, 4]), (910, []), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    found = {}
    for r in top_k(table, F.col("id") % 5 == 0, k=8, shard_rows=200, query_block=60).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for q in range(0, 700, 5):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:8]
        assert found.pop(q) == [(i, scores[i]) for i in order]
    assert found in ({905: [(902, 11)]}, {})
    assert top_k(table.limit(0), F.lit(True)).collect() == []
