"""Shards, packed sequences and token matrices: exact round trips on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm.packing import SHORT_TOKENS, filling_patterns, pack, packed_documents, planned_places
from quarry.llm.sharding import balanced_shards
from quarry.llm.token_files import best_fit_decreasing, token_matrix
from quarry.llm.tokens import SPECIAL_TOKEN, Encoder, token_pieces

# Odd rows: NULL and empty texts, a repeated row, a spelled-out special token, a long text.
TEXTS = [(1, "one two three"), (2, None), (3, ""), (4, "é ü 漢字 🙂"), (4, "é ü 漢字 🙂"), (None, f"a {SPECIAL_TOKEN} b"), (6, "word " * 3000)]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, rank string")


def test_shards_are_contiguous_balanced_and_gapless(spark):
    sizes = [(i, (i * 37) % 101, "old") for i in range(500)]
    rows = balanced_shards(spark.createDataFrame(sizes, "k long, size long, slot string"), ["k"], F.col("size"), 7).collect()
    assert sorted((r["k"], r["size"]) for r in rows) == sorted((k, n) for k, n, _ in sizes)
    by_shard = {}
    for r in sorted(rows, key=lambda r: r["k"]):
        by_shard.setdefault(r["shard"], []).append(r)
    assert list(by_shard) == list(range(7))
    mean = sum(n for _, n, _ in sizes) / 7
    for members in by_shard.values():
        assert [r["slot"] for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - mean) <= 101


def test_shards_of_odd_tables(spark):
    schema = "k long, size long"
    assert balanced_shards(spark.createDataFrame([], schema), ["k"], F.col("size")).collect() == []
    equal = balanced_shards(spark.createDataFrame([(None, None)] * 3 + [(1, 0)], schema), ["k"], F.col("size")).collect()
    assert sorted((r["shard"], r["slot"]) for r in equal) == [(0, 0), (0, 1), (0, 2), (0, 3)]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 200), max_size=12))
@settings(max_examples=60, deadline=None)
def test_patterns_place_every_piece(counts):
    placed = {}
    for pattern, times in filling_patterns(counts, 32):
        assert sum(size * n for size, n in pattern.items()) <= 32
        for size, n in pattern.items():
            placed[size] = placed.get(size, 0) + n * times
    assert placed == counts


def test_patterns_fill_their_sequences():
    counts = {size: 1000 + size for size in range(1, 65)}
    used = sum(times for _, times in filling_patterns(counts, 64))
    assert used <= 1.01 * sum(size * n for size, n in counts.items()) / 64


@given(st.lists(st.integers(1, 50), max_size=80))
@settings(max_examples=60, deadline=None)
def test_best_fit_matches_a_plain_search(lengths):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(50 - length)
    sequences = best_fit_decreasing(lengths, 50)
    assert sorted(i for s in sequences for i in s) == list(range(len(lengths)))
    assert sorted(50 - sum(lengths[i] for i in s) for s in sequences) == sorted(rooms)


def test_ids_equal_the_tokenizer_file(documents):
    encode = Encoder()
    for _, text in TEXTS:
        assert encode(text).tolist() == [*encode.complete.encode(text or "", add_special_tokens=False).ids, 0]


def test_packed_pieces_are_whole_and_gapless(documents):
    rows = packed_documents(documents).collect()
    encode = Encoder()
    assert sum(r["length"] for r in rows) == sum(len(encode(t)) for _, t in TEXTS)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 1024


@given(st.dictionaries(st.integers(1, 1024), st.integers(1, 3000), max_size=30), st.sampled_from([64, 200, 1024]))
@settings(max_examples=40, deadline=None)
def test_planned_places_hold_every_piece_once(lengths, capacity):
    counts = {}
    for length, n in lengths.items():
        if length <= capacity:
            kind = length if length <= SHORT_TOKENS else SHORT_TOKENS + -(-length // 8)
            counts[kind] = counts.get(kind, 0) + n
    seen, room = {kind: [] for kind in counts}, {}
    for kind, first, end, each, sequence in planned_places(counts, capacity, 8):
        seen[kind].append((first, end))
        assert (end - first) % each == 0
        for i in range((end - first) // each):
            size = kind if kind <= SHORT_TOKENS else 8 * (kind - SHORT_TOKENS)
            room[sequence + i] = room.get(sequence + i, 0) + each * size
    for kind, spans in seen.items():
        ends = [0, *(end for _, end in sorted(spans))]
        assert [first for first, _ in sorted(spans)] == ends[:-1] and ends[-1] == counts[kind]
    assert max(room.values(), default=0) <= capacity and sorted(room) == list(range(len(room)))


def test_very_short_pieces_leave_little_padding(spark):
    lengths = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, 3).otherwise(13)
    pieces = spark.range(30_000).select(F.col("id").alias("doc_id"), lengths.cast("long").alias("length"))
    packed = pack(pieces, ["doc_id"]).agg(F.sum("length"), F.max("sequence_id") + 1, F.count(F.lit(1))).first()
    assert packed[2] == 30_000 and packed[0] > 0.99 * 1024 * packed[1]


def test_packing_refuses_long_pieces_and_takes_empty_tables(spark, documents):
    assert packed_documents(documents.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 2000)], "doc_id long, length long"), ["doc_id"])


def test_token_matrix_gives_back_every_id(documents):
    rows = token_matrix(documents, row_tokens=64, block_tokens=500).collect()
    encode, found = Encoder(), {}
    for r in rows:
        ids, positions = np.frombuffer(r["input_ids"], "<u4"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == len(positions) == 64 and r["cu_seqlens"][0] == 0
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, []).append((start, ids[a:b].tolist()))
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc, text in TEXTS:
        pieces = sorted(found[doc])
        ids = encode(text).tolist()
        assert [i for _, p in pieces for i in p] == ids * (2 if doc == 4 else 1)


def test_pieces_of_an_empty_table(documents):
    assert token_pieces(documents.limit(0), 16).collect() == []
    assert token_matrix(documents.limit(0)).collect() == []
