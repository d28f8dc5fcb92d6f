"""Importance resampling and token alignment against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.resampling import BUCKETS, bit_planes, bucket_counts, resample, sliced_sum

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

# Odd rows: NULL and empty texts, no words, repeated rows, ties, other scripts, a
# spelled-out special token, a sign that one vocabulary cannot give back, a long text.
TEXTS = [
    (1, "The river runs to the sea, " * 5), (2, None), (3, ""), (4, " \n\t!? "), (5, "éÉ Ünï-code 漢字 🙂 " * 7),
    (5, "éÉ Ünï-code 漢字 🙂 " * 7), (None, "a <|endoftext|> </s> b " * 6), (7, "one▁two"), (8, "Word by word. " * 20_000),
    (9, "tie " * 30), (10, "tie " * 30), (11, "   blanks   and\r\nline ends   "), (12, "x" * 3000), (13, "The SEA the river " * 6),
]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, rank string, block int").repartition(3)


def plain_features(text):
    words = WORD.findall((text or "").translate(SMALL))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_a_plain_version(spark, documents):
    target = ["the river and the sea", None, "", "Sea!"]
    corpus, wanted = Counter(), Counter()
    for _, text in TEXTS:
        corpus.update(plain_features(text)[1])
    for text in target:
        wanted.update(plain_features(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for key, text in TEXTS:
        words, found = plain_features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append([key, len(found), weight, score, None, len(words) >= 20])
    long = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] or 0))
    for rank, row in enumerate(long[: 40 * len(long) // 100], 1):
        row[4] = rank
    found = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(str(tuple(r[:5])) for r in rows)


def test_resampling_of_empty_tables(spark, documents):
    nothing = documents.limit(0)
    assert resample(nothing, documents).collect() == []
    assert len(resample(documents, nothing).collect()) == len(TEXTS)


@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(-20_000, 20_000)), min_size=1, max_size=300))
@settings(max_examples=50, deadline=None)
def test_sliced_sums_are_exact(pairs):
    counts, gains = np.array(pairs, dtype=np.int64).T
    planes = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    assert sliced_sum(counts, *planes) == int((counts * gains).sum())


def test_features_of_long_texts_do_not_depend_on_the_run(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = bucket_counts(text)[1]
    monkeypatch.setattr("quarry.llm.resampling.RUN_WORDS", 7)
    assert (bucket_counts(text)[1] == whole).all() and whole.sum() == 1999 and len(whole) == BUCKETS


def plain_groups(known, text):
    """Ids of both sides between the bytes at which tokens of both end."""
    whole = (" " + text).encode() if text else b""
    a = known.complete.encode(" " + text, add_special_tokens=False).ids if text else []
    b = known.pieces.encode(text) if text else []
    read = [b"".join(names[i] for i in ids) for names, ids in ((known.bytes_a, a), (known.bytes_b, b))]
    if read != [whole, whole]:
        return []
    groups, i, j, at, other = [], 0, 0, 0, 0
    while i < len(a):
        left, right = [a[i]], [b[j]]
        at, other, i, j = at + len(known.bytes_a[a[i]]), other + len(known.bytes_b[b[j]]), i + 1, j + 1
        while at != other:
            if at < other:
                left.append(a[i])
                at, i = at + len(known.bytes_a[a[i]]), i + 1
            else:
                right.append(b[j])
                other, j = other + len(known.bytes_b[b[j]]), j + 1
        groups.append((left, right))
    return groups
