"""Near duplicates, decontamination, personal data and toxicity against plain
Python versions on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.decontamination import contained_items, without_items
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.personal_data import find_personal_data, redact
from quarry.llm.toxicity import BACKGROUND, EVIDENCE, NEIGHBOURS, TELLING, ExampleIndex, score_toxicity
from quarry.operators.components import connected_components
from quarry.session import materialize

SCHEMA = "doc_id long, text string, spans string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts], SCHEMA)


def made_up_words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def near_copies() -> list[tuple[int | None, str | None]]:
    """Families of texts with one to thirty changed words, exact copies and odd rows."""
    texts, draw = [], random.Random(3)
    for family in range(6):
        base = made_up_words(120, family)
        for change in range(12):
            words = list(base)
            for _ in range(change):
                words[draw.randrange(120)] = f"new{draw.randrange(999)}"
            texts.append(" ".join(words))
        texts += [" ".join(base).upper()] * 2
    return list(enumerate(texts + [None, "", " \t\n", "single", "SINGLE", "two words"])) + [(None, texts[0])]


def components_by_hand(texts, width):
    sets, parent = {}, {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
        parent[i] = i

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"node_size": 4, "block_documents": 5}])
def test_near_duplicates_match_all_pairs(spark, limits):
    texts = near_copies()
    rows = near_duplicates(table(spark, texts), width=2, **limits).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == len(texts) and found.pop(None)[1] is None
    assert found == components_by_hand(texts[:-1], 2)


def test_large_groups_of_near_copies_are_not_copied_from_level_to_level(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:i], f"new{i}", *words[i + 1 :]]) for i in range(200)]
    held = []

    def counted(df, label="step"):
        found = materialize(df, label)
        held.append(found.count() if label == "nodes" else 0)
        return found

    monkeypatch.setattr("quarry.llm.near_duplicates.materialize", counted)
    rows = near_duplicates(table(spark, enumerate(texts)), width=2, node_size=20).collect()
    assert len(rows) == 200 and len({r["component_id"] for r in rows}) == 1
    assert sum(held) <= 15 * 200  # ten trees, and few sets beyond their first level


def test_large_groups_of_near_copies_are_linked_by_few_pairs(spark, monkeypatch):
    base, draw, texts = made_up_words(200, 5), random.Random(5), []
    for i in range(300):
        places = set(draw.sample(range(200), 5))
        texts.append(" ".join(f"new{i}x{j}" if j in places else word for j, word in enumerate(base)))
    held = []

    def counted(df, label="step"):
        found = materialize(df, label)
        held.append(found.count())
        return found

    monkeypatch.setattr("quarry.operators.components.materialize", counted)
    rows = near_duplicates(table(spark, enumerate(texts)), width=2, node_size=20).collect()
    assert len(rows) == 300 and {r["component_id"] for r in rows} == {0}
    assert held[0] <= 4 * 300  # the links of all trees together


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_items_are_found_inside_long_documents(spark):
    items = [(i, " ".join(made_up_words(size, 100 + i))) for i, size in enumerate((3, 9, 20, 58, 200))] + [(8, None), (9, "")]
    noise = made_up_words(6000, 7)
    texts = [(i, " ".join(noise[: 1000 * i + 500] + text.upper().split() + noise[:300])) for i, text in items if text]
    damaged = items[3][1].split()
    damaged[10] = damaged[30] = damaged[45] = "changed"  # fewer than four fifths of the shingles are left
    texts += [(20, " ".join(noise)), (21, None), (22, ""), (23, " ".join(damaged))]
    documents = table(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 2):
        found = contained_items(documents, benchmark, item_block=block).collect()
        assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(i, i, 1.0) for i in range(5)]
    kept = without_items(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [20, 21, 22, 23]
    assert contained_items(documents, benchmark.limit(0)).collect() == []


# Made-up contact data and credentials.
PRIVATE = [
    "write to a.b@c.example.com_d@e.org now",
    "hosts 10.0.0.1 and 999.1.1.1, version 1.2.3, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +1 (415) 555-0100 or +12 3",
    "🙂 é mail x@y.zz, then password=29e5b7d2b3fc74d679.",
    "a" * 50_000 + "@",
    "1" * 40_000 + "." * 10 + " 2" * 2000,
    "x@y.zz " * 700,
    "",
    None,
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_exact_formats_match_the_plain_patterns(spark):
    rows = find_personal_data(table(spark, list(enumerate(PRIVATE)))).collect()
    for row in rows:
        text = PRIVATE[row["doc_id"]] or ""
        # The long run of digits would take the plain pattern too long to convert; it holds no valid match.
        wanted = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if len(m[0]) < 4000 and passes(k, m[0])]
        assert [tuple(s) for s in row["spans"] if s["kind"] != "secret"] == wanted
    secrets = {r["doc_id"]: [PRIVATE[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "secret"] for r in rows if r["spans"]}
    assert secrets[4] == ["29e5b7d2b3fc74d679"] or secrets[4] == ["29e5b7d2b3fc74d679."]


def test_redaction_keeps_everything_else(spark):
    texts = [(1, "a x@y.zz, 10.0.0.1!"), (2, "nothing here"), (3, None), (4, "")]
    clean = redact(table(spark, texts))
    assert clean.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, clean.collect())) == [(1, "a [EMAIL], [IP]!", "extra"), (2, "nothing here", "extra"), (3, None, "extra"), (4, "", "extra")]


def test_toxicity_on_held_out_texts(spark):
    """Made-up labels: toxic texts hold two of six invented insults."""
    draw = random.Random(5)
    insults = ["grumblek", "zonkerei", "blatherix", "snorfle", "quibbock", "drabbit"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = made_up_words(40, 1000 + i) + (draw.sample(insults, 2) if toxic else [])
        draw.shuffle(words)
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    texts += [(900, None), (901, ""), (902, texts[0][1])]
    known = spark.createDataFrame(labels[:400] + [(900, None), (950, 1)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table(spark, texts), known).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[400:])
    assert scores[900] == scores[901] < 0.5 and scores[902] == scores[0]


def test_toxic_examples_are_found_by_all_their_words(spark):
    """Made-up labels: 60 toxic texts share an invented insult, 3 share nothing
    with other toxic texts. Copies of those, whole or with a few new words, are toxic."""
    texts = [(i, " ".join(made_up_words(40, 2000 + i) + ["grumblek"] * (i < 60))) for i in range(400)]
    labels = [(i, int(i < 60 or i >= 397)) for i in range(400)]
    texts += [(i + 100, text) for i, text in texts[397:]]
    texts += [(i + 200, " ".join(made_up_words(4, i) + text.split()[4:])) for i, text in texts[397:400]]
    texts += [(i + 300, text) for i, text in texts[100:103]]
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table(spark, texts), known).collect()}
    assert all(scores[i] >= 0.5 for i in (397, 398, 399, 497, 498, 499, 597, 598, 599))
    assert all(scores[i] < 0.5 for i in (100, 101, 102, 400, 401, 402))


def test_toxicity_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in score_toxicity(table(spark, [(1, "text")]), none).collect()] == [0.1]
    assert score_toxicity(table(spark, []), none).collect() == []


def test_votes_equal_a_plain_cosine_and_vote():
    draw = np.random.default_rng(3)
    words, terms, idf = 300, 320, draw.uniform(1, 6, 320)

    def made_up(count):
        held = [np.sort(draw.choice(terms, draw.integers(30, 60), replace=False)) for _ in range(count)]
        times = [draw.integers(1, 9, len(h)) for h in held]
        columns = [pa.array(range(count)), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
        columns += [pa.array(draw.uniform(0, 50, count)), pa.array(draw.integers(0, 2, count), pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "term_ids", "term_n", "other", "toxic"])

    def vector(row):
        """All words, scaled to a square length of 1 - TELLING, then telling terms and background, to TELLING."""
        full = np.zeros(terms + 1)
        full[row["term_ids"]] = (1 + np.log(np.array(row["term_n"], dtype=float))) * idf[row["term_ids"]] if row["term_ids"] else 0
        full[-1] = BACKGROUND * idf.max()
        plain = np.sqrt((full[:words] ** 2).sum() + row["other"] * idf.max() ** 2) or 1
        full[:words] *= np.sqrt(1 - TELLING) / plain
        full[words:] *= np.sqrt(TELLING) / np.linalg.norm(full[words:])
        return full

    examples, texts = made_up(200), made_up(90)
    known = np.stack([vector(row) for row in examples.to_pylist()])
    toxic = examples["toxic"].to_numpy()
    for row, (share, nearest) in zip(texts.to_pylist(), ExampleIndex(idf, words, examples).votes(texts)):
        cosines = known @ vector(row)
        near = np.argsort(-cosines)[:NEIGHBOURS]
        votes = (cosines[near] / (1.05 - cosines[near])) ** 3
        assert share == pytest.approx((0.1 + votes @ toxic[near]) / (1 + votes.sum()), abs=1e-3)
        assert cosines[nearest] == pytest.approx(cosines[near[:EVIDENCE]], abs=2e-5)
