"""The whole pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_applies_every_decision(spark, scratch):
    draw = random.Random(1)

    def text(n: int = 60) -> str:
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))

    insults = ["grumblek", "zonkerei", "blatherix", "snorfle"]  # invented
    docs = [(i, text() + (" " + " ".join(draw.sample(insults, 3)) if i < 30 else ""), "en") for i in range(120)]
    leaked, copied, private = text(20), docs[50][1], "mail x@y.zz " + text(10)
    docs += [(200, f"{text()} {leaked} {text()}", "en"), (201, copied, None), (202, private, "en"), (203, None, None), (204, "", "en"), (None, text(), "en")]
    spark.createDataFrame([(i, t, c, "s", len(t or "")) for i, t, c in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    table = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, scratch), name)
        assert kept.columns == table.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == {*range(30, 120), 202, 203, 204, None}
    assert rows[202]["text"] == private.replace("x@y.zz", "[EMAIL]") and rows[202]["n_chars"] == len(rows[202]["text"])
    assert rows[203]["text"] is None and rows[60]["text"] == docs[60][1]
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
    assert {r["doc_id"] for r in packed.collect()} == set(rows)
