"""The whole preparation of a small corpus, odd documents included (all texts are made up for the test)."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def write_tables(spark, folder, docs) -> str:
    tables = {
        "documents": (docs, DOCS),
        "benchmark": ([("b1", PASSAGE)], "item_id string, text string"),
        "labels": ([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stages_keep_what_is_clean(spark, tmp_path):
    rng = random.Random(6)
    words = "harbour kettle morning violin garden seldom thunder paper bridge lantern copper whisper meadow anchor".split()
    text = lambda: " ".join(rng.choices(words, k=60))
    docs = [(i, text(), "en", "web", 1) for i in range(30)]
    same = text()
    docs += [(40, same, "en", "a", 1), (41, same, "en", "b", 1), (42, "123 456", "en", "a", 1), (43, None, None, None, None), (44, "", "en", "a", 0)]
    docs += [(None, text(), None, "a", 1), (None, text(), "en", "a", 1), (50, "b " + text(), "en", "a", 1), (50, "a " + text(), "en", "a", 1)]
    docs += [(60, f"{text()} {PASSAGE} {text()}", "en", "a", 1), (61, f"{text()} password=hunter2abc", "en", "a", 1)]
    got = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs)).collect()
    kept = sorted((r["doc_id"] for r in got if r["doc_id"] is not None))
    assert kept == [*range(30), 40, 50, 61]
    assert sum(r["doc_id"] is None for r in got) == 2 and all(r["lang"] == "en" for r in got)
    assert [r["text"][:2] for r in got if r["doc_id"] == 50] == ["a "]
    assert [r["text"].rsplit(" ", 1)[1] for r in got if r["doc_id"] == 61] == ["[secret]"]
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
