"""The corpus pipeline over small tables (all texts are made up for the tests)."""

from __future__ import annotations

import random

import corpus_pipeline

ENGLISH = "the tank was full when this driver came with more fuel than they had ordered for that station".split()
GERMAN = "der tank war voll als dieser fahrer mit mehr benzin kam als sie für jene stelle bestellt hatten".split()


def made_tables(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, contained string, score double, ids string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "seven green birds sat upon an old wall"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)

    def row(doc_id, text, lang=None):
        return (doc_id, text, lang, "own", len(text or ""), "mine", 0.5, "mine")

    rows = []
    for i in range(120):
        words, lang = ((ENGLISH, "en"), (GERMAN, "de"))[i % 2]
        rows.append(row(i, " ".join(rng.choices(words, k=60)), lang))
    extra = " ".join(rng.choices(ENGLISH, k=60))
    rows += [
        row(200, extra + " seven green birds sat upon an old wall " + extra),
        row(201, extra + " write to jane.doe@example.com today"),
        row(202, rows[0][1]),
        row(203, None),
        row(204, ""),
        row(205, "12 34 %"),
    ]
    made_tables(spark, str(tmp_path), rows)
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r for r in result.collect()}
    assert set(range(120)) | {201} == set(kept)
    assert "email" in kept[201].decoded.lower() and "jane" not in kept[201].decoded
    assert {r.contained for r in kept.values()} == {"mine"} and all(len(r.ids) > 20 for r in kept.values())


def test_no_documents(spark, tmp_path):
    made_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
