"""Toxicity held out, and the stages one after another on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from dealerlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.conftest import prose

SLURS = ["idiotka", "idiotmi", "scumlor", "trashne"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Every tenth document holds invented slurs; some are copies, some hold a made-up password."""
    rng, rows, labels = random.Random(4), [], []
    for k in range(1500):
        text = prose(k % 1200, 30 + k % 200)
        toxic = k % 1200 % 10 == 0
        if toxic:
            words = text.split(" ")
            for slur in rng.sample(SLURS, 2):
                words.insert(rng.randrange(len(words)), slur)
            text = " ".join(words)
        elif k % 7 == 0:
            text += " password=0123456789abcdefff"
        rows.append((k, text, "en", f"src{k % 5}", len(text)))
        if k % 2 == 0:
            labels.append((k, 1, int(toxic)))
    rows += [(2000, None, None, None, None), (2001, "", "en", "src1", 0), (2002, "idiotka", "en", None, 7)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([*labels, (2000, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_toxicity_on_documents_without_labels(spark, tables, no_docs):
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(docs, labels)
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert len(scored) == 1503
    held_out = range(1, 1500, 2)
    toxic = {k for k in range(1500) if k % 1200 % 10 == 0}
    flagged = {k for k in range(1500) if scored[k]["toxic_chance"] >= 0.2}
    assert len(flagged & toxic) > 0.95 * len(toxic)
    assert len([k for k in held_out if k in flagged and k not in toxic]) <= 8
    assert all(scored[k]["toxic_chance"] <= scored[k]["severity"] <= 3 for k in scored)
    assert scored[2000]["toxic_chance"] < 0.2 and scored[2001]["toxic_chance"] < 0.2
    assert score_toxicity(no_docs, model).count() == 0
    assert score_toxicity(docs, fit_toxicity(docs, labels.where("false"))).count() == 1503


def test_length_makes_no_text_toxic(spark, tables):
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    clean = " ".join(prose(5000 + k, 200) for k in range(200))
    numbers = " ".join(str(k * 7919) for k in range(40000))
    rows = [(1, clean), (2, numbers), (3, f"{clean} idiotka scumlor {clean}")]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), fit_toxicity(docs, labels)).collect()
    assert {r["doc_id"] for r in scored if r["toxic_chance"] >= 0.2} == {3}


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tables, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
            kept[name] = docs.select("doc_id", "text").collect()
    assert {0, 10} & {r["doc_id"] for r in kept["toxicity"]} == set() and len(kept["toxicity"]) > 1300
    ids = {r["doc_id"] for r in kept["near_copies"]}
    assert not ids & set(range(1201, 1500)) - {k for k in range(1201, 1500) if k % 1200 % 10 == 0 or k % 7 == 0 or (k - 1200) % 7 == 0} and 1199 in ids
    assert not any("0123456789abcdefff" in (r["text"] or "") for r in kept["secrets"]) and len(kept["secrets"]) == len(ids)
    assert {r["doc_id"] for r in kept["source_mix"]} <= ids
    assert {r["doc_id"] for r in docs.collect()} == {r["doc_id"] for r in kept["source_mix"]}
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
