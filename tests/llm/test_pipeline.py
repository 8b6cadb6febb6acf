"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, predicted int"


def _prose(n, seed):
    draw = random.Random(seed)
    return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean documents with, from 1000 on, one of each kind that a stage acts on."""
    folder, draw, rows = str(tmp_path_factory.mktemp("corpus")), random.Random(3), []
    labels = []
    for i in range(600):
        words = _prose(60, i)
        if i % 5 == 0:
            words[draw.randrange(60)] = draw.choice(["zugrot", "vexpim"]) + draw.choice(["", "a", "ling"])
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2, int(i % 5 == 0)))
    item = " ".join(_prose(20, 5000))
    rows += [(1000, " ".join(_prose(60, 7000)) + " zugrot"), (1001, " ".join(_prose(80, 1))), (1002, " ".join(_prose(80, 7001))),
             (1003, " ".join(_prose(80, 7001)) + " end"), (1004, f"before {item} after"), (1005, "mail jo@mail.example.com now"),
             (1006, None), (1007, "")]
    docs = [(i, text, None, draw.choice(["web", None]), len(text or ""), 0.99, 1) for i, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.materialize(stage(spark, docs, tables))
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
        if name != "source mixing":
            assert out.schema.names == docs.schema.names and out.where("score = 0.99").count() == out.count()
            docs = out
    toxic, near, leaks, private, mixed = kept.values()
    assert 1000 not in toxic and {1001, 1002, 1003, 1004, 1005, 1006, 1007} <= toxic
    assert sum(i % 5 > 0 for i in toxic if i < 600) >= 475 and sum(i % 5 == 0 for i in toxic if i < 600) <= 6
    assert len({1002, 1003} & near) == 1 and toxic - near <= {1002, 1003, 1006, 1007}
    assert near - leaks == {1004} and private == leaks == mixed
    text, n_chars = docs.where("doc_id = 1005").select("text", "n_chars").first()
    assert text == "mail <email> now" and n_chars == len(text)


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
