"""Nothing is skipped: short benchmark items, late parts of long words, large labelled texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sheaf.llm import decontaminate, toxicity

WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch".split()


def _found(item, text):
    search = decontaminate.ItemSearch([(1, item)], decontaminate.ERROR_RATE, decontaminate.MIN_CHARS)
    return [i for i, _ in search.matches(text)]


def test_short_items_are_found_as_whole_words():
    item = "What is the capital city of Peru?"
    assert _found(item, f"He asked: {item} Nobody knew.") == _found(item, item.upper()) == [1]
    assert _found(item, "What is the capital city of Perugia?") == _found(item, "What was the capital city of Peru?") == []
    assert _found("", "") == _found("?!", "?!") == _found(item, "") == _found(item, None) == []


def _labelled(n):
    """Texts with made-up insults in every fifth."""
    draw, rows = random.Random(2), []
    for i in range(n):
        words = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(30)]
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(["zugrot", "vexpim"]) + draw.choice(["", "a", "ling", "s"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = _labelled(900)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, None), (5001, "x" * 3_000_000, None)],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None), (5000, 0), (5001, 0)], "doc_id long, toxic int")
    return docs, labels, rows


def test_training_from_tables_and_held_out_accuracy(spark, tables):
    docs, labels, rows = tables
    model = toxicity.train_on_labels(docs, labels, train_bytes=1_000_000)  # the longest text doesn't fit
    again = toxicity.train_on_labels(docs.repartition(7), labels, train_bytes=1_000_000)
    assert np.array_equal(model.table, again.table)
    scored = toxicity.score_toxicity(docs, model).withColumn("held", toxicity.held_out(docs.doc_id))
    found = {r.doc_id: r.predicted for r in scored.where("held and doc_id < 5000").collect()}
    assert len(found) > 200
    assert sum(found[i] == y for i, _, y in rows if i in found) >= 0.97 * len(found)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_training_without_rows(spark, tables):
    docs, labels, _ = tables
    model = toxicity.train_on_labels(docs.limit(0), labels)
    assert (model.scores(["zugrot", None]) < 0.1).all()


def test_insults_late_in_a_long_run_are_seen(spark, tables):
    model = toxicity.train_on_labels(*tables[:2])
    run = "".join(WORDS * 3)
    scores = model.scores([run, run[:100] + "zugrot" + run[100:], run[:7] + "vexpim" + run[7:], "/".join(WORDS * 2 + ["zugrot"])])
    assert scores[0] < scores[1:].min()
    assert max(map(len, toxicity.words_of(run + " " + "x" * 1000))) <= toxicity.LONGEST
