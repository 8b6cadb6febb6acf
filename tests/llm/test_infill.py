"""Fill-in-the-middle examples against slicing the text, on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sheaf.llm import infill


def _cut(doc_id, text, starts):
    """The example by the stated rule; ``starts`` are the places where units start."""
    text = text or ""
    seed = f"1:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(seed.encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(starts(text))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    at = [0, *starts(text)[1:], len(text)] if n else [len(text)]
    prefix, middle, suffix = text[:at[a]], text[at[a]:at[b]], text[at[b]:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _words(text):
    return [i for i, c in enumerate(text) if not c.isspace() and (i == 0 or text[i - 1].isspace())]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    shared = " ".join(draw.choice(["Äpfel", "und", "pears", "梨", "🍐", "a", "b<"]) for _ in range(3000))
    rows = [(1, None), (2, ""), (3, "x"), (4, "  two words  "), (5, "holds <S> itself"), (6, "é" * 200_000),
            (7, shared * 80), (None, "no id"), (8, "a<P"), (9, "repeated row"), (9, "repeated row")]
    return rows + [(i, shared[i:] + str(i)) for i in range(100, 160)]


@pytest.mark.parametrize("unit, starts", [("characters", lambda t: range(len(t))), ("words", _words)])
def test_examples_match_slices_and_read_back(spark, texts, unit, starts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts],
                                 "doc_id long, text string, output string, form int")
    made = infill.fill_in_middle(docs, unit=unit).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    found = sorted(map(tuple, made.collect()), key=repr)
    assert found == sorted(((i, *_cut(i, t, starts), t or "") for i, t in texts), key=repr)
    assert {row[2] for row in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chunks_depend_on_content_alone():
    draw = random.Random(2)
    shared = bytes(draw.randrange(97, 123) for _ in range(1_500_000))
    first, second = (list(infill.chunks(head + shared)) for head in (b"", b"another beginning " * 40))
    assert b"".join(first) == shared
    assert len(set(first) & set(second)) >= len(first) - 2
    assert 300 < len(shared) / len(first) < 900
    assert len(list(infill.chunks(b"a" * 100_000))) <= 2
