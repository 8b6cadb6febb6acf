"""Quality counts and verdicts against direct readings of small texts."""

from __future__ import annotations

import random
import re

from sheaf.llm import quality

WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch".split()


def _prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def _junk(n, seed):
    """Made-up noise: words of random letters."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("qxzvkj") for _ in range(6)) for _ in range(n))


def test_counts_match_direct_readings(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a ", "b ", "c", "\n", "#", "<", "\t", "a b c "]) for _ in range(draw.randrange(200)))
             for _ in range(60)] + ["\n\n \n", "a\na \na\n", "x", "\u00e9|\u00e9 \u00e9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.judge_quality(docs, docs.where("doc_id < 9")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_different_windows_of_a_long_text_never_count_as_repeated(spark):
    words = [f"w{i}" for i in range(400_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + words[7:11]))], "doc_id long, text string")
    found = {r.doc_id: r.n_repeat_words for r in quality.judge_quality(docs, docs).collect()}
    assert found == {1: 0, 2: 8}


def test_junk_goes_and_prose_without_a_label_stays(spark):
    texts = [_prose(150, i) for i in range(300)] + [_junk(150, i) for i in range(40)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, ratio int")
    kept = {r.doc_id for r in quality.judge_quality(docs, docs.where("doc_id < 100")).where("kept").collect()}
    assert kept == set(range(300))


def test_without_trusted_texts_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, _prose(90, 1)), (2, "few words"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: (r.kept, r.ratio) for r in quality.judge_quality(docs, docs.where("false")).collect()}
    assert rows == {1: (True, 0.0), 2: (False, 0.0), 3: (False, 0.0)}


def test_buckets_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(quality, "LEAST_BUCKETS", 1)
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('some words ', 400) as text")
    sizes = [quality.gram_ratios(docs.where(f"doc_id < {n}"), docs)[1] for n in (1000, 4000)]
    assert 1.7 * sizes[0] < sizes[1] < 2.3 * sizes[0]  # the root of four times the bytes, in whole rows
