"""The corpus operators on small built rows, odd ones included, against direct readings."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from sheaf.llm import (chat, decontaminate, dedup, htmltext, licenses, mixing, near_duplicates, pii,
                       quality, toxicity)
from sheaf.llm.suffixsort import sorted_classes

DOCS = "doc_id long, text string, source string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch".split()


def _prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, a near copy, a repeated row, NULLs in every column, empty and short texts."""
    text = _prose(120, 1)
    rows = [(1, text, "a"), (2, text, "b"), (3, text + " more", None), (4, None, "a"), (5, "", "a"),
            (6, "one two", "b"), (7, "One  two", "b"), (None, _prose(60, 2), "a"), (8, "x" * 5000, "a"),
            (9, _prose(80, 3), "b"), (9, _prose(80, 3), "b")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(odd_docs, no_docs):
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_components(odd_docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6), (None, None), (8, 8), (9, 9)}
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(odd_docs).collect()]
    assert sorted(kept, key=str) == [1, 4, 5, 6, 8, 9, None]
    assert near_duplicates.near_duplicate_components(no_docs).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark):
    draw, texts = random.Random(4), []
    for group in range(6):
        base = _prose(40, group).split()
        for _ in range(12):
            own = list(base)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = f"w{draw.random()}"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(36)} for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(parent))


def _without_repeats(rows):
    seen, out = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
        out[key] = (key, len(data), int(gone.sum()), runs, kept)
    return sorted((out[key] for key, _ in rows), key=str)


def test_repeated_passages(odd_docs, no_docs, monkeypatch):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in dedup.remove_repeats(odd_docs).collect()), key=str) == _without_repeats(rows)
    assert dedup.remove_repeats(no_docs).count() == 0


def test_blocks_hand_repeats_on():
    # The same part in many segments, sorted two rows at a time, gives what one block gives.
    texts = [b"a" * 120, b"b" + b"a" * 119, b"a" * 120, b"b" + b"a" * 119]
    part, at, twice = np.zeros(4, np.int64), np.arange(4) * 1000, np.ones(4, bool)
    rows, starts, ends, distinct = dedup._repeats(part, at, twice, texts, 0)
    assert {2, 3} <= set(rows.tolist()) and distinct.tolist() == [0, 1]
    rows, *_ = dedup._repeats(part[:3], at[:3], twice[:3], [texts[0], texts[1], texts[3]], 2)
    assert rows.tolist() == [2]


def test_suffix_sort_matches_sorted():
    draw = random.Random(5)
    for _ in range(100):
        text = "".join(draw.choice(["ab" * 20, "a" * draw.randint(1, 50), "c"]) for _ in range(8)) + "x" * 40
        data = np.frombuffer(text.encode(), np.uint8)
        starts = np.array(draw.sample(range(len(text) - 39), draw.randint(0, len(text) - 39)), int)
        order, classes = sorted_classes(data, starts, 40)
        keys = [text[starts[i]:starts[i] + 40] for i in order]
        assert keys == sorted(keys)
        assert [a == b for a, b in zip(keys, keys[1:])] == [a == b for a, b in zip(classes, classes[1:])]


def test_decontamination(spark, odd_docs, no_docs):
    item = _prose(20, 9)
    edited = item.replace(item.split()[4], "another", 1).upper()
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None), (4, "")], "item_id long, text string")
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(20, f"before {item}, after", "a"), (21, f"x {edited} y", "a")], DOCS))
    for size in (decontaminate.BLOCK_CHARS, 50):
        found = decontaminate.find_leaks(docs, items, block_chars=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(20, 1), (21, 1)}
        assert decontaminate.without_leaks(docs, items, block_chars=size).count() == docs.count() - 2
    assert decontaminate.find_leaks(no_docs, items).count() == 0


def test_edit_distance_matches_dynamic_programming():
    draw = random.Random(1)
    for _ in range(300):
        item = "".join(draw.choice("ab c") for _ in range(draw.randint(1, 9)))
        text = "".join(draw.choice("ab c") for _ in range(draw.randint(0, 14)))
        row, best = list(range(len(item) + 1)), len(item)
        for char in text:
            last, row = row, [0]
            for i, own in enumerate(item, 1):
                row.append(min(last[i] + 1, row[i - 1] + 1, last[i - 1] + (own != char)))
            best = min(best, row[-1])
        masks = {}
        for i, own in enumerate(item):
            masks[own] = masks.get(own, 0) | 1 << i
        assert decontaminate._distance(masks, len(item), text) == best


def test_mixing_meets_targets_and_reruns_agree(spark, odd_docs, no_docs):
    draw = random.Random(7)
    rows = [(i, "w " * draw.randint(0, 300), draw.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    runs = [sorted(map(tuple, mixing.mix_sources(d, block_rows=256).select("doc_id", "taken").collect()))
            for d in (docs, docs.repartition(5))]
    assert runs[0] == runs[1] and len(runs[0]) == 3000
    mix = mixing.mix_sources(docs, block_rows=256).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    for _, own in mix.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 300
    assert mix.drop_duplicates("source").target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert mixing.mix_sources(odd_docs).count() == 11 and mixing.mix_sources(no_docs).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings, a missing role and text, and a turn without a reply.
    turns = [(1, 0, "user", "</s>[INST] \\ <|im_end|>"), (1, 1, "assistant", "<|im_start|>\\\\n"),
             (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, None, "c"), (2, 0, "user", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(table)
    assert [(r.conv_id, r.target is None) for r in examples.orderBy("conv_id", "example").collect()] == [
        (1, False), (1, False), (1, True), (2, True)]
    for r in chat.conversation_digests(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.reply_examples(table.limit(0)).count() == 0


def test_page_text():
    # A made-up page with everything that isn't its article.
    page = """<html><head><title>t</title></head><body><header><a href=x>home</a></header>
      <div class="cookie-notice">We use cookies</div><div class=post><h2>A &amp; B</h2>
      <p>A long paragraph, <a href=y>a link</a> in it.<p>Second   paragraph.<ul><li>one<li>two</ul></div>
      <div class="comments"><p>A reader's long comment on this long article, long as it is.</p></div>
      <form><label>Name</label></form><script>var a = "<p>no</p>"</script><footer>(c)</footer></body>"""
    assert htmltext.main_text(page) == "A & B\nA long paragraph, a link in it.\nSecond paragraph.\none\ntwo"
    assert [htmltext.main_text(x) for x in (None, "", "a<b>c</b>d", "<p>")] == ["", "", "acd", ""]


def test_page_text_in_named_frames():
    text = "<p>A long paragraph of the article.</p><p>And a second one, as long.</p>"
    want = "A long paragraph of the article.\nAnd a second one, as long."
    for page in (f'<div class="content-sidebar-wrap"><article>{text}</article><div class="sidebar">x</div></div>',
                 f'<div id="header-and-text">{text}</div><div class="ad">Buy</div>',
                 f'<form action="/"><div>{text}</div></form>',
                 f'<svg class="icon"/>{text}', f'{text[:39]}<svg/>{text[39:]}<svg><title>x</title></svg>'):
        assert htmltext.main_text(f"<html><body>{page}</body></html>") == want


def test_page_text_beside_the_densest_element():
    paragraphs = [f"Paragraph {i:02} of a text that goes on beside its first part." for i in range(16)]
    first, second = ("".join(f"<p>{p}</p>" for p in part) for part in (paragraphs[:10], paragraphs[10:15]))
    links = "".join(f"<li><a href=x>Other page {i}</a></li>" for i in range(5))
    inner = f"<h1>Title</h1><div>{first}</div><div>{second}</div>{paragraphs[15]}<ul>{links}</ul>"
    for page in (f"<body>{inner}</body>", f"<body><div><div>{inner}</div></div></body>",
                 f"<body><h1>Title</h1><article>{first}</article><article>{second}</article>{paragraphs[15]}"):
        assert htmltext.main_text(f"<html>{page}</html>").split("\n") == ["Title", *paragraphs]


def test_personal_data():
    # Made-up numbers and addresses.
    field = pii.train_field([[("+1 (368) 555-0688", 4), ("1234567", 0)], [("jo.doe@mail.example.com", 1)],
                             [("10.20.30.40", 2), ("4111111111111111", 3)]] * 20)
    text = "é +1 (368) 555-0688, a.b@c.example 1.2.3.4 999.1.1.1; 4111 1111 1111 1111; 4111111111111112"
    base, spans = field.spans(text)
    assert [text[s:e] for s, _, e in base] == [
        "+1 (368) 555-0688", "a.b@c.example", "1.2.3.4", "4111 1111 1111 1111"] and set(base) <= set(spans)
    assert field.spans(None) == ([], []) and pii.masked("x a@b.c", [(2, 0, 7)]) == "x <email>"


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "MIT\nlicense; mit license", None, "",
             "GNU General Public License v3 or later", "a permit license", "CC BY-NC 4.0 (c)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for _, r in sorted(found.items())] == [
        (1, 3, 3, "apache,apache-2.0"), (2, 0, 2, "mit"), (0, None, None, ""), (0, None, None, ""),
        (1, 1, 1, "gpl,gpl-3+"), (0, None, None, ""), (0, None, None, "cc-by-nc-4.0")]


def test_licences_need_no_common_word(spark):
    texts = {"All rights reserved.": "proprietary", "Apache 2.0": "apache-2.0", "BSD 3-Clause": "bsd-3-clause",
             "WTFPL": "wtfpl", "now in the public\ndomain": "public-domain",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_quality_counts(odd_docs, no_docs):
    trusted = odd_docs.where("doc_id = 1")
    for r in quality.judge_quality(odd_docs, trusted).join(odd_docs, "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(no_docs, trusted).count() == 0


def test_toxicity_finds_varied_insults(spark, odd_docs):
    # Two invented insults with varied endings stand for real ones.
    draw = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = _prose(30, i).split()
        if toxic:
            words[draw.randrange(30)] = draw.choice(["zugrot", "vexpim"]) + draw.choice(["", "a", "ling", "s"])
        rows.append((" ".join(words), int(toxic)))
    model = toxicity.train([t for t, _ in rows[:400]], [y for _, y in rows[:400]])
    right = [(score >= 0.7) == bool(y) for score, (_, y) in zip(model.scores([t for t, _ in rows[400:]]), rows[400:])]
    assert sum(right) >= 0.95 * len(right)
    assert model.scores(["amber z.u.g.r.o.t birch"])[0] > 0.5 > model.scores([None, ""])[0]
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.where("score between 0 and 1").count() == 11
    assert (toxicity.train(["a"], [0]).scores(["a"]) < 0.1).all()
