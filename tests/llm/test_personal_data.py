"""Personal data over tables, and what the random field adds to the patterns. All data is made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sheaf.llm import pii

WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch".split()


def _phone(draw):
    return f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"


def _secret(draw):
    return hashlib.sha1(str(draw.random()).encode()).hexdigest()


def _texts(n):
    """Texts with one mention each that a pattern or a name gives away, or a harmless number."""
    draw, texts = random.Random(1), []
    for _ in range(n):
        mention = draw.choice([
            f"+1 {_phone(draw)}", f"{draw.choice(WORDS)}.{draw.choice(WORDS)}@mail.example.com", f'token = "{_secret(draw)}"',
            f"10.{draw.randint(0, 255)}.3.4", str(draw.randint(10**7, 10**9)), f"{draw.randint(1900, 2020)}-{draw.randint(1900, 2020)}"])
        words = [draw.choice(WORDS) for _ in range(20)]
        texts.append(" ".join(words[:9] + [mention] + words[9:]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(_texts(400))) + [(900, None), (901, ""), (None, "id-less a@b.example"), (3, "again a@b.example"),
                                           (902, "x " * 500_000 + "a@b.example")]
    return spark.createDataFrame([(i, t, "clash", 1.5) for i, t in rows], "doc_id long, text string, spans string, n_ip double")


@pytest.fixture(scope="module")
def field(docs):
    return pii.fit_field(docs)


def test_field_adds_what_patterns_miss(field):
    """Forms that no pattern takes, in new texts: recall and false finds."""
    draw, found, false = random.Random(9), [], 0
    for _ in range(100):
        secret = _secret(draw)
        for text, wanted in [
                (f"call {(p := _phone(draw))} today", p), (f"write to {(a := 'jo.larch at mail dot example dot com')} soon", a),
                (f'api_key: "{secret}" is set', secret), (f'token = "{secret}" here, and there {secret} again', secret)]:
            base, spans = field.spans(text)
            assert not base
            found.append(len([1 for s, _, e in spans if text[s:e] == wanted]) == text.count(wanted))
        for text in (f"order {draw.randint(10**7, 10**9)} of {draw.randint(1900, 2020)}-{draw.randint(1900, 2020)}",
                     f"commit {secret} mends it", f"look at {draw.choice(WORDS)} street"):
            false += bool(field.spans(text)[1])
    assert sum(found) >= 0.9 * len(found) and false <= 15


def test_tables_of_documents(docs, field):
    rows = pii.find_personal_data(docs, field).collect()
    assert len(rows) == docs.count() and pii.find_personal_data(docs.limit(0), field).count() == 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        if r.doc_id not in (3, None):
            emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[\w.]+@[a-z.]+", texts[r.doc_id])]
            assert r.n_email == len(emails) and set(emails) <= set(r.spans.split(","))
    assert {r.doc_id for r in rows if r.spans == "" and r.doc_id in (900, 901)} == {900, 901}
    assert sum("secret:" in r.spans for r in rows) == sum("token" in t for t in texts.values())


def test_masking_keeps_rows_and_columns(docs, field):
    masked = pii.mask_personal_data(docs, field)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = [r.text for r in masked.collect()]
    assert sum(t is None for t in texts) == 1 and not any("@" in (t or "") for t in texts)
    assert any('token = "<secret>"' in (t or "") for t in texts)


def test_training_without_documents(docs):
    assert pii.fit_field(docs.limit(0)).spans("call (200) 555-1234, mail a@b.example")[1] == [(26, 0, 37)]
