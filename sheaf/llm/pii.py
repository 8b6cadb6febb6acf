"""Personal data in texts: fixed patterns, completed by a skip-chain random field."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The kinds that patterns find, and those that the field tells apart.
KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = (*KINDS, "secret")
_LABELS = len(FIELD_KINDS) + 1
# What the field is trained on at most: documents, mentions of each, and characters of each mention.
TRAIN_DOCS, TRAIN_MENTIONS, TRAIN_CHARS = 8_000, 1_000, 80
# Least belief for a span that no pattern gives.
SURE = 0.9

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9](?:[\x20().0-9-]*[0-9])?")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HANDLE = re.compile(r"[A-Za-z0-9%+-]+[._][A-Za-z0-9._%+-]*[A-Za-z0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# Passwords and keys look like noise, and often follow their name; addresses may be spelled out.
_OPAQUE = re.compile(r"(?<![\w/.+-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{16,}+(?![\w/.@+])")
_NAMED = re.compile(r"(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s?[:=]\s?[\"']?\Z")
_SPELLED = re.compile(
    r"(?i)(?<![\w.])[a-z0-9._%+-]{1,64}+ ?(?:\bat\b|\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?: ?(?:\bdot\b|\(dot\)|\[dot\]) ?[a-z0-9-]{1,63}+)+")


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn rule of payment cards."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans ``(start, kind, end)`` of the four patterns, and all numbers as ``(start, end)``.

    Every number-like pattern lies within one run of digits and the signs between them, so
    runs are found once and the patterns looked for inside them.
    """
    spans, numbers, at = [], [], text.find("@")
    end = 0
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        end = host.end() if host else at + 1
        if host:
            spans.append((start, 0, end))
        at = text.find("@", end)
    for run in _NUMBER.finditer(text):
        first, last = run.span()
        if last - first < 7:
            continue
        numbers.append((first, last))
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text, first, last)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text, first, last):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if first and text[first - 1] == "+" and (m := _PHONE.match(text, first - 1)):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans), numbers


def mentions(text: str) -> list[tuple[int, int, int]]:
    """What could be personal data, in text order: ``(start, label, end)``.

    The label is a pattern's place in KINDS + 1, or 0 for what is open: numbers that no pattern
    takes, addresses spelled out, strings that look like keys, and name-like words that are the name
    part of an address in the same text.
    """
    spans, numbers = pattern_spans(text)
    found = [(start, kind + 1, end) for start, kind, end in spans]
    taken = sorted((start, end) for start, _, end in found)
    free = lambda start, end: not any(s < end and start < e for s, e in taken)
    if len(taken) > 50:  # many spans: look only at the neighbours
        starts = np.array([s for s, _ in taken])
        ends = np.maximum.accumulate([e for _, e in taken])
        free = lambda start, end: (i := int(np.searchsorted(starts, end))) == 0 or ends[i - 1] <= start
    for start, end in numbers:
        start -= text[start - 1:start] == "("
        if free(start, end) and not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum()):
            found.append((start, 0, end))
    found += [(m.start(), 0, m.end()) for form in (_OPAQUE, _SPELLED) for m in form.finditer(text)
              if free(m.start(), m.end())]
    names = {text[start:end].partition("@")[0] for start, kind, end in spans if kind == 0}
    if names:
        found += [(m.start(), 0, m.end()) for m in _HANDLE.finditer(text)
                  if m[0] in names and free(m.start(), m.end())]
    return sorted(found)


def as_written(text: str, start: int, end: int) -> str:
    """A mention, after an equals sign if the text names it as a secret."""
    named = _NAMED.search(text, max(0, start - 30), start)
    return f"={text[start:end]}" if named else text[start:end]


def _features(mention: str) -> list[float]:
    """What a mention looks like, with its leading sign."""
    named, marked, mention = mention[:1] == "=", mention[:1] == "+", mention.lstrip("=+")
    digits = _NOT_DIGIT.sub("", mention)
    n, dots = len(digits), mention.count(".")
    opaque, spelled = bool(_OPAQUE.fullmatch(mention)), bool(_SPELLED.fullmatch(mention))
    if opaque:  # its digits say nothing
        return [1.0, *[0.0] * 12, 1.0, named, 0.0]
    address = not mention[:1].isdigit() and mention[:1] != "(" and not marked and not opaque and not spelled
    return [1.0, marked, "@" in mention, address, dots == 3, n < 10, 10 <= n <= 12, 13 <= n <= 15,
            n >= 16, "(" in mention, "-" in mention or " " in mention, 14 <= n <= 19 and luhn(digits),
            dots == 3 and all(len(p) < 4 for p in mention.split(".")), 0.0, 0.0, spelled]


def _possible(mention: str) -> list[bool]:
    """Which labels a mention can have at all: none always, then each of FIELD_KINDS."""
    opaque, letters = bool(_OPAQUE.fullmatch(mention.lstrip("="))), bool(re.search("[^\\W\\d_]", mention))
    return [True, letters, *[not letters] * 3, opaque]


def _other_forms(mention: str, label: int) -> list[tuple[str, int]]:
    """The same mention without its decisive sign, and an address spelled out, with their labels.

    A key without its name may as well be a checksum, so it counts both ways.
    """
    name, _, host = mention.partition("@")
    forms = [(name.lstrip("=+"), label)]
    if label == 1:
        forms += [(f"{name} {at} {host.replace('.', f' {dot} ')}", label) for at, dot in (("at", "dot"), ("(at)", "(dot)"))]
    return forms + ([(forms[0][0], 0)] if label == _LABELS - 1 else [])


def _key(mention: str) -> str:
    """Equal for mentions that likely mean the same: a name, or a number's last nine digits."""
    mention = mention.lstrip("=")
    name = re.split(r"@| ?[\[(]?\bat\b", mention, maxsplit=1)[0]
    return name.lower() if re.search("[A-Za-z]", mention) else _NOT_DIGIT.sub("", mention)[-9:]


class SkipChainField:
    """A random field over a text's mentions with one label each (none or one of FIELD_KINDS).

    Neighbours in the text share a potential, and so do mentions of the same thing however far
    apart; loopy message passing then makes labels agree across the text.
    """

    def __init__(self, weights: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.weights, self.chain, self.skip = weights, chain, skip

    def beliefs(self, texts: list[str], labels: list[int]) -> np.ndarray:
        """Each mention's chances; those that a pattern labels are held at that label."""
        node = np.array([_features(t) for t in texts], float) @ self.weights
        node[~np.array([_possible(t) for t in texts])] = -30.0
        fixed = np.array(labels)
        node[fixed > 0] = -30.0
        node[fixed > 0, fixed[fixed > 0]] = 0.0
        node = np.exp(node - node.max(1, keepdims=True))
        last, edges = {}, [(i, i + 1, 0) for i in range(len(texts) - 1)]
        for i, text in enumerate(texts):
            if (key := _key(text)) in last:
                edges.append((last[key], i, 1))
            last[key] = i
        if not edges:
            return node / node.sum(1, keepdims=True)
        a, b, kind = np.array(edges).T
        tables = np.stack([self.chain, self.skip])[kind]
        source, target = np.r_[a, b], np.r_[b, a]
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
        sent = np.full((len(source), _LABELS), 1 / _LABELS)
        for _ in range(15):
            logs = np.log(node + 1e-30)
            np.add.at(logs, target, np.log(sent))
            out = logs[source] - np.log(sent[back])
            out = np.exp(out - out.max(1, keepdims=True))
            new = np.einsum("ei,eij->ej", out, tables)
            new = np.maximum(new / new.sum(1, keepdims=True), 1e-12)
            moved, sent = np.abs(new - sent).max(), 0.3 * sent + 0.7 * new
            if moved < 1e-4:
                break
        logs = np.log(node + 1e-30)
        np.add.at(logs, target, np.log(sent))
        found = np.exp(logs - logs.max(1, keepdims=True))
        return found / found.sum(1, keepdims=True)

    def spans(self, text: str | None, sure: float = SURE
              ) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """``(start, kind, end)`` of the patterns' spans, and of all spans with the field's own."""
        found = mentions(text or "")
        base = [(start, label - 1, end) for start, label, end in found if label]
        if len(base) == len(found):  # nothing is left open
            return base, base
        chances = self.beliefs([as_written(text, start, end) for start, _, end in found],
                               [label for _, label, _ in found])
        more = [(start, int(c.argmax()) - 1, end) for (start, label, end), c in zip(found, chances)
                if not label and c[1:].max() >= sure]
        return base, sorted(base + more)


def train_field(texts: list[list[tuple[str, int]]]) -> SkipChainField:
    """Train on each text's mentions and the labels that the patterns give them; a string that looks
    like a key and is named as one counts as a secret.

    Node weights are fitted piecewise, by multinomial logistic regression. Every mention also
    counts once as written without its decisive sign (the plus, the host of an address, a key's
    name), so the field judges such forms by what else they look like, and where that leaves them
    open their twins elsewhere in the text decide. Potentials between mentions are how much more often
    than by chance their labels meet.
    """
    rows, labels = [], []
    chain, skip = np.full((_LABELS, _LABELS), 0.5), np.full((_LABELS, _LABELS), 0.02) + np.eye(_LABELS)
    for text in texts:
        last = {}
        for i, (mention, label) in enumerate(text):
            if not label and _features(mention)[-2]:
                label = _LABELS - 1
            for form, counted in [(mention, label), *_other_forms(mention, label)]:
                rows.append(_features(form))
                labels.append(counted)
            if i:
                chain[before, label] += 1
            before = label
            if (key := _key(mention)) in last:
                skip[last[key], label] += 1
            last[key] = label
    shared = lambda counts: (counts := counts + counts.T) * counts.sum() / np.outer(
        counts.sum(1), counts.sum(0))
    weights = np.zeros((len(_features("")), _LABELS))
    weights[0, 0] = 1.0
    if rows:
        x, y = np.array(rows, float), np.eye(_LABELS)[labels]
        for _ in range(300):
            chances = np.exp(x @ weights - (x @ weights).max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            weights += 1.0 * (x.T @ (y - chances) / len(x) - 1e-3 * weights)
    return SkipChainField(weights, np.clip(shared(chain), 0.2, 5.0), np.clip(shared(skip), 1e-3, 50.0))


def fit_field(documents: DataFrame, train_docs: int = TRAIN_DOCS) -> SkipChainField:
    """Train on the mentions of at most ``train_docs`` documents, drawn by a hash of their ids.

    Of each document the first TRAIN_MENTIONS mentions are learnt from, of each mention the first
    TRAIN_CHARS characters. The search has no such bounds.
    """
    sample = (documents.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = mentions(text or "")[:TRAIN_MENTIONS]
                if found:
                    rows.append((doc_id, [as_written(text, s, e)[:TRAIN_CHARS] for s, _, e in found],
                                 [label for _, label, _ in found]))
            yield pd.DataFrame(rows, columns=["doc_id", "found", "labels"])

    kind = dict(documents.dtypes)["doc_id"]
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInPandas(listed, f"doc_id {kind}, found array<string>, labels array<int>")
            .toPandas())
    rows = rows.sort_values("doc_id", kind="stable")
    return train_field([list(zip(*pair)) for pair in zip(rows["found"], rows["labels"])])


def joined(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{FIELD_KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{FIELD_KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(documents: DataFrame, field: SkipChainField, sure: float = SURE) -> DataFrame:
    """Personal data of every row of ``documents (doc_id, text)``.

    Returns ``doc_id``, the number of pattern spans of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` of those spans as text, and ``spans``, which adds
    the field's own, among them the kind ``secret``. Positions count code points from 0, ends are exclusive. A NULL or empty
    text has no spans; repeated rows each give a row; other columns are ignored.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base, spans = field.spans(text, sure)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(),
                             joined(spans)))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInPandas(
        find, f"doc_id {dict(documents.dtypes)['doc_id']}, {counts}, base_sha256 string, spans string")


def mask_personal_data(documents: DataFrame, field: SkipChainField, sure: float = SURE) -> DataFrame:
    """``documents`` with personal data in ``text`` masked; every row and column stays."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, field.spans(t, sure)[1]) for t in texts],
                         dtype=object)

    return documents.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return find_personal_data(documents, fit_field(documents))
