"""Benchmark decontamination: find test items, edited a little or not, inside documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edits allowed per character of an item.
ERROR_RATE = 0.08
# Shorter items are found only as whole words without an edit: a few edits would make other texts of them.
MIN_CHARS = 40
# Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

_WORDS = re.compile(r"[^\W_]+")


def normalized(text: str | None) -> str:
    """Lower-case letters and digits with one space between words."""
    return " ".join(_WORDS.findall((text or "").lower()))


class ItemSearch:
    """Finds benchmark items in texts within an edit budget.

    An item with a budget of k edits is cut into k + 1 pieces. Whatever k edits do, one
    piece stays whole, so every occurrence shows up as an exact hit of a piece, all of which
    one automaton finds in a single pass. Each hit names a stretch of text where the item may
    stand. One edit spoils at most three of an item's three-character parts, so a stretch that
    lacks more of them than the budget can spoil is passed over; elsewhere Myers' bit-parallel
    algorithm computes the least edit distance.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            text = normalized(text)
            if not text:
                continue
            budget, masks = int(len(text) * error_rate), defaultdict(int)
            if len(text) < min_chars:
                text, budget = f" {text} ", 0  # texts have one space before and after every word
            for i, char in enumerate(text):
                masks[char] |= 1 << i
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((len(self.items), end))
            self.items.append((item_id, len(text), budget, dict(masks), _parts(text)))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """``(item_id, distance)`` of every item in ``text``, at its closest occurrence."""
        text, hits = f" {normalized(text)} ", defaultdict(list)
        if not self.items or text.isspace():
            return []
        for end, places in self.pieces.iter(text):
            for item, piece_end in places:
                hits[item].append(end + 1 - piece_end)
        found = []
        for item, starts in hits.items():
            item_id, length, budget, masks, parts = self.items[item]
            best, stretch = budget + 1, None
            for start in [*sorted(starts), None]:
                if stretch and (start is None or start - budget > stretch[1]):
                    part = text[max(0, stretch[0]):stretch[1]]
                    if len(parts - _parts(part)) <= 3 * budget:
                        best = min(best, _distance(masks, length, part))
                    stretch = None
                if start is not None:
                    end = start + length + budget
                    stretch = (stretch[0] if stretch else start - budget, end)
            if best <= budget:
                found.append((item_id, best))
        return found


def _parts(text: str) -> set[tuple[str, str, str]]:
    return set(zip(text, text[1:], text[2:]))


def _distance(masks: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between an item and any part of ``text`` (Myers 1999).

    The column of the dynamic programme is kept as two bit vectors, of the places where it
    rises and where it falls by one.
    """
    whole, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, score = whole, 0, length
    best, get = length, masks.get
    for char in text:
        same = get(char, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up = falls | (whole & ~(across | rises))
        down = rises & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up, down, down_or_same = up << 1, down << 1, same | falls
        rises = (down | ~(down_or_same | up)) & whole
        falls = up & down_or_same & whole
    return best


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS
                     ) -> Iterator[list[tuple[int, str]]]:
    """``benchmark (item_id, text)`` in blocks of about ``block_chars`` characters."""
    size = F.sum(F.char_length("text"))
    blocks = 1 + (benchmark.agg(size).first()[0] or 0) // block_chars
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        yield [tuple(r) for r in benchmark.where(block == i).select("item_id", "text").collect()]


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, distance)`` for every benchmark item that a document holds.

    ``documents (doc_id, text)`` are searched whole for all of ``benchmark (item_id, text)``,
    ignoring case, punctuation and white space, with up to ``error_rate`` edits a character.
    The benchmark is the query set: it is taken in blocks of about ``block_chars``, one pass
    over the documents each, so its size is never bound by memory. NULL or empty texts hold
    nothing; items under ``min_chars`` characters match only as whole words without an edit, empty
    ones never; repeated document rows each give their rows; a document without a leak gives none.
    """
    schema = (f"doc_id {dict(documents.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, "
              "distance int")
    found = None
    for items in benchmark_blocks(benchmark, block_chars):
        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            index = ItemSearch(items, error_rate, min_chars)
            for batch in batches:
                yield pd.DataFrame(
                    [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for match in index.matches(text)], columns=["doc_id", "item_id", "distance"])

        leaks = documents.select("doc_id", "text").mapInPandas(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                  min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, by the rules of :func:`find_leaks`."""
    def clean(items: list[tuple[int, str]]):
        @F.pandas_udf("boolean")
        def holds_none(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemSearch(items, error_rate, min_chars)
            for texts in batches:
                yield pd.Series([not index.matches(text) for text in texts], dtype=bool)
        return holds_none

    for items in benchmark_blocks(benchmark, block_chars):
        documents = documents.where(clean(items)("text"))
    return documents


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
