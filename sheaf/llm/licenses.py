"""Licence scans: ordered signature rules behind a keyword filter."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.columns import once
from sheaf.llm.license_rules import signature_rules

# ASCII signs that are no letter or digit. Spelt out one by one, the class is a bit table to the
# regular-expression engine, several times faster than ranges.
_SIGNS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD, BETWEEN_WORDS = f"[^{_SIGNS}]+", f"[{_SIGNS}]+"
# Phrases that always count, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _places(text: Column, bounded: Column) -> Column:
    """``(start, end)`` of every match of the pattern ``bounded`` in ``text``, in characters."""
    gaps = F.transform(F.split(text, bounded), lambda part: F.char_length(part))
    found = F.transform(F.regexp_extract_all(text, bounded, F.lit(0)), lambda part: F.char_length(part))
    none = F.array().cast("array<struct<start:int,end:int>>")
    walked = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("size")),
        F.struct(F.lit(0).alias("at"), none.alias("places")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(part["size"].isNull(), done["places"]).otherwise(F.concat(
                done["places"], F.array(F.struct(
                    (done["at"] + part["gap"]).alias("start"),
                    (done["at"] + part["gap"] + part["size"]).alias("end"))))).alias("places")))
    return walked["places"]


def _detected(text: Column, rules: list[dict]) -> Column:
    """Labels and the highest certainty of the rules' detections in normalised ``text``.

    Only rules whose keyword the text holds are run. A match inside a longer one is dropped, and
    of equal matches the one of the first rule stays: sorted by start, longest and first rule
    first, a match stays if it ends beyond all before it.
    """
    rows = [{**rule, "priority": i, "pattern": f"(?<= )(?:{rule['pattern']})(?= )"}
            for i, rule in enumerate(rules)]
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<priority:int,keyword:string,"
                                                 "pattern:string,label:string,sure:double>>")
    keywords = F.array(*(F.lit(k) for k in sorted({rule["keyword"] for rule in rules})))
    present = F.filter(keywords, lambda k: F.contains(text, k))
    gated = once(present, lambda here: F.filter(
        table, lambda r: F.array_contains(here, r["keyword"]) & F.regexp_like(text, r["pattern"])))
    hits = F.flatten(F.transform(gated, lambda r: F.transform(
        _places(text, r["pattern"]), lambda place: F.struct(
            place["start"].alias("start"), (-place["end"]).alias("end"), r["priority"].alias("priority"),
            r["label"].alias("label"), r["sure"].alias("sure")))))
    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"),
                       F.lit(0.0).alias("score"))
    return F.aggregate(F.sort_array(hits), nothing, lambda kept, hit: F.when(
        -hit["end"] <= kept["reach"], kept).otherwise(F.struct(
            (-hit["end"]).alias("reach"),
            F.array_union(kept["labels"], F.array(hit["label"])).alias("labels"),
            F.greatest(kept["score"], hit["sure"]).alias("score"))))


def scan_licenses(documents: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    """Licences that every row of ``documents (doc_id, text)`` names or holds.

    Words are runs of letters, digits and non-ASCII signs; case and what stands between words
    don't matter. ``n_words``; of the fixed PHRASES, ``n_base`` places, ``first_word`` and
    ``last_word`` (the smallest and largest start in words from 0, else NULL) and
    ``base_labels``; ``labels``, which adds the rules' detections; ``score``, how sure the surest
    detection is (0 without any). Labels are distinct, sorted and comma-joined. A NULL or empty
    text has no words and no labels; repeated rows are scanned each; other columns are ignored.
    """
    rules = signature_rules() if rules is None else rules
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = "abcdefghijklmnopqrstuvwxyz"
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.translate(text, lower.upper(), lower), BETWEEN_WORDS, " ")), F.lit(" "))
    phrase = "(?<= )(?:" + "|".join(PHRASES) + ")(?= )"
    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    spaces = lambda part: F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))

    def scan(norm: Column) -> Column:
        found = F.regexp_extract_all(norm, F.lit(phrase), F.lit(0))
        parts = F.split(norm, phrase)
        return once(found, lambda found: once(_detected(norm, rules), lambda more: F.struct(
            F.size(found).cast("long").alias("n_base"),
            F.when(F.size(found) > 0, spaces(F.get(parts, F.lit(0))) - 1).cast("long").alias("first_word"),
            F.when(F.size(found) > 0, spaces(norm) - spaces(F.element_at(parts, -1))
                   - spaces(F.element_at(found, -1)) - 1).cast("long").alias("last_word"),
            F.transform(found, lambda f: labels[f]).alias("base"),
            more["labels"].alias("more"),
            F.greatest(more["score"], F.when(F.size(found) > 0, 0.6).otherwise(0.0)).alias("score"))))

    listed = lambda *arrays: F.coalesce(
        F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ","), F.lit(""))
    return (documents
            .select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                    once(plain, scan).alias("s"))
            .select("doc_id", "n_words", "s.n_base", "s.first_word", "s.last_word",
                    listed("s.base").alias("base_labels"), listed("s.base", "s.more").alias("labels"),
                    "s.score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
