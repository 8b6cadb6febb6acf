"""Every licence signature finds a text of its own, and table-level odd inputs."""

from __future__ import annotations

import re

from sheaf.llm import licenses
from sheaf.llm.license_rules import signature_rules


def shortest(pattern: str) -> str:
    """A text that ``pattern`` matches: first choices, without what is optional."""
    pattern = pattern.replace("[cs]", "s").replace("[a-z]+", "acme")
    while (shorter := re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern)) != pattern:
        pattern = shorter
    return re.sub(r".\?", "", pattern)


def test_each_rule_explains_a_text_that_no_other_does():
    rules = signature_rules()
    assert len(rules) > 200
    for rule in rules:
        text = shortest(rule["pattern"])
        assert rule["keyword"] in text, rule
        assert [r for r in rules if re.fullmatch(r["pattern"], text)] == [rule], text


def test_each_text_gets_the_label_of_its_rule(spark):
    rules = signature_rules()
    docs = spark.createDataFrame([(i, f"Notes. {shortest(r['pattern']).upper()}; more") for i, r in enumerate(rules)],
                                 "doc_id long, text string")
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == len(rules)
    for row in rows:
        rule = rules[row.doc_id]
        assert set(row.labels.split(",")) == {rule["label"]} | set(filter(None, row.base_labels.split(","))), rule
        assert row.score == rule["sure"]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "MIT License", "x"), (1, "MIT License", "x"), (None, None, None)],
                                 "doc_id long, text string, labels string")
    assert sorted(r.labels for r in licenses.scan_licenses(docs).collect()) == ["", "mit", "mit"]
    assert licenses.scan_licenses(docs.where("false")).count() == 0
