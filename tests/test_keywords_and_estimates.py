"""Keywords, collocations, saved models and outliers."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from sheaf.operators import text
from sheaf.operators.profiling import value_at_rank
from sheaf.plans import models, words
from sheaf.session import fresh_path
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("plan, sql", [
    (words.source_keywords, words.SOURCE_KEYWORDS_SQL), (words.word_collocations, words.WORD_COLLOCATIONS_SQL),
    (models.missing_salary_estimates, models.MISSING_SALARY_ESTIMATES_SQL), (models.salary_outliers, models.SALARY_OUTLIERS_SQL)])
def test_matches_sql(spark, small_dir, odd_dir, plan, sql):
    for tables in (small_dir, odd_dir):
        assert_same(plan(spark, tables), duck(tables), sql, 7)


def test_keywords_keep_ties_and_leave_out_common_words(spark):
    lines = [("a", "the p q r"), ("a", "the p"), ("b", "the s"), ("b", "s t t  u"), ("c", "the"), ("d", "the x x r")]
    found = text.keywords(spark.createDataFrame(lines, "source string, value string"), "source", 2)
    assert {(r.source, r.word, r["count"], r.n_sources) for r in found.collect()} == {
        ("a", "p", 2, 1), ("a", "q", 1, 1),  # r is in two sources
        ("b", "s", 2, 1), ("b", "t", 2, 1), ("d", "x", 2, 1), ("d", "r", 1, 2)}
    lines = [("a", "p p q q q q"), ("b", "q"), ("c", "r"), ("d", "s")]  # 2 ln 4 = 4 ln 2
    found = text.keywords(spark.createDataFrame(lines, "source string, value string"), "source", 1)
    assert {r.word for r in found.where("source = 'a'").collect()} == {"p", "q"}


def test_collocations_by_hand(spark):
    lines = ["new  york is new", "new york", "is it new", " it is ", "york", ""]
    pairs = Counter(p for line in lines for p in zip(line.split(), line.split()[1:]))
    total = sum(pairs.values())
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    scores = {p: n * math.log(n * total / (first[p[0]] * second[p[1]])) for p, n in pairs.items()}
    for k in (1, 3, 100):
        found = text.collocations(spark.createDataFrame([(x,) for x in lines], "value string"), k)
        positive = sorted((s for s in scores.values() if s > 0), reverse=True)
        least = positive[min(k, len(positive)) - 1]
        assert {(r.first, r.second): round(r.score, 9) for r in found.collect()} == {
            p: round(s, 9) for p, s in scores.items() if s >= least - 1e-9}


def test_estimates_come_from_the_saved_model(spark, small_dir, tmp_path):
    uri = fresh_path(spark, "model")
    models.save_salary_model(spark, small_dir, uri)
    # Another staff table: a model fitted on it would differ, and salaries in it must not matter.
    rows = [(1, 30, 5, None), (2, 30, None, None), (3, 40, 5, 1), (4, 50, 9, 9_000_000)]
    spark.createDataFrame([(i, a, x, s, None) for i, a, x, s in rows],
                          "emp_id long, Age int, Experience int, Salary int, batch_ts timestamp"
                          ).write.parquet(f"{tmp_path}/employees.parquet")
    b = models.fitted_coefficients(spark, small_dir).first()
    found = models.estimate_missing_salaries(spark, str(tmp_path), uri).collect()
    assert [(r.emp_id, round(r.prediction, 4)) for r in found] == [(1, round(b.b0 + 30 * b.b1 + 5 * b.b2, 4))]


def test_value_at_rank_is_exact(spark):
    draw = random.Random(5)
    values = [draw.gauss(0, 10) ** 3 for _ in range(3000)] + [7.0] * 900 + [1e9, -1e9, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    for share in (0.0, 0.01, 0.25, 0.5, 0.75, 1.0):
        expected = known[max(math.ceil(share * len(known)), 1) - 1]
        assert value_at_rank(df, "v", share) == value_at_rank(df, "v", share, at_once=50) == expected
    assert value_at_rank(df.where("v is null"), "v", 0.5) is None
