"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from sheaf.plans import staff, words
from tests.conftest import duck


def test_vocabulary_estimate_within_five_percent(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        est = words.corpus_vocabulary_estimate(spark, tables).first().n_words_approx
        exact = duck(tables).execute(words.VOCABULARY_SIZE_SQL).fetchall()[0][0]
        assert abs(est - exact) <= 0.05 * exact


def test_distinct_names_within_bound(spark, odd_dir):
    est = {r.Dept: r.n_names_approx for r in staff.distinct_names_by_dept(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        "SELECT Dept, count(DISTINCT Name) FROM employees GROUP BY Dept").fetchall())
    assert est.keys() == exact.keys()
    for dept, d in exact.items():
        assert abs(est[dept] - d) <= max(2, 0.05 * d)


def test_quartiles_are_near_their_ranks(spark, odd_dir):
    con = duck(odd_dir)
    sal = {}
    for dept, s in con.execute("SELECT Dept, Salary FROM employees WHERE Salary IS NOT NULL").fetchall():
        sal.setdefault(dept, []).append(s)
    for r in staff.salary_quartiles(spark, odd_dir).collect():
        values = sorted(sal[r.Dept])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
