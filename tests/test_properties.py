"""Properties on generated rows: splits, counts, imputation and JSON round trips."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheaf.operators import missing, regression, text
from sheaf.sources import files

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Lines drawn from a few characters, spaces included, so empty tokens are common.
lines_strategy = st.lists(st.text(alphabet="ab \t'\\é", max_size=8), min_size=1, max_size=12)


@SETTINGS
@given(ids=st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=40))
def test_keyed_split_is_disjoint_and_complete(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "emp_id long")
    train, test = regression.keyed_split(df, "emp_id", (0.6, 0.4), 42)
    a = sorted(r.emp_id for r in train.collect())
    b = sorted(r.emp_id for r in test.collect())
    assert sorted(a + b) == sorted(ids)
    assert not set(a) & set(b)


@SETTINGS
@given(values=lines_strategy)
def test_counts_sum_to_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    counts = dict(text.word_count(df).collect())
    assert sum(counts.values()) == sum(len(v.split(" ")) for v in values)
    assert counts == {w: sum(v.split(" ").count(w) for v in values) for w in counts}


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=20)
       .filter(lambda xs: any(x is not None for x in xs)))
def test_imputation_keeps_present_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    rows = missing.impute_mean(df, ["x"]).collect()
    present = [v for v in values if v is not None]
    mean = int(sum(present) / len(present))
    for r in rows:
        assert r.Imputedx == (r.x if r.x is not None else mean)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)),
                               st.one_of(st.none(), st.integers(-10**6, 10**6))), max_size=10))
def test_json_round_trip_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, "Name string, Salary int")
    out = tempfile.mkdtemp(prefix="json-prop-") + "/out"
    files.write_json(df, out)
    back = files.read_json(spark, out, "Name string, Salary int").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
