"""Hard negatives against a search of every pair, and the curve that orders the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.llm import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def _every_pair(rows):
    """``rows`` are (id, label, vector) with whole numbers; anchors are the even ids."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, out = np.array([r[2] for r in rows]), set()
    for a in np.flatnonzero(ids % 2 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a]
                    and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:10])}
    return out


def _mined(spark, rows):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("sizes", [(2048, 256, 1024, 8192, 48), (16, 4, 8, 8, 2)])
def test_matches_every_pair(spark, monkeypatch, sizes):
    """Clustered rows with ties, also with blocks and tasks so small that many are passed over."""
    for name, value in zip(("BLOCK", "ZONE", "GROUP", "ZONES_AT_ONCE", "BLOCKS_AT_ONCE"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 40, (6, 5))
    whole = [(i, int(draw.integers(0, 4)), (centres[i % 6] + draw.normal(0, 6, 5)).astype(int)) for i in range(300)]
    whole += [(i, i % 3, np.array([30, 0, 0, 0, 10])) for i in range(300, 340)]  # one common vector
    found = _mined(spark, [(i, label, [float(x) / 256 for x in v], "clash") for i, label, v in whole])
    assert len(found) > 1000 and found == _every_pair(whole)


def test_rows_that_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [0.5])]
    odd = [(4, None, [1.0, 1.0]), (5, 1, None), (6, 2, [0.5, None]), (7, 2, [0.5, float("nan")]),
           (8, 2, [float("inf"), 0.5]), (None, 2, [0.5, 0.5]), (3, 2, [0.5])]
    found = _mined(spark, [(*r, None) for r in good + odd])
    whole = [(i, label, [int(256 * x) for x in (v + [0.0])[:2]]) for i, label, v in good]
    assert found == _every_pair(whole) and len(found) == 2


def test_empty_and_lonely_rows(spark):
    assert _mined(spark, []) == set()
    assert _mined(spark, [(2, 1, [1.0], None), (3, 2, [0.5], None)]) == set()
    assert _mined(spark, [(2, 1, [], None), (4, 1, [], None)]) == set()


def test_curve_moves_one_step_at_a_time():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), -1).reshape(-1, dims)
        keys = hard_negatives.hilbert_keys(points, bits)
        assert len(set(keys)) == len(keys)
        path = points[sorted(range(len(keys)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
