"""Mined hard negatives against a search that scores every pair of rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarspark.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, segment int, scores string, is_anchor string"


def table(spark, rows):
    """Further columns bear names that the search uses itself."""
    return spark.createDataFrame([(*r, 1, "x", None) for r in rows], SCHEMA).repartition(3)


def every_pair(rows, is_anchor, count=5, percent=80, scale=256):
    found = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [np.floor(scale * float(np.float32(x))) for x in vector])
        found[vec_id] = min(found.get(vec_id, row), row)
    score = lambda a, b: int(sum(x * y for x, y in zip(found[a][1], found[b][1])))
    out = set()
    for a in filter(is_anchor, found):
        others = sorted((-score(a, b), b) for b in found if b != a)
        for p, positive in [x for x in others if found[x[1]][0] == found[a][0]][:count]:
            near = [x for x in others if found[x[1]][0] != found[a][0] and percent * -p <= 100 * -x[0] <= 100 * -p]
            out |= {(a, positive, k + 1, b, -p, -s) for k, (s, b) in enumerate(near[:count])}
    return out


@pytest.mark.parametrize("step_rows", [3, 2048])
def test_negatives_match_a_full_search(spark, monkeypatch, step_rows):
    """Clusters, one vector that a third of all rows share, ties, and odd rows."""
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", step_rows)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(k, int(draw.integers(4)), (centres[k % 6] + 0.2 * draw.normal(size=8)).tolist()) for k in range(400)]
    rows += [(1000 + k, k % 4, centres[0].tolist()) for k in range(200)]
    rows += [rows[0], (10, 0, rows[11][2]), (700, None, rows[1][2]), (701, 1, None), (None, 1, rows[1][2]), (702, 1, [None] * 8),
             (703, 1, [float("nan")] * 8), (704, 1, [float("inf")] * 8), (705, 1, []), (710, 2, rows[2][2][:3]), (720, 2, [0.0] * 8), (730, 9, rows[3][2])]
    got = hard_negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    want = every_pair(rows, lambda k: k % 10 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_anchors_and_no_rows(spark):
    rows = [(1, 0, [1.0, 2.0]), (2, 1, [1.0, 2.0])]
    for vectors in (table(spark, rows), table(spark, rows).limit(0)):
        assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") > 5).collect() == []
