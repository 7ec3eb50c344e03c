import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, low=80, high=100, every=10):
    """The rule for one anchor after the other, in whole numbers."""
    good = [(i, y, [math.floor(256 * float(np.float32(x))) for x in v]) for i, y, v, _ in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, y, v) in enumerate(good):
        if anchor % every:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(v, w, strict=False)), i, z) for b, (i, z, w) in enumerate(good) if a != b))
        for s, positive, _ in [x for x in scored if x[2] == y][:5]:
            near = [x for x in scored if x[2] != y and low * -s <= 100 * -x[0] <= high * -s][:5]
            out += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(near, 1)]
    return sorted(out)


def made(n, seed):
    """Clusters of vectors, many equal ones, and rows that take no part."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, r.randrange(3), [c + r.gauss(0, 0.3) for c in r.choice(centres)], "x") for i in range(n)]
    rows += [(n + i, i % 3, centres[0], "x") for i in range(n // 3)]
    rows += [(10, 1, centres[1], None), (10, 2, centres[1], None), (20, None, centres[1], None), (30, 1, None, None),
             (40, 1, [1.0, None], None), (50, 1, [math.nan], None), (60, 1, [math.inf], None), (70, 1, [], None),
             (80, 2, [0.0] * 12, None), (91, 2, [2.0, 3.0], None), (None, 1, centres[2], None), (-10, 1, centres[2], None)]
    return rows


@pytest.mark.parametrize(("block", "seed"), [(8192, 1), (16, 2)])
def test_equals_brute_force(spark, monkeypatch, block, seed):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rows = made(700, seed)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_bounds_hold_and_leave_runs_out():
    r = np.random.default_rng(5)
    towards = negatives.directions(12)
    vectors = np.floor(256 * np.concatenate([c + r.normal(0, 0.02, (64, 12)) for c in r.normal(size=(20, 12))]))
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(vectors @ towards.T / norms[:, None]).astype(np.float32)
    none = np.zeros(0)
    search = negatives.Search(none, none, none, vectors, norms, angles.astype(float), True, 5, none, none, none, none)
    out = 0
    for run in range(0, len(vectors), 64):
        least, most = negatives.score_bounds(search, norms[run:run + 64], angles[run:run + 64])
        scores = vectors @ vectors[run:run + 64].T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()
        out += (most < 0.8 * norms**2).sum()
    assert out > 0.5 * len(vectors) * 20


def test_few_rows(spark):
    vectors = spark.createDataFrame(made(20, 3), SCHEMA)
    assert negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0], None), (1, 1, [1.0], None), (2, 2, [0.9], None)], SCHEMA)
    assert [tuple(r) for r in negatives.mine_hard_negatives(one, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 2, 65536, 58880)]
