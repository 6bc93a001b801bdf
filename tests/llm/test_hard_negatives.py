"""Mined negatives against a search of all rows for every anchor."""

import math
import random

from pyspark.sql import functions as F

from gavel.llm import hard_negatives as h

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id int"


def expected(rows, positives=5, negatives=10):
    usable = {(i, n, tuple(math.floor(256 * x) for x in v)) for i, n, v, _ in rows
              if None not in (i, n, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for i, n, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, m, w in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == n][:positives]:
            inside = [(k, -s) for s, k, m in scored if m != n and -30 * p <= -100 * s <= -90 * p][:negatives]
            found += [(i, j, rank, k, -p, s) for rank, (k, s) in enumerate(inside, 1)]
    return sorted(found)


def made_up(seed=4):
    rng = random.Random(seed)
    near = lambda c: [float(round(x + rng.gauss(0, 0.3), 2)) for x in c]
    centres = [near([0.5] * 6) for _ in range(4)]
    rows = [(i, rng.randrange(3), near(rng.choice(centres)), 0) for i in range(300)]
    rows += [(i, 1, rows[7][2], 0) for i in range(300, 420)]  # one group of equal vectors
    odd = [(500, None, [1.0] * 6), (None, 1, [1.0] * 6), (510, 1, None), (520, 1, [math.nan] * 6), (530, 1, [None] * 6),
           (540, 1, [math.inf] * 6), (550, 1, []), (560, 2, [0.5, 0.5]), (10, 2, [0.4] * 6)]
    return rows + [(*r, 0) for r in odd] + rows[:30]


def mined(spark, rows):
    return sorted(map(tuple, h.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()))


def test_equals_search_of_all_rows(spark, monkeypatch):
    rows = made_up()
    assert mined(spark, rows) == expected(rows)
    monkeypatch.setattr(h, "TILE_ROWS", 40)
    monkeypatch.setattr(h, "TILE_ANCHORS", 9)
    assert mined(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [1.0], 0)]) == []


def test_large_components_stay_exact():
    import numpy as np

    left, right = np.array([[2.0**31 + 1, 1.0]]), np.array([[2.0**31 - 1, 5.0]])
    assert h.scores(left, right).tolist() == [[(2**31 + 1) * (2**31 - 1) + 5]]
