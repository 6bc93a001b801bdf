"""Recommendations when every user's products are cut into small slices, on watchlists made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta

from gavel.operators.recommendations import also_watched

T0 = datetime(2026, 11, 1)


def test_slices_change_nothing(spark):
    rng = random.Random(3)
    live = {i: rng.random() < 0.6 for i in range(40)}
    lists = {(u, rng.randrange(45)) for u in range(12) for _ in range(4 + 30 * (u == 0))}
    products = spark.createDataFrame([(i, "ACTIVE" if on else "SOLD", T0 + timedelta(days=1)) for i, on in live.items()],
                                     "id long, status string, end_time timestamp")
    watchlists = spark.createDataFrame([*lists, (None, 1), (None, 2)], "user_id long, product_id long")
    watchers = Counter(p for _, p in lists)
    shared = Counter((a, b) for u, a in lists for v, b in lists if u == v and a != b and a in live and live.get(b))
    expected = set()
    for a in live:
        found = sorted((-n, watchers[b], b) for (x, b), n in shared.items() if x == a)[:5]
        expected |= {(a, rank, b, -n) for rank, (n, _, b) in enumerate(found, 1)}
    assert expected and {tuple(r) for r in also_watched(watchlists, products, T0, slice_products=3).collect()} == expected
