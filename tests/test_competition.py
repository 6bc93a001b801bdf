"""Rival auctions against a comparison of all pairs, on names made up for the test."""

import random
from datetime import datetime, timedelta

from gavel.operators.catalog import competing_listings

T0 = datetime(2026, 11, 1)


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        name = " ".join(rng.choice(["Áo", "ao", "red", "Red!", "case", "16GB", "phone", "pro"]) for _ in range(rng.randrange(4)))
        rows.append((i, rng.choice([name, name, None]), rng.choice(["ACTIVE", "ACTIVE", "SOLD", None]), T0 + timedelta(hours=rng.choice([-1, 0, 1, 2])),
                     rng.randrange(5), rng.choice([None, 0, 3, 4]), rng.randrange(3)))
    schema = "id long, name string, status string, end_time timestamp, start_price decimal(15,2), current_price decimal(15,2), step_price decimal(15,2)"
    from decimal import Decimal

    money = lambda x: None if x is None else Decimal(x)
    products = spark.createDataFrame([(*r[:4], *map(money, r[4:])) for r in rows], schema)
    words = {r[0]: set((r[1] or "").lower().replace("á", "a").replace("!", "").split()) for r in rows}
    price = {r[0]: r[4] if r[5] == 0 else (r[5] or 0) + r[6] for r in rows}
    live = [r[0] for r in rows if r[2] == "ACTIVE" and r[3] > T0]
    expected = {}
    for i, mine in words.items():
        found = [(price[j], j) for j in live if j != i and mine and mine <= words[j]]
        expected[i] = (len(found), *min(found, default=(None, None)))
    assert {r[0]: tuple(r)[1:] for r in competing_listings(products, T0).collect()} == expected
