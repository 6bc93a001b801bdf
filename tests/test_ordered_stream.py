"""Keyed streams with many keys, on rows made up for the test."""

import random

import numpy as np
import pandas as pd
from gavel.streaming import orders, rate_limit


def test_an_orders_snapshot_is_read_at_its_first_event_only():
    row = dict(order_key=1, ts_us=0, body='{"kind": "RECEIPT", "user_id": 5, "receipt_url": "r"}')
    state, first = orders._apply(None, row | dict(event_id=1, snapshot='{"buyer_id": 5, "payment_status": "UNPAID", "status": "PENDING"}'))
    state, second = orders._apply(state, row | dict(event_id=2, snapshot="not read again"))
    assert [r["outcome"] for r in first + second] == ["APPLIED", "ALREADY_RECEIVED"]
    assert orders._apply(None, row | dict(event_id=3, snapshot=None))[1][0]["outcome"] == "ORDER_NOT_FOUND"


def test_labels_by_windows_equal_labels_by_requests():
    rng = random.Random(4)
    logs = {ip: sorted(rng.randrange(3000) for _ in range(n)) for ip, n in (("busy", 900), ("idle", 12), ("one", 1))}
    requests = [(1000 * k + i, ip, t) for k, (ip, times) in enumerate(logs.items()) for i, t in enumerate(times) for _ in range(rng.choice((1, 1, 3)))]
    expected, last = [], {}
    for seq, ip, t in dict.fromkeys(requests):
        start, count = last.get(ip, (t, 0))
        start, count = (t, 1) if t - start > 60 else (start, count + 1)
        last[ip] = start, count
        expected.append((seq, ip, t, start, count, count <= 5))
    apply, states, found = rate_limit._limit_rows(5, 60), dict.fromkeys(logs), []
    for low, high in ((0, 700), (700, 701), (701, 1500), (1500, 3000)):  # state goes from one part to the next, some within a window
        part = pd.DataFrame([r for r in requests if low <= r[2] < high], columns=["seq", "client_ip", "received_us"])
        keys = list(dict.fromkeys(part["client_ip"]))
        if keys:
            some = [states[k] for k in keys]
            bounds = np.cumsum([0] + [int((part["client_ip"] == k).sum()) for k in keys]).tolist()
            found += apply(some, bounds, part).itertuples(index=False, name=None)
            states.update(zip(keys, some))
    assert sorted(found) == sorted(expected)
