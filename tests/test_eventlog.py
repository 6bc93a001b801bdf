"""The request limit and the code cooldown on small logs made up for the test."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from gavel.operators import eventlog

START = datetime(2026, 11, 1, tzinfo=timezone.utc)


def test_limit_equals_a_plain_replay_of_a_busy_address(spark):
    rng = random.Random(4)
    rows, expected = [], set()
    for address, count in (("10.0.0.1", 900), ("10.0.0.2", 60), (None, 40)):
        t, opened, n = 0, None, 0
        for _ in range(count):
            t += rng.choice([0, 1, 5, 10, 10, 11, 40])
            seq = len(rows)
            rows.append((seq, address, START + timedelta(seconds=t)))
            if opened is None or t - opened > 10:
                opened, n = t, 0
            n += 1
            expected.add((seq, n, n <= 3))
    log = spark.createDataFrame(rows + rows[::7], "seq long, client_ip string, received_at timestamp")
    found = eventlog.rate_limit(log, limit=3, window_seconds=10).select("seq", "count_in_window", "allowed").collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_bursts_of_one_address_are_told_apart(spark):
    times = [0, 9, 19, 30, 40, 41, 60]
    rows = spark.createDataFrame([("a", t) for t in times], "k string, t long")
    bursts = [r["burst"] for r in eventlog.with_bursts(rows, ["k"], "t", 10).orderBy("t").collect()]
    assert [b != a for a, b in zip(bursts, bursts[1:])] == [False, False, True, False, False, True]


def test_cooldown_counts_from_the_last_accepted_request(spark):
    seconds = [0, 30, 59, 60, 119, 121, 500]
    rows = [(f"m{i}", "RESET_PASSWORD", "a@example.com", START + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    log = spark.createDataFrame([*rows, rows[1]], "msg_id string, type string, email string, ts timestamp")
    found = eventlog.code_cooldown(log).orderBy("msg_id").select("accepted", "wait_seconds").collect()
    assert list(map(tuple, found)) == [(True, None), (False, 30), (False, 1), (True, None), (False, 1), (True, None), (True, None)]
