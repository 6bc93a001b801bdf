"""The per-address request limit over a stream of requests."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.streaming.ordered import ApplyRows, keyed_ordered_stream

LABELS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("client_ip", T.StringType()),
    T.StructField("received_us", T.LongType()), T.StructField("window_start_us", T.LongType()),
    T.StructField("count_in_window", T.IntegerType()), T.StructField("allowed", T.BooleanType()),
])


def _limit_rows(limit: int, window_us: int) -> ApplyRows:
    """Labels requests by steps from one window to the next, so that a busy address takes no step for each request.
    An address's state: start of its window, requests in it, seq of the last one."""

    def apply(states: list, bounds: list[int], rows: pd.DataFrame) -> pd.DataFrame:
        seq, firsts = rows["seq"].to_numpy(), np.array(bounds[:-1])
        new = np.append(True, seq[1:] != seq[:-1])  # redelivered copies follow their request
        new[firsts] = [fold is None or fold[2] != s for fold, s in zip(states, seq[firsts].tolist())]
        rows, seq = rows[new], seq[new]
        bounds = np.append(0, np.cumsum(new))[bounds].tolist()
        received = rows["received_us"].to_numpy()
        times = memoryview(received)
        places, starts, before = [], [], []  # of each window: its first row here, its time, its requests before that row
        for k, (at, end) in enumerate(zip(bounds, bounds[1:])):
            if at == end:
                continue
            start, count, _ = states[k] or (times[at], 0, None)
            while at < end:
                if times[at] - start > window_us:
                    start, count = times[at], 0
                places.append(at)
                starts.append(start)
                before.append(count)
                last = bisect_right(times, start + window_us, at, end)
                at, count = last, count + last - at
            states[k] = start, count, int(seq[end - 1])
        sizes = np.diff(places, append=len(rows))
        counts = np.arange(1, len(rows) + 1) + np.repeat(np.array(before, np.int64) - np.array(places, np.int64), sizes)
        return pd.DataFrame({
            "seq": seq, "client_ip": rows["client_ip"].to_numpy(), "received_us": received,
            "window_start_us": np.repeat(np.array(starts, np.int64), sizes), "count_in_window": counts.astype(np.int32), "allowed": counts <= limit})

    return apply


def stream_rate_limit(requests: DataFrame, lateness_seconds: int = 6 * 3600, limit: int = 100,
                      window_seconds: int = 60) -> DataFrame:
    """Streaming labels equal to the batch ``rate_limit`` when no request is
    later than ``lateness``. Copies of a request carry its seq and time: they are
    applied right after it, where they are told by their seq, or come later than
    the watermark and are dropped. Rows with a null client_ip are heartbeats."""
    window_us = window_seconds * 1_000_000
    lateness = f"{lateness_seconds} seconds"
    r = requests.select("seq", "client_ip", "received_at", F.unix_micros("received_at").alias("received_us"))
    return keyed_ordered_stream(
        r.withWatermark("received_at", lateness), "client_ip", "received_us", "seq", _limit_rows(limit, window_us), LABELS,
        idle_us=window_us + lateness_seconds * 1_000_000,
    )


def labels_frame(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seq", "client_ip", F.timestamp_micros("received_us").alias("received_at"),
        F.timestamp_micros("window_start_us").alias("window_start"), "count_in_window", "allowed",
    )
