"""Request-log audits: the per-address request limit and the one-time-code
cooldown. Both are order-dependent per key (a window opens at a key's first
request; a cooldown restarts at the last *accepted* request), so they run as
ordered folds keyed by address. After a pause longer than the window nothing
earlier counts, so an address's bursts between such pauses are folded apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.common import entry_value
from gavel.operators.ordered_fold import ColumnBuffer, ordered_fold

_RATE_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("client_ip", T.StringType()),
    T.StructField("received_us", T.LongType()), T.StructField("window_start_us", T.LongType()),
    T.StructField("count_in_window", T.IntegerType()), T.StructField("allowed", T.BooleanType()),
])


def with_bursts(rows: DataFrame, keys: list[str], time_us: str, pause_us: int) -> DataFrame:
    """Adds ``burst``: rows of a key get another number after a pause of more than ``pause_us``.

    Pauses are found on the first and last row of each ``pause_us`` of time, which
    are aggregated before the shuffle, so no task reads all rows of a busy key."""
    rows = rows.withColumn("slot", F.expr(f"{time_us} div {pause_us}L"))
    ends = rows.groupBy(*keys, "slot").agg(F.min(time_us).alias("first"), F.max(time_us).alias("last"))
    in_order = Window.partitionBy(*keys).orderBy("slot")
    ends = ends.withColumn("opens", F.when(F.col("first") - F.lag("last").over(in_order) > pause_us, F.col("slot")))
    ends = ends.withColumn("burst", F.coalesce(F.max("opens").over(in_order), F.lit(-1)))
    ends = ends.select("burst", *[F.col(c).alias(f"end_{c}") for c in (*keys, "slot")])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"end_{c}")) for c in (*keys, "slot")])
    return rows.join(ends, same).drop("slot", *[f"end_{c}" for c in (*keys, "slot")])


def _rate_step(limit: int, window_us: int):
    def step(batches: Iterator[dict]) -> Iterator[dict]:
        buf = ColumnBuffer(_RATE_OUT.fieldNames())
        cur = object()
        start = count = last_seq = None
        for c in batches:
            keys, seqs, times = c["client_ip"], c["seq"], c["received_us"]
            for i in range(len(keys)):
                seq = seqs[i]
                if keys[i] != cur:
                    cur, start, count, last_seq = keys[i], None, 0, None
                elif seq == last_seq:
                    continue  # a redelivered copy
                last_seq = seq
                t = times[i]
                if start is None or t - start > window_us:
                    start, count = t, 0
                count += 1
                buf.add(seq=seq, client_ip=cur, received_us=t, window_start_us=start, count_in_window=count,
                        allowed=count <= limit)
                if buf.full():
                    yield buf.take()
        yield buf.take()

    return step


def rate_limit(commands: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Label each distinct request allowed or refused by the per-address limit.

    A window opens at an address's first request and a request more than the
    window length after the opening one opens the next; every request counts,
    refused ones too."""
    req = commands.select("seq", "client_ip", F.unix_micros("received_at").alias("received_us"))
    window_us = window_seconds * 1_000_000
    req = with_bursts(req, ["client_ip"], "received_us", window_us)
    labels = ordered_fold(req, ["client_ip", "burst"], ["received_us", "seq"], _rate_step(limit, window_us), _RATE_OUT)
    return labels.select(
        "seq", "client_ip", F.timestamp_micros("received_us").alias("received_at"),
        F.timestamp_micros("window_start_us").alias("window_start"),
        "count_in_window", "allowed",
    )


_COOL_OUT = T.StructType([
    T.StructField("msg_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("ts_us", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("wait_seconds", T.IntegerType()),
])


def _cooldown_step(gap_us: int):
    def step(batches: Iterator[dict]) -> Iterator[dict]:
        buf = ColumnBuffer(_COOL_OUT.fieldNames())
        cur = object()
        last_ok = last_id = None
        for c in batches:
            for i in range(len(c["msg_id"])):
                key = (c["type"][i], c["email"][i])
                mid = c["msg_id"][i]
                if key != cur:
                    cur, last_ok, last_id = key, None, None
                elif mid == last_id:
                    continue
                last_id = mid
                t = c["ts_us"][i]
                if last_ok is None or t - last_ok >= gap_us:
                    last_ok = t
                    buf.add(msg_id=mid, type=key[0], email=key[1], ts_us=t, accepted=True, wait_seconds=None)
                else:
                    waited = t - last_ok
                    # seconds left of the cooldown, rounded up
                    wait = -((waited - gap_us) // 1_000_000)
                    buf.add(msg_id=mid, type=key[0], email=key[1], ts_us=t, accepted=False,
                            wait_seconds=int(wait))
                if buf.full():
                    yield buf.take()
        yield buf.take()

    return step


def code_requests(mail: DataFrame) -> DataFrame:
    """One-time-code requests (verification and reset) with an address.
    Redelivered copies stay; the cooldown fold skips repeats of a msg_id."""
    m = mail.where(F.col("type").isin("VERIFY_EMAIL", "RESET_PASSWORD"))
    m = m.withColumn("email", entry_value(F.col("fields"), "email"))
    return m.where(F.col("email").isNotNull() & (F.col("email") != "")).select("msg_id", "type", "email", "ts")


def code_cooldown(requests: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Refuse a code request within ``gap_seconds`` of the last accepted one for
    the same (type, address), reporting the seconds left."""
    gap_us = gap_seconds * 1_000_000
    r = with_bursts(requests.withColumn("ts_us", F.unix_micros("ts")), ["type", "email"], "ts_us", gap_us)
    labels = ordered_fold(r, ["type", "email", "burst"], ["ts_us", "msg_id"], _cooldown_step(gap_us), _COOL_OUT)
    return labels.select("msg_id", "type", "email", F.timestamp_micros("ts_us").alias("ts"), "accepted",
                         "wait_seconds")


#: Minutes that the codes of each kind of mail stay good.
CODE_MINUTES = {"VERIFY_EMAIL": 5, "RESET_PASSWORD": 10}


def match_expiring_codes(mail: DataFrame, changes: DataFrame) -> DataFrame:
    """Each try of a one-time code against the latest one sent to its address for that purpose.

    MISSING: none was sent, it ran out, or it was used; MISMATCH: another code (or none) was typed; else OK.
    An OK uses the code up, unless the request only tests it. Addresses and codes must match letter by letter."""
    sent = mail.where(F.col("type").isin(*CODE_MINUTES)).dropDuplicates(["msg_id"]).select(
        F.col("type").alias("purpose"), entry_value(F.col("fields"), "email").alias("email"), "ts",
        F.struct("msg_id", "ts", entry_value(F.col("fields"), "otp").alias("code")).alias("sent"))
    purpose = F.when(F.col("kind") == "VERIFY_CODE", "VERIFY_EMAIL").otherwise("RESET_PASSWORD")
    tries = changes.where(F.col("kind").isin("VERIFY_CODE", "CHECK_CODE", "RESET_CODE")).dropDuplicates(["change_id"]).select(
        purpose.alias("purpose"), "email", "ts", "change_id", "kind", "code")
    in_order = Window.partitionBy("purpose", "email").orderBy("ts", F.col("change_id").asc_nulls_first(), "sent.msg_id")
    rows = sent.unionByName(tries, allowMissingColumns=True).withColumn("latest", F.last("sent", ignorenulls=True).over(in_order))
    minutes = F.when(F.col("purpose") == "VERIFY_EMAIL", CODE_MINUTES["VERIFY_EMAIL"]).otherwise(CODE_MINUTES["RESET_PASSWORD"])
    alive = F.coalesce(F.col("ts") < F.col("latest.ts") + F.make_dt_interval(mins=minutes), F.lit(False))
    rows = rows.where(F.col("change_id").isNotNull()).withColumns(
        {"alive": alive, "equal": F.coalesce(F.col("code") == F.col("latest.code"), F.lit(False))})
    earlier = Window.partitionBy("purpose", "email", "latest.msg_id").orderBy("ts", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    uses = F.col("alive") & F.col("equal") & (F.col("kind") != "CHECK_CODE")
    rows = rows.withColumn("used", F.coalesce(F.max(uses).over(earlier), F.lit(False)))
    result = F.when(~F.col("alive") | F.col("used"), "MISSING").when(F.col("equal"), "OK").otherwise("MISMATCH")
    return rows.select("change_id", "kind", "email", "ts", F.col("latest.ts").alias("sent_at"), result.alias("result"))
