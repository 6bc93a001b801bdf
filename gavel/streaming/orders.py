"""Order events applied continuously, with per-order state."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators import orders
from gavel.streaming.ordered import keyed_ordered_stream, row_by_row

OUTCOMES = T.StructType(
    [T.StructField("order_key", T.LongType()), T.StructField("event_id", T.LongType()),
     T.StructField("ts_us", T.LongType()), T.StructField("kind", T.StringType()),
     T.StructField("outcome", T.StringType()), T.StructField("deleted", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in orders._STATE_FIELDS]
)


def _apply(fold, r):
    event = defaultdict(lambda: [None], {k: [v] for k, v in json.loads(r["body"]).items()})
    if fold is None and r["snapshot"] is not None:
        fold = orders.new_order_state(defaultdict(lambda: None, json.loads(r["snapshot"])))
    outcome = orders._apply_event(fold, event, 0)
    row = dict(order_key=r["order_key"], event_id=r["event_id"], ts_us=r["ts_us"], kind=event["kind"][0], outcome=outcome)
    if fold is not None:
        row.update(deleted=fold["deleted"], **{f: fold[f] for f in orders._STATE_FIELDS})
    return fold, [row]


def stream_orders(events: DataFrame, orders_snapshot: DataFrame, secret: str, lateness_seconds: int = 6 * 3600
                  ) -> DataFrame:
    """Per-event outcomes with the order state after each event.

    Each event is joined (stream-static) with its order's snapshot row, which
    seeds the order's state at its first event. That state is kept, however long
    the order rests. Event ids are unique, so no de-duplication is needed. Rows
    with a null event_id are heartbeats."""
    named = events.withColumn("kind", F.coalesce("kind", F.lit("HEARTBEAT")))  # null kinds would not pass the filters
    ev = orders.event_rows(named, secret).withColumn("ts_us", F.unix_micros("ts"))
    ev = ev.withWatermark("ts", f"{lateness_seconds} seconds")
    snap = orders.order_snapshot_rows(orders_snapshot)
    snap = snap.select("order_key", F.to_json(F.struct(*[c for c in snap.columns if c != "order_key"])).alias("snapshot"))
    keys = ("order_key", "ts", "ts_us", "event_id")
    ev = ev.select(*keys, F.to_json(F.struct(*[c for c in ev.columns if c not in keys])).alias("body"))
    joined = ev.join(snap, "order_key", "left").withColumn(
        "order_key", F.when(F.col("event_id").isNotNull(), F.coalesce(F.col("order_key"), F.lit(-1)))
    )
    return keyed_ordered_stream(joined, "order_key", "ts_us", "event_id",
                                row_by_row(_apply, OUTCOMES), OUTCOMES, idle_us=None)


def final_states(outcomes: DataFrame, orders_snapshot: DataFrame) -> DataFrame:
    """Each order's state after its last event (or its snapshot when it has none)."""
    last = outcomes.where(F.col("order_key") >= 0).groupBy("order_key").agg(
        F.max_by(F.struct("deleted", *orders._STATE_FIELDS), F.struct("ts_us", "event_id")).alias("s")
    )
    snap = orders_snapshot.select(F.col("id").alias("order_key"), *orders._STATE_FIELDS)
    j = snap.join(last, "order_key", "left")
    return j.select(
        F.col("order_key").alias("order_id"),
        *[F.when(F.col("s").isNotNull(), F.col(f"s.{f}")).otherwise(F.col(f)).alias(f)
          for f in ("payment_status", "status", "payment_receipt_url", "shipping_address", "shipping_tracking_code",
                    "shipping_company", "shipping_tracking_url", "vnp_transaction_no")],
        F.coalesce(F.col("s.deleted"), F.lit(False)).alias("deleted"),
    )
