"""Orders and payments: creation, views, gateway signing and verification,
and the per-order replay of receipt, shipping, delivery and payment events."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import payment
from gavel.operators import common
from gavel.operators.ordered_fold import ColumnBuffer, ordered_fold
from gavel.operators.positions import number_rows

# The payment gateway's fixed request parameters (sandbox values).
GATEWAY_PARAMS = {
    "vnp_Version": "2.1.0",
    "vnp_Command": "pay",
    "vnp_TmnCode": "TESTTMN01",
    "vnp_Locale": "vn",
    "vnp_CurrCode": "VND",
    "vnp_OrderType": "other",
    "vnp_ReturnUrl": "https://shop.example.test/payment/return",
    "vnp_IpAddr": "127.0.0.1",
}
GATEWAY_ZONE = timezone(timedelta(hours=7))  # the gateway's local time, UTC+7


def create_orders(products: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """The order of every sold auction with a winner: the existing one, or a new PENDING/UNPAID one."""
    ended = (F.col("status") == "SOLD") | ((F.col("status") == "ACTIVE") & (F.col("end_time") < F.lit(as_of)))
    auctions = products.where(
        F.col("winner_id").isNotNull() & F.col("seller_id").isNotNull() & F.col("current_price").isNotNull() & ended
    ).select(F.col("id").alias("product_id"), "winner_id", "seller_id", "current_price")
    existing = orders.groupBy("product_id").agg(
        F.min(F.struct("id", "buyer_id", "seller_id", "amount", "payment_status", "status")).alias("o")
    )
    j = auctions.join(existing, "product_id", "left")
    has = F.col("o").isNotNull()
    return j.select(
        "product_id",
        (~has).alias("created"),
        F.col("o.id").alias("order_id"),
        F.when(has, F.col("o.buyer_id")).otherwise(F.col("winner_id")).alias("buyer_id"),
        F.when(has, F.col("o.seller_id")).otherwise(F.col("seller_id")).alias("seller_id"),
        F.when(has, F.col("o.amount")).otherwise(F.col("current_price")).alias("amount"),
        F.when(has, F.col("o.payment_status")).otherwise(F.lit("UNPAID")).alias("payment_status"),
        F.when(has, F.col("o.status")).otherwise(F.lit("PENDING")).alias("status"),
    )


def order_details(orders: DataFrame, products: DataFrame, images: DataFrame, users: DataFrame) -> DataFrame:
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            F.col("status").alias("product_status"))
    urls = common.sorted_urls(images, primary_only=False, name="image_urls")
    buyers = users.select(F.col("id").alias("buyer_id"), F.col("email").alias("buyer_email"))
    sellers = users.select(F.col("id").alias("seller_id"), F.col("email").alias("seller_email"))
    return (
        orders.join(prods, "product_id", "left")
        .join(urls, "product_id", "left")
        .join(buyers, "buyer_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            F.col("id").alias("order_id"), "product_id", "product_name", "product_status",
            F.coalesce(F.col("image_urls"), F.array().cast("array<string>")).alias("image_urls"),
            "amount", "payment_status", "status", "buyer_email", "seller_email",
            F.array_sort(F.array_distinct(F.array_compact(F.array("buyer_id", "seller_id")))).alias("viewer_ids"),
        )
    )


def user_orders(orders: DataFrame, products: DataFrame, images: DataFrame, users: DataFrame,
                feedbacks: DataFrame) -> DataFrame:
    """Each user's orders as buyer or seller (BUYER when both), newest first."""
    parties = orders.select(
        "*", F.explode(F.array_distinct(F.array_compact(F.array("buyer_id", "seller_id")))).alias("user_id")
    ).withColumn("role", F.when(F.col("user_id") == F.col("buyer_id"), F.lit("BUYER")).otherwise(F.lit("SELLER")))
    parties = parties.withColumn(
        "counterpart_id", F.when(F.col("role") == "BUYER", F.col("seller_id")).otherwise(F.col("buyer_id"))
    ).withColumn(
        "counterpart_id",
        F.when(F.col("buyer_id") == F.col("seller_id"), F.col("user_id")).otherwise(F.col("counterpart_id")),
    )
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    img = common.primary_image(images).select("product_id", F.col("url").alias("image_url"))
    cp = common.names(users, "counterpart_id", "counterpart_name")
    mine = feedbacks.where(F.col("from_user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        F.col("from_user_id").alias("user_id"), "product_id"
    ).agg(F.max_by("score", "id").alias("my_score"))
    j = (
        parties.join(prods, "product_id", "left")
        .join(img, "product_id", "left")
        .join(cp, "counterpart_id", "left")
        .join(mine, ["user_id", "product_id"], "left")
        .select(
            "user_id", F.col("id").alias("order_id"), "role", "product_id", "product_name", "image_url", "amount",
            "payment_status", "status", "counterpart_name", "my_score", "created_at",
        )
    )
    return number_rows(j, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("order_id").desc()]).drop(
        "created_at"
    )


# ---------------------------------------------------------------------------
# gateway signatures


def sign_payment_requests(orders: DataFrame, secret: str, as_of: datetime) -> DataFrame:
    """The signed gateway query string of every order not yet paid."""
    stamp = as_of.astimezone(GATEWAY_ZONE).strftime("%Y%m%d%H%M%S")
    pending = orders.where(~F.coalesce(F.col("payment_status") == "PAID", F.lit(False)))
    pairs = [F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in GATEWAY_PARAMS.items()]
    pairs += [
        F.struct(F.lit("vnp_TxnRef").alias("key"), F.col("id").cast("string").alias("value")),
        F.struct(F.lit("vnp_OrderInfo").alias("key"),
                 F.concat(F.lit("Order payment for #"), F.col("id").cast("string")).alias("value")),
        F.struct(F.lit("vnp_Amount").alias("key"), (F.col("amount") * 100).cast("long").cast("string").alias("value")),
        F.struct(F.lit("vnp_CreateDate").alias("key"), F.lit(stamp).alias("value")),
    ]
    signed = payment.join_pairs(payment.canonical_pairs(F.array(*pairs)))
    return pending.select(
        F.col("id").alias("order_id"),
        F.concat(signed, F.lit("&vnp_SecureHash="), payment.hmac_sha512_hex(signed, secret)).alias("query_string"),
    )


def parsed_callbacks(events: DataFrame, secret: str) -> DataFrame:
    """CALLBACK events with their parsed parameters and signature check."""
    cb = events.where(F.col("kind") == "CALLBACK")
    pairs = payment.parse_query(F.coalesce(F.col("query_string"), F.lit("")))
    cb = cb.withColumn("_pairs", pairs)
    sign_data = payment.join_pairs(payment.canonical_pairs(F.col("_pairs")))
    given = payment.param_value(F.col("_pairs"), "vnp_SecureHash")
    nonempty = F.col("query_string").isNotNull() & (F.col("query_string") != "")
    return cb.select(
        "*",
        sign_data.alias("sign_data"),
        F.size(payment.canonical_pairs(F.col("_pairs"))).alias("param_count"),
        F.coalesce(nonempty & given.isNotNull() & (payment.hmac_sha512_hex(sign_data, secret) == given),
                   F.lit(False)).alias("valid"),
        payment.param_value(F.col("_pairs"), "vnp_TxnRef").alias("txn_ref"),
        payment.param_value(F.col("_pairs"), "vnp_Amount").alias("vnp_amount"),
        payment.param_value(F.col("_pairs"), "vnp_ResponseCode").alias("response_code"),
        payment.param_value(F.col("_pairs"), "vnp_TransactionNo").alias("transaction_no"),
    ).drop("_pairs")


def canonical_query(events: DataFrame) -> DataFrame:
    cb = parsed_callbacks(events.where(F.col("query_string") != ""), secret="")
    return cb.select("event_id", "sign_data", F.col("param_count").cast("int"))


def verify_callbacks(events: DataFrame, secret: str) -> DataFrame:
    return parsed_callbacks(events, secret).select("event_id", "txn_ref", "valid")


# ---------------------------------------------------------------------------
# per-order replay

_REPLAY_OUT = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("row_kind", T.StringType()), ("order_key", T.LongType()), ("event_id", T.LongType()),
        ("kind", T.StringType()), ("outcome", T.StringType()), ("product_id", T.LongType()),
        ("payment_status", T.StringType()), ("status", T.StringType()), ("payment_receipt_url", T.StringType()),
        ("shipping_address", T.StringType()), ("shipping_tracking_code", T.StringType()),
        ("shipping_company", T.StringType()), ("shipping_tracking_url", T.StringType()),
        ("vnp_transaction_no", T.StringType()), ("vnp_txn_ref", T.StringType()), ("deleted", T.BooleanType()),
    ]
])

_STATE_FIELDS = ("payment_status", "status", "payment_receipt_url", "shipping_address", "shipping_tracking_code",
                 "shipping_company", "shipping_tracking_url", "vnp_transaction_no", "vnp_txn_ref")


def _blank(s) -> bool:
    return s is None or s.strip() == ""


def _apply_event(o: dict | None, c: dict, i: int) -> str:
    """Apply one event to an order's state (in place); returns the outcome label."""
    kind = c["kind"][i]
    user = c["user_id"][i]
    if kind == "CALLBACK":
        if not c["valid"][i]:
            return "BAD_SIGNATURE"
        if o is None or o["deleted"]:
            return "ORDER_NOT_FOUND"
        if o["payment_status"] == "PAID":
            return "ALREADY_PAID"
        vnp_amount = c["vnp_amount"][i]
        try:
            paid = int(vnp_amount) if vnp_amount is not None and vnp_amount.strip().lstrip("+-").isdigit() else None
        except ValueError:
            paid = None
        if paid is None or paid != o["amount_x100"]:
            o["deleted"] = True
            return "AMOUNT_MISMATCH"
        if c["response_code"][i] == "00":
            o["payment_status"] = "PAID"
            o["status"] = "PAID"
            o["vnp_transaction_no"] = c["transaction_no"][i]
            o["vnp_txn_ref"] = c["txn_ref"][i]
            return "PAID"
        o["payment_status"] = "FAILED"
        return "PAYMENT_FAILED"
    if o is None or o["deleted"]:
        return "ORDER_NOT_FOUND"
    if kind == "RECEIPT":
        if user != o["buyer_id"]:
            return "NOT_BUYER"
        if o["payment_receipt_url"] is not None:
            return "ALREADY_RECEIVED"
        if o["payment_status"] not in ("UNPAID", "PAID"):
            return "PAYMENT_BLOCKED"
        if _blank(c["receipt_url"][i]):
            return "BLANK_RECEIPT"
        o["payment_receipt_url"] = c["receipt_url"][i]
        o["shipping_address"] = c["shipping_address"][i]
        return "APPLIED"
    if kind == "SHIP":
        if user != o["seller_id"]:
            return "NOT_SELLER"
        if o["payment_receipt_url"] is None:
            return "NO_RECEIPT"
        if _blank(c["tracking_code"][i]):
            return "BLANK_TRACKING"
        o["status"] = "SHIPPED"
        o["shipping_tracking_code"] = c["tracking_code"][i]
        o["shipping_company"] = c["company"][i]
        o["shipping_tracking_url"] = c["tracking_url"][i]
        return "APPLIED"
    if kind == "DELIVER":
        if user != o["buyer_id"]:
            return "NOT_BUYER"
        if o["status"] != "SHIPPED":
            return "NOT_SHIPPED"
        o["status"] = "DELIVERED"
        return "APPLIED"
    return "UNKNOWN_KIND"


def _replay_partition(batches: Iterator[dict]) -> Iterator[dict]:
    buf = ColumnBuffer(_REPLAY_OUT.fieldNames())
    cur = object()
    order = None

    def emit_state(key, o):
        buf.add(row_kind="S", order_key=key, product_id=o["product_id"], deleted=o["deleted"],
                **{f: o[f] for f in _STATE_FIELDS})

    for c in batches:
        keys = c["order_key"]
        for i in range(len(keys)):
            key = keys[i]
            if key != cur:
                if order is not None:
                    emit_state(cur, order)
                cur, order = key, None
            if c["rtype"][i] == 0:
                order = new_order_state({k: v[i] for k, v in c.items()})
                continue
            outcome = _apply_event(order, c, i)
            buf.add(row_kind="E", order_key=key, event_id=c["event_id"][i], kind=c["kind"][i], outcome=outcome,
                    product_id=None if order is None or outcome == "ORDER_NOT_FOUND" else order["product_id"])
            if buf.full():
                yield buf.take()
    if order is not None:
        emit_state(cur, order)
    yield buf.take()


def event_rows(events: DataFrame, secret: str) -> DataFrame:
    """Order events keyed for replay: callbacks by the order their transaction
    reference names (with signature check and parsed fields), other events by
    their order_id."""
    cb = parsed_callbacks(events, secret).select(
        "event_id", "ts", "kind", "user_id", "valid", "txn_ref", "vnp_amount", "response_code", "transaction_no",
        F.col("txn_ref").try_cast("long").alias("order_key"),
    )
    other = events.where(F.col("kind") != "CALLBACK").select(
        "event_id", "ts", "kind", "user_id", "receipt_url", "shipping_address", "tracking_code", "company",
        "tracking_url", F.col("order_id").alias("order_key"),
    )
    return cb.unionByName(other, allowMissingColumns=True)


def order_snapshot_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("id").alias("order_key"), "product_id", "buyer_id", "seller_id",
        (F.col("amount") * 100).cast("long").alias("amount_x100"), *_STATE_FIELDS,
    )


def new_order_state(row: dict, prefix: str = "") -> dict:
    o = {f: row[prefix + f] for f in _STATE_FIELDS}
    o.update(buyer_id=row[prefix + "buyer_id"], seller_id=row[prefix + "seller_id"],
             amount_x100=row[prefix + "amount_x100"], product_id=row[prefix + "product_id"], deleted=False)
    return o


def replay_orders(orders: DataFrame, events: DataFrame, secret: str) -> DataFrame:
    """Raw replay output: 'E' rows (one per event, with its outcome) and 'S'
    rows (one per order, final state)."""
    snap = order_snapshot_rows(orders).withColumn("rtype", F.lit(0))
    rows = snap.unionByName(event_rows(events, secret).withColumn("rtype", F.lit(1)), allowMissingColumns=True)
    return ordered_fold(rows, ["order_key"], ["rtype", "ts", "event_id"], _replay_partition, _REPLAY_OUT)


def order_lifecycle(replay: DataFrame) -> DataFrame:
    s = replay.where(F.col("row_kind") == "S")
    return s.select(
        F.col("order_key").alias("order_id"), "payment_status", "status", "payment_receipt_url", "shipping_address",
        "shipping_tracking_code", "shipping_company", "shipping_tracking_url", "vnp_transaction_no", "deleted",
    )


def reconcile_payments(replay: DataFrame, events: DataFrame, secret: str) -> DataFrame:
    """Every callback's classification against its order's state at that moment."""
    e = replay.where((F.col("row_kind") == "E") & (F.col("kind") == "CALLBACK")).select(
        "event_id", "outcome", "product_id"
    )
    cb = parsed_callbacks(events, secret).select(
        "event_id", F.col("txn_ref").try_cast("long").alias("order_id"), "response_code"
    )
    return cb.join(e, "event_id", "left").select("event_id", "order_id", "product_id", "response_code", "outcome")


def seller_scorecard(orders: DataFrame, replay: DataFrame, events: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Per seller: orders that are paid, shipped and delivered, revenue, the median time to ship, and buyers' ratings.

    ``replay`` comes from ``replay_orders``; orders that it deletes don't count. The median is
    read off numbered rows, so that a seller with very many orders is not sorted in one task."""
    final = order_lifecycle(replay).where(~F.col("deleted")).select("order_id", "payment_status", "status")
    kept = orders.where("seller_id is not null").select(
        F.col("id").alias("order_id"), "seller_id", "buyer_id", "product_id", "amount", "created_at").join(final, "order_id")
    sent = replay.where("row_kind = 'E' and kind = 'SHIP' and outcome = 'APPLIED'").select("event_id")
    sent = events.join(sent, "event_id", "left_semi").groupBy("order_id").agg(F.min("ts").alias("shipped_at"))
    kept = kept.join(sent, "order_id", "left").withColumn("wait_us", F.unix_micros("shipped_at") - F.unix_micros("created_at"))
    paid = F.col("payment_status") == "PAID"
    figures = kept.groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.count_if(paid).alias("paid"), F.sum(F.when(paid, F.col("amount"))).alias("revenue"),
        F.count("shipped_at").alias("shipped"), F.count_if(F.col("status") == "DELIVERED").alias("delivered"))
    waits = kept.where("wait_us is not null").select("seller_id", "order_id", "wait_us")
    placed = number_rows(waits, ["seller_id"], [F.col("wait_us"), F.col("order_id")]).join(figures.select("seller_id", "shipped"), "seller_id")
    middle = placed.where((2 * F.col("position")).between(F.col("shipped"), F.col("shipped") + 2))
    medians = middle.groupBy("seller_id").agg((F.avg("wait_us") / 3.6e9).alias("median_ship_hours"))
    sales = kept.select("product_id", F.col("buyer_id").alias("from_user_id"), F.col("seller_id").alias("to_user_id"))
    rated = feedbacks.where("score is not null").join(sales, ["product_id", "from_user_id", "to_user_id"], "left_semi")
    rated = rated.groupBy(F.col("to_user_id").alias("seller_id")).agg(
        F.count("*").alias("ratings"), F.avg((F.col("score") == 1).cast("int")).alias("positive_share"))
    return figures.join(medians, "seller_id", "left").join(rated, "seller_id", "left").select(
        "seller_id", "orders", "paid", F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"), "shipped", "delivered",
        "median_ship_hours", F.coalesce("ratings", F.lit(0)).alias("ratings"), "positive_share")
