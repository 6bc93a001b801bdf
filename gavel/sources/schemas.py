"""Declared schemas of the marketplace tables and event logs.

Money is DECIMAL(15,2), never floating point; timestamps are instants (UTC);
ids are BIGINT. No credential column is declared, so none is ever loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TS = T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, B, D, I = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.IntegerType()

CATEGORIES = _struct(("id", L), ("parent_id", L), ("name", S), ("created_at", TS), ("updated_at", TS))

USERS = _struct(
    ("id", L), ("email", S), ("full_name", S), ("address", S), ("role", S),
    ("rating_score", D), ("rating_count", L), ("is_verified", B), ("dob", T.DateType()),
    ("created_at", TS), ("updated_at", TS),
)

PRODUCTS = _struct(
    ("id", L), ("seller_id", L), ("category_id", L), ("name", S), ("thumbnail", S), ("description", S),
    ("start_price", MONEY), ("current_price", MONEY), ("step_price", MONEY), ("buy_now_price", MONEY),
    ("start_time", TS), ("end_time", TS), ("is_auto_extend", B), ("status", S), ("winner_id", L),
    ("view_count", L), ("created_at", TS), ("updated_at", TS),
)

BIDS = _struct(
    ("id", L), ("product_id", L), ("bidder_id", L), ("amount", MONEY), ("max_amount", MONEY),
    ("is_auto_bid", B), ("time", TS), ("status", S),
)

BID_COMMANDS = _struct(
    ("seq", L), ("ts", TS), ("received_at", TS), ("product_id", L), ("kind", S), ("user_id", L),
    ("amount", MONEY), ("is_auto_bid", B), ("max_amount", MONEY), ("target_user_id", L),
    ("reason", S), ("client_ip", S),
)

PRODUCT_IMAGES = _struct(("id", L), ("product_id", L), ("url", S), ("is_primary", B))

PRODUCT_QUESTIONS = _struct(
    ("id", L), ("product_id", L), ("user_id", L), ("question", S), ("answer", S),
    ("created_at", TS), ("answered_at", TS),
)

FEEDBACKS = _struct(
    ("id", L), ("product_id", L), ("from_user_id", L), ("to_user_id", L), ("score", I),
    ("comment", S), ("created_at", TS),
)

AUCTION_ORDERS = _struct(
    ("id", L), ("product_id", L), ("buyer_id", L), ("seller_id", L), ("amount", MONEY),
    ("shipping_address", S), ("note", S), ("vnp_txn_ref", S), ("vnp_transaction_no", S),
    ("payment_status", S), ("status", S), ("payment_receipt_url", S), ("shipping_tracking_code", S),
    ("shipping_company", S), ("shipping_tracking_url", S), ("created_at", TS), ("updated_at", TS),
)

ORDER_EVENTS = _struct(
    ("event_id", L), ("ts", TS), ("order_id", L), ("kind", S), ("user_id", L), ("receipt_url", S),
    ("shipping_address", S), ("tracking_code", S), ("company", S), ("tracking_url", S),
    ("query_string", S),
)

MAIL_QUEUE = _struct(
    ("msg_id", S), ("ts", TS), ("type", S),
    ("fields", T.ArrayType(T.StructType([T.StructField("key", S, True), T.StructField("value", S, True)]), True)),
)

# Every marketplace table, in the order reports list them.
MARKETPLACE_TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "users": USERS,
    "products": PRODUCTS,
    "bids": BIDS,
    "bid_commands": BID_COMMANDS,
    "product_images": PRODUCT_IMAGES,
    "product_questions": PRODUCT_QUESTIONS,
    "feedbacks": FEEDBACKS,
    "auction_orders": AUCTION_ORDERS,
    "order_events": ORDER_EVENTS,
    "mail_queue": MAIL_QUEUE,
}

# Logs and lists of what visitors do, which reports on the whole marketplace leave out.
ACTIVITY_TABLES: dict[str, T.StructType] = {
    "watchlists": _struct(("user_id", L), ("product_id", L), ("created_at", TS)),
    "product_clicks": _struct(("click_id", L), ("ts", TS), ("kind", S), ("user_id", L), ("product_id", L)),
    "upgrade_requests": _struct(("id", L), ("user_id", L), ("reason", S), ("status", S), ("created_at", TS)),
    "change_log": _struct(
        ("change_id", L), ("ts", TS), ("kind", S), ("user_id", L), ("product_id", L), ("question_id", L),
        ("upgrade_id", L), ("category_id", L), ("parent_id", L), ("category_name", S), ("email", S), ("full_name", S),
        ("address", S), ("dob", T.DateType()), ("text", S), ("approved", T.BooleanType()), ("code", S),
    ),
    "image_files": _struct(("file_id", L), ("file_name", S), ("uploaded_at", TS), ("content", T.BinaryType())),
}

# The key column of each table (its first column).
KEY_COLUMN = {name: schema.fields[0].name for name, schema in MARKETPLACE_TABLES.items()}
