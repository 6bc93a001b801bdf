"""Order and payment jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import orders
from gavel.session import LOG_END_AS_OF, SNAPSHOT_AS_OF, new_output_dir
from gavel.sources.tables import load_tables

# Sandbox signing key of the payment gateway; production keys come from a secret store.
TEST_GATEWAY_SECRET = "TESTSECRET4HMAC0000000000000000ZZ"


def create_orders(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The order of every sold auction: existing, or created."""
    t = load_tables(spark, location)
    return orders.create_orders(t.products, t.auction_orders, as_of)


def order_details(spark: SparkSession, location: str) -> DataFrame:
    """Every order with product, images and both parties' e-mail."""
    t = load_tables(spark, location)
    return orders.order_details(t.auction_orders, t.products, t.product_images, t.users)


def user_orders(spark: SparkSession, location: str) -> DataFrame:
    """Every user's order list."""
    t = load_tables(spark, location)
    return orders.user_orders(t.auction_orders, t.products, t.product_images, t.users, t.feedbacks)


def sign_payment_requests(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET,
                          as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Signed gateway query strings of unpaid orders."""
    return orders.sign_payment_requests(load_tables(spark, location).auction_orders, secret, as_of)


def canonical_query(spark: SparkSession, location: str) -> DataFrame:
    """The string each payment callback's signature covers."""
    return orders.canonical_query(load_tables(spark, location).order_events)


def verify_callbacks(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """Signature check of every payment callback."""
    return orders.verify_callbacks(load_tables(spark, location).order_events, secret)


def replay(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """The materialised per-order replay (event outcomes and final states)."""
    t = load_tables(spark, location)
    out = new_output_dir(spark, "order_replay")
    orders.replay_orders(t.auction_orders, t.order_events, secret).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_lifecycle(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """Final state of every order after its events."""
    return orders.order_lifecycle(replay(spark, location, secret))


def reconcile_payments(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """Classification of every payment callback."""
    t = load_tables(spark, location)
    return orders.reconcile_payments(replay(spark, location, secret), t.order_events, secret)


def sale_fulfilment(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF,
                    secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """Where each auction sold by the end of the log stands in ordering, payment, delivery and rating."""
    from gavel.plans.auctions import resolution

    t = load_tables(spark, location)
    sold = resolution(spark, location, as_of).states(as_of, settle=True).where(F.col("status") == "SOLD")
    final = orders.order_lifecycle(replay(spark, location, secret))
    o = t.auction_orders.select(F.col("id").alias("order_id"), "product_id").join(final, "order_id").where(
        ~F.col("deleted")
    )
    o = o.groupBy("product_id").agg(F.min(F.struct("order_id", "payment_status", "status")).alias("o"))
    p = t.products.select(F.col("id").alias("product_id"), "seller_id")
    fb = t.feedbacks.select("product_id", "from_user_id", "to_user_id").distinct()
    j = sold.join(p, "product_id", "left").join(o, "product_id", "left")
    buyer = fb.select("product_id", F.col("from_user_id").alias("winner_id"), F.col("to_user_id").alias("seller_id"),
                      F.lit(True).alias("buyer_rated"))
    seller = fb.select("product_id", F.col("from_user_id").alias("seller_id"), F.col("to_user_id").alias("winner_id"),
                       F.lit(True).alias("seller_rated"))
    j = j.join(buyer, ["product_id", "winner_id", "seller_id"], "left").join(
        seller, ["product_id", "seller_id", "winner_id"], "left"
    )
    return j.select(
        "product_id", "winner_id", "price", F.col("o").isNotNull().alias("has_order"),
        F.col("o.payment_status").alias("payment_status"), F.col("o.status").alias("order_status"),
        F.coalesce(F.col("buyer_rated"), F.lit(False)).alias("buyer_rated"),
        F.coalesce(F.col("seller_rated"), F.lit(False)).alias("seller_rated"),
    )


def seller_scorecard(spark: SparkSession, location: str, secret: str = TEST_GATEWAY_SECRET) -> DataFrame:
    """How much each seller sells, how fast they ship and how buyers rate them."""
    t = load_tables(spark, location)
    return orders.seller_scorecard(t.auction_orders, replay(spark, location, secret), t.order_events, t.feedbacks)
