"""Notification jobs: decoding, the outbox, price formatting and the events of bid resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import notifications
from gavel.session import LOG_END_AS_OF, new_output_dir
from gavel.sources.tables import load_tables


def decode_notifications(spark: SparkSession, location: str) -> DataFrame:
    """Typed messages; dead letters are also written to their own table."""
    decoded = notifications.decode(load_tables(spark, location).mail_queue)
    out = new_output_dir(spark, "decoded")
    decoded.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    result.where(F.col("dead_letter").isNotNull()).write.mode("overwrite").parquet(out + "-dead-letters")
    return result


def notification_outbox(spark: SparkSession, location: str) -> DataFrame:
    """One e-mail per recipient of every decodable message."""
    return notifications.outbox(notifications.decode(load_tables(spark, location).mail_queue))


def format_vnd(spark: SparkSession, location: str) -> DataFrame:
    """Prices of notification messages formatted as dong."""
    return notifications.price_formats(load_tables(spark, location).mail_queue)


def notification_events(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Typed events of bid resolution and settlement."""
    from gavel.plans.auctions import resolution

    t = load_tables(spark, location)
    res = resolution(spark, location, as_of)
    return notifications.resolution_events(res.outcomes, res.states(None, settle=False), t.products, t.users,
                                           t.bid_commands, as_of)
