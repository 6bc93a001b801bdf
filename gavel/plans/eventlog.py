"""Request-log audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import eventlog
from gavel.sources.tables import load_tables


def rate_limit(spark: SparkSession, location: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Per-address request limit labels of the bid request log."""
    return eventlog.rate_limit(load_tables(spark, location).bid_commands, limit, window_seconds)


def code_cooldown(spark: SparkSession, location: str, gap_seconds: int = 60) -> DataFrame:
    """Cooldown audit of one-time-code mails."""
    mail = load_tables(spark, location).mail_queue
    return eventlog.code_cooldown(eventlog.code_requests(mail), gap_seconds)


def match_expiring_codes(spark: SparkSession, location: str) -> DataFrame:
    """Tries of one-time codes against the codes sent."""
    t = load_tables(spark, location)
    return eventlog.match_expiring_codes(t.mail_queue, t.change_log)
