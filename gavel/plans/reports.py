"""Reporting jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import reports
from gavel.session import SNAPSHOT_AS_OF
from gavel.sources import tables
from gavel.sources.tables import load_tables


def bid_counts(spark: SparkSession, location: str) -> DataFrame:
    """Ledger rows per product."""
    t = load_tables(spark, location)
    return reports.bid_counts(t.products, t.bids)


def dashboard(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The administrator's dashboard figures."""
    t = load_tables(spark, location)
    return reports.dashboard(t.users, t.products, as_of)


def revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """SOLD revenue per category name."""
    t = load_tables(spark, location)
    return reports.revenue_by_category(t.products, t.categories)


def approx_distinct_bidders(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct users per auction in the command log."""
    return reports.approx_distinct_bidders(load_tables(spark, location).bid_commands)


def price_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Auctions whose stored price or winner disagrees with the ledger."""
    t = load_tables(spark, location)
    return reports.price_consistency(t.products, t.bids)


def table_census(spark: SparkSession, location: str) -> DataFrame:
    """Row and distinct-key counts of every table."""
    return tables.table_census(spark, location)


def load_marketplace_tables(spark: SparkSession, location: str) -> DataFrame:
    """Schema-checked load of every table, with counts and schemas."""
    return tables.table_report(spark, location)
