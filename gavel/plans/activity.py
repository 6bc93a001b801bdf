"""Jobs on what visitors and sellers did since the snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import activity, recommendations
from gavel.plans import catalog
from gavel.session import SNAPSHOT_AS_OF
from gavel.sources.tables import load_tables


def toggle_watchlists(spark: SparkSession, location: str) -> DataFrame:
    """The watchlists after the log's clicks on the watch button."""
    t = load_tables(spark, location)
    return activity.toggle_watchlists(t.watchlists, t.product_clicks, t.products, t.users)


def watchlist_cards(spark: SparkSession, location: str) -> DataFrame:
    """Cards of the products that each user watches."""
    t = load_tables(spark, location)
    return activity.watchlist_cards(t.watchlists, catalog.product_cards(spark, location), t.products)


def view_counts(spark: SparkSession, location: str) -> DataFrame:
    """View counts with the log's views added."""
    t = load_tables(spark, location)
    return activity.view_counts(t.products, t.product_clicks)


def pending_upgrades(spark: SparkSession, location: str) -> DataFrame:
    """Bidders who wait to become sellers."""
    t = load_tables(spark, location)
    return activity.pending_upgrades(t.upgrade_requests, t.users)


def upgrade_workflow(spark: SparkSession, location: str) -> DataFrame:
    """Requests to become a seller after the log's requests and decisions."""
    t = load_tables(spark, location)
    return activity.upgrade_workflow(t.upgrade_requests, t.change_log, t.users)


def apply_questions(spark: SparkSession, location: str) -> DataFrame:
    """Questions and answers after the log."""
    t = load_tables(spark, location)
    return activity.apply_questions(t.product_questions, t.change_log, t.products)


def append_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Descriptions with the sellers' additions."""
    t = load_tables(spark, location)
    return activity.append_descriptions(t.products, t.change_log)


def cancel_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Unpaid sales that their sellers cancel."""
    t = load_tables(spark, location)
    return activity.cancel_transactions(t.change_log, t.products, t.auction_orders)


def listing_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Views, watchers, bidders, sales and payments by category."""
    t = load_tables(spark, location)
    return activity.listing_funnel(t.products, t.product_clicks, t.watchlists, t.bids, t.auction_orders)


def seller_bidder_ties(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of a seller and someone who bids on their auctions."""
    t = load_tables(spark, location)
    return activity.seller_bidder_ties(t.products, t.bids)


def also_watched(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Live auctions to recommend beside each watched product."""
    t = load_tables(spark, location)
    return recommendations.also_watched(t.watchlists, t.products, as_of)
