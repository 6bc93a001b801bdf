"""Account jobs: profiles, a user's auctions, feedback and reputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import accounts
from gavel.session import SNAPSHOT_AS_OF
from gavel.sources.tables import load_tables


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Every user's profile, ratings defaulted to zero."""
    return accounts.user_profiles(load_tables(spark, location).users)


def mask_name(spark: SparkSession, location: str) -> DataFrame:
    """The masked name of every user."""
    return accounts.masked_names(load_tables(spark, location).users)


def admin_users(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """The administrator's paged user list."""
    return accounts.admin_users(load_tables(spark, location).users, limit)


def admin_products(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """The administrator's paged product list."""
    t = load_tables(spark, location)
    return accounts.admin_products(t.products, t.categories, t.product_images, t.users, limit)


def active_bidding(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per user, the live auctions they bid on."""
    t = load_tables(spark, location)
    return accounts.active_bidding(t.products, t.bids, t.users, t.product_images, as_of)


def won_products(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per winner, the auctions they won."""
    t = load_tables(spark, location)
    return accounts.won_products(t.products, t.product_images, t.users, t.auction_orders, t.feedbacks, as_of)


def selling_products(spark: SparkSession, location: str) -> DataFrame:
    """Per seller, their live auctions."""
    t = load_tables(spark, location)
    return accounts.selling_products(t.products, t.product_images, t.bids, t.users)


def sold_products(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per seller, auctions sold, cancelled or awaiting payment."""
    t = load_tables(spark, location)
    return accounts.sold_products(t.products, t.product_images, t.bids, t.users, t.auction_orders, t.feedbacks,
                                  as_of)


def feedback_received(spark: SparkSession, location: str) -> DataFrame:
    """Feedback each user received."""
    t = load_tables(spark, location)
    return accounts.feedback_received(t.feedbacks, t.users, t.products)


def reputation(spark: SparkSession, location: str, since: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Ratings updated with feedback since the snapshot."""
    t = load_tables(spark, location)
    return accounts.reputation(t.users, t.feedbacks, since)


def top_bidders(spark: SparkSession, location: str) -> DataFrame:
    """Bidder-role users by number of bids."""
    t = load_tables(spark, location)
    return accounts.top_bidders(t.users, t.bids)


def accept_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Which submitted ratings are accepted."""
    t = load_tables(spark, location)
    return accounts.accept_ratings(t.feedbacks, t.products)
