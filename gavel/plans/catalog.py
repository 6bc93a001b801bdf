"""Catalogue jobs: search, categories, cards, details, leaderboards, listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import catalog
from gavel.session import SNAPSHOT_AS_OF
from gavel.sources.tables import load_tables


def search_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Search tokens of every product name."""
    return catalog.search_tokens(load_tables(spark, location).products)


def search_products(spark: SparkSession, location: str, text: str = "dong HO pro") -> DataFrame:
    """Products matching every token of a search text."""
    return catalog.search_products(load_tables(spark, location).products, text)


def new_listings(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Products created within the hour before as_of."""
    return catalog.new_listings(load_tables(spark, location).products, as_of)


def suggested_price(spark: SparkSession, location: str) -> DataFrame:
    """Suggested next bid and lowest accepted bid of every product."""
    t = load_tables(spark, location)
    return catalog.suggested_price(t.products, t.bids)


def bid_eligibility(spark: SparkSession, location: str) -> DataFrame:
    """Whether each (user, product) pair of the bid log may bid."""
    t = load_tables(spark, location)
    return catalog.bid_eligibility(t.bid_commands, t.products, t.users)


def category_closure(spark: SparkSession, location: str) -> DataFrame:
    """Each category with all its descendants."""
    return catalog.category_closure(load_tables(spark, location).categories)


def list_products(spark: SparkSession, location: str, category_id: int = 1, sort: str = "price_asc",
                  search: str = "", limit: int = 10) -> DataFrame:
    """The numbered, paged catalogue listing of a category subtree."""
    t = load_tables(spark, location)
    closure = catalog.category_closure(t.categories)
    return catalog.list_products(t.products, closure, category_id, sort, search, limit)


def page_totals(spark: SparkSession, location: str) -> DataFrame:
    """Live auctions and last page of every category subtree."""
    t = load_tables(spark, location)
    return catalog.page_totals(t.products, t.categories, catalog.category_closure(t.categories))


def category_menu(spark: SparkSession, location: str) -> DataFrame:
    """Roots and direct children with their own product counts."""
    t = load_tables(spark, location)
    return catalog.category_menu(t.categories, t.products)


def deletable_categories(spark: SparkSession, location: str) -> DataFrame:
    """Categories an administrator may delete, with the blocking reason."""
    t = load_tables(spark, location)
    return catalog.deletable_categories(t.categories, t.products)


def product_cards(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The card of every product."""
    t = load_tables(spark, location)
    return catalog.product_cards(t.products, t.categories, t.users, t.bids, t.product_images, as_of)


def product_details(spark: SparkSession, location: str) -> DataFrame:
    """The detail page of every product."""
    t = load_tables(spark, location)
    return catalog.product_details(t.products, t.product_images, t.product_questions, t.users, t.bids,
                                   t.categories)


def related_products(spark: SparkSession, location: str) -> DataFrame:
    """Up to five related live auctions per product."""
    t = load_tables(spark, location)
    return catalog.related_products(t.products, t.product_images)


def top_ending(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Five live auctions closest to their deadline."""
    t = load_tables(spark, location)
    return catalog.top_ending(t.products, t.bids, t.users, t.product_images, as_of)


def top_bidding(spark: SparkSession, location: str) -> DataFrame:
    """Five live auctions with the most bids."""
    t = load_tables(spark, location)
    return catalog.top_bidding(t.products, t.bids, t.users, t.product_images)


def top_price(spark: SparkSession, location: str) -> DataFrame:
    """Five live auctions with the highest price."""
    t = load_tables(spark, location)
    return catalog.top_price(t.products, t.bids, t.users, t.product_images)


def ending_soon(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Live auctions ending within 12 hours of as_of."""
    t = load_tables(spark, location)
    return catalog.ending_soon(t.products, t.bids, as_of)


def top_bid(spark: SparkSession, location: str) -> DataFrame:
    """Highest bid per product, over all bids and over VALID bids."""
    return catalog.top_bid_table(load_tables(spark, location).bids)


def top_bids(spark: SparkSession, location: str) -> DataFrame:
    """Five highest bids per product, names masked."""
    t = load_tables(spark, location)
    return catalog.top_bids(t.bids, t.users)


def proxy_leader(spark: SparkSession, location: str) -> DataFrame:
    """The proxy leader of every auction in the snapshot."""
    return catalog.proxy_leader(load_tables(spark, location).bids)


def bid_history(spark: SparkSession, location: str) -> DataFrame:
    """Public bid history of every product."""
    t = load_tables(spark, location)
    return catalog.bid_history(t.bids, t.users)


def seller_bids(spark: SparkSession, location: str) -> DataFrame:
    """Seller's view of every bid."""
    t = load_tables(spark, location)
    return catalog.seller_bids(t.bids, t.products, t.users)


def bidder_audience(spark: SparkSession, location: str) -> DataFrame:
    """Per product, the e-mails of its VALID bidders."""
    t = load_tables(spark, location)
    return catalog.bidder_audience(t.bids, t.users)


def primary_images(spark: SparkSession, location: str) -> DataFrame:
    """One primary image per product."""
    from gavel.operators import common

    return common.primary_image(load_tables(spark, location).product_images)


def competing_listings(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The live auctions that compete with each product in a search for its name."""
    return catalog.competing_listings(load_tables(spark, location).products, as_of)
