"""Per-product building blocks shared by catalogue, account and order views.

Each is a single aggregation keyed by product (partial aggregation before the
shuffle), so views join a handful of one-row-per-product frames instead of
running per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid() -> Column:
    return F.col("status") == F.lit("VALID")


def bid_stats(bids: DataFrame) -> DataFrame:
    """product_id, bid_count (ledger rows of any status), valid_count."""
    return (
        bids.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("bid_count"), F.count_if(valid()).alias("valid_count"))
    )


def top_bid(bids: DataFrame, valid_only: bool, prefix: str = "top") -> DataFrame:
    """Per product, the bid with the highest amount, ties to the highest id.

    Returns product_id, {prefix}_bid_id, {prefix}_amount, {prefix}_bidder_id."""
    cond = valid() if valid_only else F.lit(True)
    best = F.max(F.when(cond, F.struct(F.col("amount"), F.col("id"), F.col("bidder_id")))).alias("b")
    return (
        bids.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(best)
        .select(
            "product_id",
            F.col("b.id").alias(f"{prefix}_bid_id"),
            F.col("b.amount").alias(f"{prefix}_amount"),
            F.col("b.bidder_id").alias(f"{prefix}_bidder_id"),
        )
    )


def primary_image(images: DataFrame) -> DataFrame:
    """Per product with a primary image: the lowest-id one, and how many it has."""
    return (
        images.where(F.col("product_id").isNotNull() & (F.col("is_primary") == F.lit(True)))
        .groupBy("product_id")
        .agg(F.min(F.struct("id", "url")).alias("p"), F.count(F.lit(1)).alias("primary_count"))
        .select("product_id", F.col("p.id").alias("image_id"), F.col("p.url").alias("url"), "primary_count")
    )


def sorted_urls(images: DataFrame, primary_only: bool, name: str) -> DataFrame:
    """Per product, image urls ordered by image id (optionally primary images only)."""
    df = images.where(F.col("product_id").isNotNull())
    if primary_only:
        df = df.where(F.col("is_primary") == F.lit(True))
    return df.groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "url"))), lambda s: s["url"]).alias(name)
    )


def names(users: DataFrame, id_name: str, name_name: str, **extra: str) -> DataFrame:
    cols = [F.col("id").alias(id_name), F.col("full_name").alias(name_name)]
    cols += [F.col(src).alias(dst) for dst, src in extra.items()]
    return users.select(*cols)


def entry_value(entries: Column, key: str | Column) -> Column:
    """Value of the first (key, value) entry with this key, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(1))["value"]


def null_if_empty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
