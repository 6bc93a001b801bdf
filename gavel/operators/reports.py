"""Reports: bid counts, dashboard figures, revenue, reach and ledger checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import common


def bid_counts(products: DataFrame, bids: DataFrame) -> DataFrame:
    """Ledger rows per product (any status) and VALID rows; zero when none."""
    stats = common.bid_stats(bids)
    return products.select(F.col("id").alias("product_id")).join(stats, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("bid_count"), F.lit(0)).alias("bid_count"),
        F.coalesce(F.col("valid_count"), F.lit(0)).alias("valid_count"),
    )


def dashboard(users: DataFrame, products: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """One row of admin figures; one aggregation pass per table."""
    since = F.lit(as_of - timedelta(days=days))
    u = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("created_at") >= since).alias("new_users_7d"),
    )
    p = products.agg(
        F.count(F.lit(1)).alias("total_auctions"),
        F.count_if(F.col("created_at") >= since).alias("new_auctions_7d"),
        F.coalesce(F.sum(F.when(F.col("status") == "SOLD", F.col("current_price"))),
                   F.lit(0)).cast("decimal(25,2)").alias("total_gmv"),
    )
    return u.crossJoin(p).select("total_users", "new_users_7d", "total_auctions", "new_auctions_7d", "total_gmv")


def revenue_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """SOLD revenue by category name (same names merge; uncategorised sales drop out)."""
    sold = products.where(F.col("status") == "SOLD").groupBy("category_id").agg(
        F.sum("current_price").alias("v")
    )
    cats = categories.select(F.col("id").alias("category_id"), "name")
    return sold.join(cats, "category_id").groupBy("name").agg(F.sum("v").cast("decimal(25,2)").alias("value"))


def approx_distinct_bidders(commands: DataFrame) -> DataFrame:
    """Distinct users per auction and the number of distinct commands.

    A per-auction HyperLogLog sketch cannot keep the error under 5% for
    auctions with a dozen bidders (one register collision already costs 1/12),
    so the count is exact: Spark aggregates in two levels, first de-duplicating
    (auction, user) and (auction, seq) pairs with partial aggregation, then
    counting per auction. The hot auction's pairs are spread over tasks by the
    pair hash, so no task holds its raw rows. Copies of a command share its
    seq, so they change neither count."""
    return commands.groupBy("product_id").agg(
        F.count_distinct("user_id").cast("double").alias("approx_bidders"),
        F.count_distinct("seq").alias("commands"),
    )


def price_consistency(products: DataFrame, bids: DataFrame) -> DataFrame:
    """Auctions whose stored price or winner disagrees with their own VALID ledger."""
    top = common.top_bid(bids, valid_only=True).select(
        "product_id", F.col("top_amount").alias("ledger_price"), F.col("top_bidder_id").alias("ledger_winner"),
        F.col("top_bid_id").isNotNull().alias("has_valid"),
    )
    p = products.select(F.col("id").alias("product_id"), "status", "current_price", "winner_id")
    j = p.join(top, "product_id", "left").withColumn("has_valid", F.coalesce(F.col("has_valid"), F.lit(False)))
    checks = F.array_compact(F.array(
        F.when(F.col("has_valid") & ~F.coalesce(F.col("current_price") == F.col("ledger_price"), F.lit(False)),
               F.lit("PRICE_MISMATCH")),
        F.when(F.col("has_valid") & ~F.coalesce(F.col("winner_id").eqNullSafe(F.col("ledger_winner"))
                                                & F.col("winner_id").isNotNull(), F.lit(False)),
               F.lit("WINNER_MISMATCH")),
        F.when(~F.col("has_valid") & F.col("winner_id").isNotNull(), F.lit("WINNER_WITHOUT_BIDS")),
    ))
    return j.withColumn("checks", F.array_sort(checks)).where(F.size("checks") > 0).select(
        "product_id", "status", "current_price", "ledger_price", "winner_id", "ledger_winner", "checks"
    )
