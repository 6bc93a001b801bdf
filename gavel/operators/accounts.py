"""Account views: profiles, a user's auctions (bidding, won, selling, sold),
feedback, reputation and the administrator's lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.functions.text import mask_name
from gavel.operators import common
from gavel.operators.positions import ceil_div, number_rows

def active() -> Column:
    return F.col("status") == F.lit("ACTIVE")


def user_profiles(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), "email", "full_name", "address", "role",
        F.coalesce(F.col("rating_score"), F.lit(0.0)).alias("rating_score"),
        F.coalesce(F.col("rating_count"), F.lit(0).cast("long")).alias("rating_count"),
        "is_verified", "created_at",
    )


def masked_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), mask_name(F.col("full_name")).alias("masked"))


def admin_users(users: DataFrame, limit: int = 10) -> DataFrame:
    limit = limit or 10
    numbered = number_rows(
        users.select("id", "email", "full_name", "role", "rating_score", "rating_count", "is_verified",
                     "created_at"),
        [], [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
    )
    total = users.agg(F.count(F.lit(1)).alias("total"))
    return numbered.crossJoin(total).select(
        F.col("id").alias("user_id"), "position", ceil_div(F.col("position"), limit).cast("int").alias("page"),
        "email", "full_name", "role", "rating_score", "rating_count", "is_verified", "created_at", "total",
        ceil_div(F.col("total"), limit).alias("last_page"),
    )


def admin_products(products: DataFrame, categories: DataFrame, images: DataFrame, users: DataFrame,
                   limit: int = 10) -> DataFrame:
    limit = limit or 10
    numbered = number_rows(
        products.select("id", "name", "status", "category_id", "seller_id", "created_at"),
        [], [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
    )
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    img = images.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("image_count")
    )
    sellers = users.select(F.col("id").alias("seller_id"), F.col("full_name").alias("seller_name"),
                           F.col("email").alias("seller_email"))
    total = products.agg(F.count(F.lit(1)).alias("total"))
    return (
        numbered.join(cats, "category_id", "left")
        .join(img, "id", "left")
        .join(sellers, "seller_id", "left")
        .crossJoin(total)
        .select(
            F.col("id").alias("product_id"), "position",
            ceil_div(F.col("position"), limit).cast("int").alias("page"), "name", "status", "category_name",
            F.coalesce(F.col("image_count"), F.lit(0)).alias("image_count"), "seller_name", "seller_email",
            "total", ceil_div(F.col("total"), limit).alias("last_page"),
        )
    )


def active_bidding(products: DataFrame, bids: DataFrame, users: DataFrame, images: DataFrame,
                   as_of: datetime) -> DataFrame:
    """Per user, the live auctions they have any bid on, newest listing first."""
    live = products.where(active() & (F.col("end_time") > F.lit(as_of))).withColumnRenamed("id", "product_id")
    pairs = bids.where(F.col("product_id").isNotNull() & F.col("bidder_id").isNotNull()).select(
        F.col("bidder_id").alias("user_id"), "product_id"
    ).distinct()
    thumb = common.primary_image(images).select("product_id", F.col("url").alias("primary_url"))
    tb = common.top_bid(bids, valid_only=True).select("product_id", F.col("top_bidder_id"))
    nm = common.names(users, "top_bidder_id", "current_bidder_name")
    stats = common.bid_stats(bids).select("product_id", "bid_count")
    cards = (
        live.join(thumb, "product_id", "left")
        .join(tb, "product_id", "left")
        .join(nm, "top_bidder_id", "left")
        .join(stats, "product_id", "left")
        .select(
            "product_id", "name", "current_price", "end_time", "created_at",
            F.coalesce(F.col("primary_url"), F.col("thumbnail")).alias("thumbnail"),
            "current_bidder_name", F.coalesce(F.col("bid_count"), F.lit(0)).alias("bid_count"),
        )
    )
    j = pairs.join(cards, "product_id")
    numbered = number_rows(j, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("product_id").desc()])
    return numbered.select("user_id", "product_id", "name", "current_price", "end_time", "thumbnail",
                           "current_bidder_name", "bid_count", "position")


def _order_ids(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(F.array_sort(F.collect_list("id")).alias("order_ids"))


def won_products(products, images, users, orders, feedbacks, as_of: datetime) -> DataFrame:
    won = products.where(
        F.col("winner_id").isNotNull()
        & (F.col("status").isin("SOLD", "EXPIRED") | (active() & (F.col("end_time") < F.lit(as_of))))
    ).withColumnRenamed("id", "product_id")
    urls = common.sorted_urls(images, primary_only=True, name="primary_images")
    sellers = common.names(users, "seller_id", "seller_name")
    scores = (
        feedbacks.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.col("from_user_id").alias("winner_id"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "score"))), lambda s: s["score"]).alias(
            "my_scores"))
    )
    j = (
        won.join(urls, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .join(_order_ids(orders), "product_id", "left")
        .join(scores, ["product_id", "winner_id"], "left")
        .select(
            F.col("winner_id").alias("user_id"), "product_id", "status", "current_price",
            F.coalesce(F.col("primary_images"), F.array().cast("array<string>")).alias("primary_images"),
            "seller_name",
            F.coalesce(F.col("order_ids"), F.array().cast("array<bigint>")).alias("order_ids"),
            F.coalesce(F.col("my_scores"), F.array().cast("array<int>")).alias("my_scores"),
            "updated_at",
        )
    )
    numbered = number_rows(j, ["user_id"], [F.col("updated_at").desc_nulls_first(), F.col("product_id").desc()])
    return numbered.drop("updated_at")


def selling_products(products, images, bids, users) -> DataFrame:
    live = products.where(F.col("seller_id").isNotNull() & active()).withColumnRenamed("id", "product_id")
    urls = common.sorted_urls(images, primary_only=True, name="primary_images")
    stats = common.bid_stats(bids).select("product_id", "bid_count")
    tb = common.top_bid(bids, valid_only=False).select("product_id", F.col("top_bidder_id"))
    nm = common.names(users, "top_bidder_id", "tb_name")
    return (
        live.join(urls, "product_id", "left")
        .join(stats, "product_id", "left")
        .join(tb, "product_id", "left")
        .join(nm, "top_bidder_id", "left")
        .select(
            "seller_id", "product_id", "name", "current_price", "end_time",
            F.coalesce(F.col("primary_images"), F.array().cast("array<string>")).alias("primary_images"),
            F.coalesce(F.col("bid_count"), F.lit(0)).alias("bid_count"),
            common.null_if_empty(F.col("tb_name")).alias("current_bidder_name"),
        )
    )


def sold_products(products, images, bids, users, orders, feedbacks, as_of: datetime) -> DataFrame:
    sold = products.where(
        F.col("seller_id").isNotNull()
        & (
            F.col("status").isin("SOLD", "CANCELLED")
            | (F.col("status").isin("ACTIVE", "EXPIRED") & (F.col("end_time") < F.lit(as_of))
               & F.col("winner_id").isNotNull())
        )
    ).withColumnRenamed("id", "product_id")
    winners = common.names(users, "winner_id", "winner_name")
    o = orders.groupBy("product_id").agg(F.min(F.struct("id", "status", "payment_status")).alias("o")).select(
        "product_id", F.col("o.id").alias("order_id"), F.col("o.status").alias("order_status"),
        F.col("o.payment_status").alias("payment_status"),
    )
    stats = common.bid_stats(bids).select("product_id", "bid_count")
    rated = feedbacks.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("from_user_id").alias("seller_id")
    ).distinct().withColumn("is_rated", F.lit(True))
    j = (
        sold.join(winners, "winner_id", "left")
        .join(o, "product_id", "left")
        .join(stats, "product_id", "left")
        .join(rated, ["product_id", "seller_id"], "left")
        .select(
            "seller_id", "product_id", "status", "winner_id", "winner_name", "order_id", "order_status",
            "payment_status", F.coalesce(F.col("bid_count"), F.lit(0)).alias("bid_count"),
            F.coalesce(F.col("is_rated"), F.lit(False)).alias("is_rated"), "updated_at",
        )
    )
    numbered = number_rows(j, ["seller_id"], [F.col("updated_at").desc_nulls_first(), F.col("product_id").desc()])
    return numbered.drop("updated_at")


def feedback_received(feedbacks: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    authors = common.names(users, "from_user_id", "from_name")
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        feedbacks.where(F.col("to_user_id").isNotNull())
        .join(authors, "from_user_id", "left")
        .join(prods, "product_id", "left")
        .select(F.col("id").alias("feedback_id"), "to_user_id", "from_user_id", "from_name", "product_id",
                "product_name", "score", "comment", "created_at")
    )


def reputation(users: DataFrame, feedbacks: DataFrame, since: datetime) -> DataFrame:
    """Ratings after adding the feedback received since the user snapshot."""
    new = (
        feedbacks.where((F.col("created_at") >= F.lit(since)) & F.col("to_user_id").isNotNull())
        .groupBy(F.col("to_user_id").alias("user_id"))
        .agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    return users.select(F.col("id").alias("user_id"), "rating_score", "rating_count").join(
        new, "user_id", "left"
    ).select(
        "user_id",
        (F.coalesce(F.col("rating_score"), F.lit(0.0)) + F.coalesce(F.col("s"), F.lit(0)).cast("double")).alias(
            "rating_score"),
        (F.coalesce(F.col("rating_count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias(
            "rating_count"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("new_feedback"),
    )


def top_bidders(users: DataFrame, bids: DataFrame) -> DataFrame:
    per = bids.where(F.col("bidder_id").isNotNull()).groupBy(F.col("bidder_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    b = users.where(F.col("role") == "BIDDER").select(F.col("id").alias("user_id"), "full_name", "rating_score")
    j = b.join(per, "user_id", "left").select(
        "user_id", "full_name", "rating_score",
        F.coalesce(F.col("n"), F.lit(0)).alias("total_bids"),
        F.col("amt").cast("decimal(25,2)").alias("total_bid_amount"),
    )
    return number_rows(j, [], [F.col("total_bids").desc(), F.col("user_id").asc()])


def accept_ratings(feedbacks: DataFrame, products: DataFrame) -> DataFrame:
    """Which submitted ratings are accepted: the winner rates the seller and the
    seller rates the winner, once per rater and product, in (created_at, id) order."""
    p = products.select(F.col("id").alias("product_id"), "seller_id", "winner_id", F.lit(True).alias("exists"))
    f = feedbacks.join(p, "product_id", "left")
    is_winner = F.coalesce(F.col("from_user_id") == F.col("winner_id"), F.lit(False))
    is_seller = F.coalesce(F.col("from_user_id") == F.col("seller_id"), F.lit(False))
    base = (
        F.when(F.col("exists").isNull(), F.lit("PRODUCT_NOT_FOUND"))
        .when(is_winner & F.col("seller_id").isNull(), F.lit("NO_SELLER"))
        .when(~is_winner & is_seller & F.col("winner_id").isNull(), F.lit("NO_WINNER"))
        .when(~is_winner & ~is_seller, F.lit("NOT_PARTY"))
    )
    target = F.when(is_winner, F.col("seller_id")).when(is_seller, F.col("winner_id"))
    f = f.withColumn("base_reason", base).withColumn("target_id", target)
    w = Window.partitionBy("from_user_id", "product_id").orderBy(
        F.col("base_reason").isNotNull(), F.col("created_at").asc_nulls_first(), F.col("id")
    )
    f = f.withColumn("rk", F.row_number().over(w))
    reason = F.when(F.col("base_reason").isNotNull(), F.col("base_reason")).when(
        F.col("rk") > 1, F.lit("ALREADY_RATED")
    )
    return f.select(
        F.col("id").alias("feedback_id"), "product_id", "from_user_id", "target_id",
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )
