"""Catalogue views: search, category trees, product cards and details,
leaderboards, listings and bid histories.

Views that take "the current time" take an explicit ``as_of``. Views that the
site shows for one product or one category return every product or category,
keyed by it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gavel.functions.text import mask_name, mask_name_or_unknown, token_set
from gavel.operators import common
from gavel.operators.positions import ceil_div, number_rows

def active() -> Column:
    return F.col("status") == F.lit("ACTIVE")


# ---------------------------------------------------------------------------
# scalar columns and filters


def search_tokens(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), token_set(F.col("name")).alias("tokens"))


def search_products(products: DataFrame, text: str) -> DataFrame:
    """Products whose name tokens include every token of ``text``.

    '' selects every product; a text with no tokens selects none."""
    if text == "":
        return products.select(F.col("id").alias("product_id"), "name", "status")
    query = token_set(F.lit(text))
    match = (F.size(query) > 0) & (F.size(F.array_except(query, token_set(F.col("name")))) == 0)
    return products.where(match).select(F.col("id").alias("product_id"), "name", "status")


def new_listings(products: DataFrame, as_of: datetime, minutes: int = 60) -> DataFrame:
    since = as_of - timedelta(minutes=minutes)
    return products.select(
        F.col("id").alias("product_id"),
        "created_at",
        F.coalesce(F.col("created_at") > F.lit(since), F.lit(False)).alias("is_new"),
    )


def is_new(as_of: datetime, minutes: int = 60) -> Column:
    return F.coalesce(F.col("created_at") > F.lit(as_of - timedelta(minutes=minutes)), F.lit(False))


def suggestion() -> Column:
    """What the site suggests for the next bid: the start price while the price is 0, else one step more."""
    current = F.coalesce(F.col("current_price"), F.lit(0).cast("decimal(15,2)"))
    price = F.when(F.col("current_price") == F.lit(0), F.col("start_price")).otherwise(current + F.col("step_price"))
    return price.cast("decimal(16,2)")


def suggested_price(products: DataFrame, bids: DataFrame) -> DataFrame:
    """The site's suggestion for the next bid, and the lowest amount the rules accept."""
    has_valid = common.bid_stats(bids).where(F.col("valid_count") > 0).select(
        "product_id", F.lit(True).alias("has_valid")
    )
    cur = F.coalesce(F.col("current_price"), F.lit(0).cast("decimal(15,2)"))
    p = products.join(has_valid, products["id"] == has_valid["product_id"], "left")
    return p.select(
        F.col("id").alias("product_id"),
        suggestion().alias("suggested_price"),
        F.when(F.col("has_valid").isNull(), F.col("start_price"))
        .otherwise(cur + F.col("step_price"))
        .cast("decimal(16,2)")
        .alias("min_valid_bid"),
    )


def bid_eligibility(commands: DataFrame, products: DataFrame, users: DataFrame, min_score: float = 80) -> DataFrame:
    """For each (user, product) pair of the bid log, whether the user may bid."""
    pairs = commands.where(F.col("kind") == "BID").select("user_id", "product_id").distinct()
    prod = products.select(F.col("id").alias("product_id"), F.col("status"), F.lit(True).alias("p_exists"))
    usr = users.select(F.col("id").alias("user_id"), F.col("rating_score"), F.lit(True).alias("u_exists"))
    j = pairs.join(prod, "product_id", "left").join(usr, "user_id", "left")
    reason = (
        F.when(F.col("p_exists").isNull(), F.lit("PRODUCT_NOT_FOUND"))
        .when(~F.coalesce(F.col("status") == F.lit("ACTIVE"), F.lit(False)), F.lit("PRODUCT_ENDED"))
        .when(F.col("u_exists").isNull(), F.lit("USER_NOT_FOUND"))
        .when(F.coalesce(F.col("rating_score"), F.lit(0.0)) < F.lit(float(min_score)), F.lit("LOW_SCORE"))
    )
    return j.select("user_id", "product_id", reason.isNull().alias("eligible"), reason.alias("reason"))


# ---------------------------------------------------------------------------
# category tree


def category_closure(categories: DataFrame) -> DataFrame:
    """(category_id, descendant_id, depth): every category with itself and all
    descendants, depth the shortest path. Breadth-first expansion by joins; a
    pair already found is never expanded again, so cycles terminate.

    The loop runs once per tree level on the driver and only asks whether the
    new frontier is empty; every level is a distributed join."""
    edges = categories.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("p"), F.col("id").alias("c")
    ).distinct()
    ids = categories.select(F.col("id")).distinct()
    found = ids.select(F.col("id").alias("category_id"), F.col("id").alias("descendant_id"), F.lit(0).alias("depth"))
    found = found.checkpoint(eager=True)
    frontier = found
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(edges, frontier["descendant_id"] == edges["p"])
            .select("category_id", F.col("c").alias("descendant_id"))
            .distinct()
            .join(found.select("category_id", "descendant_id"), ["category_id", "descendant_id"], "left_anti")
            .select("category_id", "descendant_id", F.lit(depth).alias("depth"))
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        found = found.unionByName(step).checkpoint(eager=True)
        frontier = step
    return found


def list_products(products: DataFrame, closure: DataFrame, category_id: int | None, sort: str = "price_asc",
                  search: str = "", limit: int = 10) -> DataFrame:
    """The catalogue listing of live auctions, every row numbered and paged.

    sort: 'price_asc' (price ascending, nulls last), 'time_desc' (deadline
    descending), anything else newest first; ties by id ascending."""
    limit = limit or 10
    live = products.where(active())
    if category_id is not None:
        sub = closure.where(F.col("category_id") == F.lit(category_id)).select(F.col("descendant_id"))
        live = live.join(sub, live["category_id"] == sub["descendant_id"], "left_semi")
    if search:
        ids = search_products(live, search).select("product_id")
        live = live.join(ids, live["id"] == ids["product_id"], "left_semi")
    if sort == "price_asc":
        order = [F.col("current_price").asc_nulls_last(), F.col("id").asc()]
    elif sort == "time_desc":
        order = [F.col("end_time").desc_nulls_first(), F.col("id").asc()]
    else:
        order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    numbered = number_rows(live.select("id", "current_price", "end_time", "created_at"), [], order)
    total = live.agg(F.count(F.lit(1)).alias("total"))
    return numbered.crossJoin(total).select(
        F.col("id").alias("product_id"),
        "position",
        ceil_div(F.col("position"), limit).cast("int").alias("page"),
        "current_price",
        "total",
        ceil_div(F.col("total"), limit).alias("last_page"),
    )


def page_totals(products: DataFrame, categories: DataFrame, closure: DataFrame, limit: int = 10) -> DataFrame:
    """Per category: live auctions in its subtree and the last page at ``limit`` per page."""
    live = products.where(active()).select(F.col("category_id").alias("descendant_id"))
    per_cat = live.groupBy("descendant_id").agg(F.count(F.lit(1)).alias("n"))
    sums = closure.join(per_cat, "descendant_id").groupBy("category_id").agg(F.sum("n").alias("total"))
    cats = categories.select(F.col("id").alias("category_id")).distinct()
    return cats.join(sums, "category_id", "left").select(
        "category_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
        ceil_div(F.coalesce(F.col("total"), F.lit(0)), limit).alias("last_page"),
    )


def category_menu(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Roots and their direct children, each with its own product count (no roll-up)."""
    roots = categories.where(F.col("parent_id").isNull()).select(
        F.col("id").alias("category_id"), "parent_id", "name", F.lit(0).alias("level")
    )
    root_ids = roots.select(F.col("category_id").alias("root_id"))
    children = categories.join(root_ids, categories["parent_id"] == root_ids["root_id"], "left_semi").select(
        F.col("id").alias("category_id"), "parent_id", "name", F.lit(1).alias("level")
    )
    counts = products.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count")
    )
    return roots.unionByName(children).join(counts, "category_id", "left").select(
        "category_id", "parent_id", "name", "level",
        F.coalesce(F.col("product_count"), F.lit(0)).alias("product_count"),
    )


def deletable_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    used = products.where(F.col("category_id").isNotNull()).select(F.col("category_id").alias("k")).distinct()
    parents = categories.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("k2")).distinct()
    j = categories.select(F.col("id").alias("category_id")).join(
        used.withColumn("has_p", F.lit(True)), F.col("category_id") == F.col("k"), "left"
    ).join(parents.withColumn("has_c", F.lit(True)), F.col("category_id") == F.col("k2"), "left")
    reason = F.when(F.col("has_p"), F.lit("HAS_PRODUCTS")).when(F.col("has_c"), F.lit("HAS_CHILDREN"))
    return j.select("category_id", reason.isNull().alias("deletable"), reason.alias("reason"))


# ---------------------------------------------------------------------------
# cards, details, related


def product_cards(products: DataFrame, categories: DataFrame, users: DataFrame, bids: DataFrame,
                  images: DataFrame, as_of: datetime) -> DataFrame:
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    sellers = users.select(
        F.col("id").alias("seller_id"), F.col("full_name").alias("seller_name"),
        F.col("rating_score").alias("seller_rating_score"), F.col("rating_count").alias("seller_rating_count"),
    )
    winners = common.names(users, "winner_id", "winner_name")
    top = common.top_bid(bids, valid_only=True).select("product_id", F.col("top_bidder_id").alias("cb_id"))
    bidder_names = common.names(users, "cb_id", "current_bidder_name")
    stats = common.bid_stats(bids).select("product_id", "bid_count")
    thumbs = common.primary_image(images).select("product_id", F.col("url").alias("thumbnail_url"))
    p = products.withColumnRenamed("id", "product_id")
    j = (
        p.join(cats, "category_id", "left")
        .join(sellers, "seller_id", "left")
        .join(winners, "winner_id", "left")
        .join(top, "product_id", "left")
        .join(bidder_names, "cb_id", "left")
        .join(stats, "product_id", "left")
        .join(thumbs, "product_id", "left")
    )
    return j.select(
        "product_id", "name", "status", "current_price", "category_name", "seller_name",
        "seller_rating_score", "seller_rating_count",
        common.null_if_empty(F.col("winner_name")).alias("winner_name"),
        "current_bidder_name",
        F.coalesce(F.col("bid_count"), F.lit(0)).alias("bid_count"),
        is_new(as_of).alias("is_new"),
        F.col("thumbnail_url").alias("thumbnail"),
    )


def _related_candidates(products: DataFrame, k: int) -> DataFrame:
    """The k+1 lowest-id active() products per category (null category as its own group).

    Keeping k+1 per category *before* joining bounds the join to k+1 rows per
    product, whatever the size of a category."""
    live = products.where(active()).select(F.col("category_id").alias("rc"), F.col("id").alias("related_id"))
    w = Window.partitionBy("rc").orderBy("related_id")
    return live.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k + 1).drop("rn")


def related_products(products: DataFrame, images: DataFrame, k: int = 5) -> DataFrame:
    cand = _related_candidates(products, k)
    p = products.select(F.col("id").alias("product_id"), F.col("category_id"))
    j = p.join(cand, p["category_id"].eqNullSafe(cand["rc"])).where(F.col("related_id") != F.col("product_id"))
    w = Window.partitionBy("product_id").orderBy("related_id")
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    imgs = common.primary_image(images).select(F.col("product_id").alias("related_id"), F.col("url").alias("image_url"))
    return ranked.join(imgs, "related_id", "left").select(
        "product_id", "related_id", F.col("rank").cast("int").alias("rank"), "image_url"
    )


def product_details(products: DataFrame, images: DataFrame, questions: DataFrame, users: DataFrame,
                    bids: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The detail page of every product. Each child table is aggregated to one
    row per product before joining, so there is no fan-out."""
    urls = common.sorted_urls(images, primary_only=False, name="image_urls")
    askers = common.names(users, "user_id", "asker_name")
    q = (
        questions.where(F.col("product_id").isNotNull())
        .join(askers, "user_id", "left")
        .groupBy("product_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("id"), F.col("question"), F.col("answer"), F.col("asker_name")))
            ).alias("questions")
        )
    )
    bidders = common.names(users, "bidder_id", "bidder_name")
    w = Window.partitionBy("product_id").orderBy(F.col("amount").desc(), F.col("id").desc())
    tb = (
        bids.where(F.col("product_id").isNotNull())
        .withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= k)
        .join(bidders, "bidder_id", "left")
        .groupBy("product_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("rk"), F.col("id"), F.col("amount"),
                                        mask_name(F.col("bidder_name")).alias("masked_name")))
            ).alias("tb")
        )
        .select(
            "product_id",
            F.transform(F.col("tb"), lambda s: F.struct(s["id"].alias("id"), s["amount"].alias("amount"),
                                                         s["masked_name"].alias("masked_name"))).alias("top_bids"),
        )
    )
    cand = _related_candidates(products, k)
    pc = products.select(F.col("id").alias("pid"), F.col("category_id").alias("pcat"))
    rel = (
        pc.join(cand, pc["pcat"].eqNullSafe(cand["rc"]))
        .where(F.col("related_id") != F.col("pid"))
        .groupBy(F.col("pid").alias("product_id"))
        .agg(F.slice(F.array_sort(F.collect_list("related_id")), 1, k).alias("related_ids"))
    )
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    sellers = common.names(users, "seller_id", "seller_name")
    p = products.select(F.col("id").alias("product_id"), "category_id", "seller_id")
    j = (
        p.join(cats, "category_id", "left")
        .join(sellers, "seller_id", "left")
        .join(urls, "product_id", "left")
        .join(q, "product_id", "left")
        .join(tb, "product_id", "left")
        .join(rel, "product_id", "left")
    )
    qt = T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("question", T.StringType()),
        T.StructField("answer", T.StringType()), T.StructField("asker_name", T.StringType()),
    ]))
    bt = T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("masked_name", T.StringType()),
    ]))
    return j.select(
        "product_id", "category_name", "seller_name",
        F.coalesce(F.col("image_urls"), F.array().cast("array<string>")).alias("image_urls"),
        F.coalesce(F.col("questions"), F.array().cast(qt)).alias("questions"),
        F.coalesce(F.col("top_bids"), F.array().cast(bt)).alias("top_bids"),
        F.coalesce(F.col("related_ids"), F.array().cast("array<bigint>")).alias("related_ids"),
    )


# ---------------------------------------------------------------------------
# leaderboards


def _leaderboard(candidates: DataFrame, order: list[Column], bids: DataFrame, users: DataFrame,
                 images: DataFrame, k: int) -> DataFrame:
    """Top k of ``candidates`` by ``order`` (distributed top-k), then enriched from those k auctions' rows only."""
    top = candidates.withColumnRenamed("id", "product_id").orderBy(*order).limit(k)
    chosen = F.broadcast(top.select("product_id"))  # k rows
    bids, images = (t.join(chosen, "product_id", "left_semi") for t in (bids, images))
    if "bid_count" not in top.columns:
        top = _with_counts(top, bids)
    w = Window.orderBy(*order)
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    tb = common.top_bid(bids, valid_only=True).select("product_id", F.col("top_bidder_id"))
    nm = common.names(users, "top_bidder_id", "tb_name")
    urls = common.sorted_urls(images, primary_only=True, name="primary_images")
    return (
        top.join(tb, "product_id", "left")
        .join(nm, "top_bidder_id", "left")
        .join(urls, "product_id", "left")
        .withColumn("top_bidder_masked", mask_name(F.col("tb_name")))
        .withColumn("primary_images", F.coalesce(F.col("primary_images"), F.array().cast("array<string>")))
    )


def _with_counts(products: DataFrame, bids: DataFrame) -> DataFrame:
    stats = common.bid_stats(bids).select("product_id", "bid_count")
    return products.withColumnRenamed("id", "product_id").join(stats, "product_id", "left").withColumn(
        "bid_count", F.coalesce(F.col("bid_count"), F.lit(0))
    )


def top_ending(products, bids, users, images, as_of: datetime, k: int = 5) -> DataFrame:
    cand = products.where(active() & (F.col("end_time") > F.lit(as_of)))
    out = _leaderboard(cand, [F.col("end_time").asc(), F.col("product_id").asc()], bids, users, images, k)
    return out.select("rank", "product_id", "name", "end_time", "current_price", "bid_count",
                      "top_bidder_masked", "primary_images")


def top_bidding(products, bids, users, images, k: int = 5) -> DataFrame:
    cand = _with_counts(products.where(active()), bids)
    out = _leaderboard(cand, [F.col("bid_count").desc(), F.col("product_id").asc()], bids, users, images, k)
    return out.select("rank", "product_id", "name", "bid_count", "current_price", "top_bidder_masked",
                      "primary_images")


def top_price(products, bids, users, images, k: int = 5) -> DataFrame:
    out = _leaderboard(products.where(active()), [F.col("current_price").desc_nulls_first(), F.col("product_id").asc()], bids, users,
                       images, k)
    return out.select("rank", "product_id", "name", "current_price", "bid_count", "top_bidder_masked",
                      "primary_images")


def ending_soon(products: DataFrame, bids: DataFrame, as_of: datetime, hours: int = 12) -> DataFrame:
    horizon = as_of + timedelta(hours=hours)
    cand = products.where(active() & (F.col("end_time") < F.lit(horizon)))
    cand = _with_counts(cand, bids)
    as_of_us = int(as_of.timestamp() * 1_000_000)
    secs = (F.unix_micros(F.col("end_time")) - F.lit(as_of_us)).cast("decimal(20,0)") / F.lit(3_600_000_000)
    numbered = number_rows(cand.select("product_id", "name", "start_price", "current_price", "end_time",
                                       "bid_count"),
                           [], [F.col("end_time").asc(), F.col("product_id").asc()])
    return numbered.select(
        "product_id", "name", "start_price", "current_price",
        F.round(secs, 1).cast("decimal(10,1)").alias("hours_left"),
        "bid_count", "position",
    )


# ---------------------------------------------------------------------------
# bid views


def top_bid_table(bids: DataFrame) -> DataFrame:
    anyb = common.top_bid(bids, valid_only=False, prefix="any")
    val = common.top_bid(bids, valid_only=True, prefix="valid")
    return anyb.join(val, "product_id", "left").select(
        "product_id", "any_bid_id", "any_amount", "any_bidder_id", "valid_bid_id", "valid_amount",
        "valid_bidder_id",
    )


def top_bids(bids: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The k highest bids per product. The rank filter becomes a group limit
    that Spark applies partially before the shuffle, so a hot product ships
    at most k rows per map task."""
    w = Window.partitionBy("product_id").orderBy(F.col("amount").desc(), F.col("id").desc())
    top = bids.where(F.col("product_id").isNotNull()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k
    )
    nm = common.names(users, "bidder_id", "bidder_name")
    return top.join(nm, "bidder_id", "left").select(
        "product_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("bid_id"), "amount", "status",
        mask_name(F.col("bidder_name")).alias("masked_name"),
    )


def proxy_leader(bids: DataFrame) -> DataFrame:
    """Per product, the VALID bid with the highest ceiling, earliest time (null last), lowest id."""
    ceiling = F.coalesce(F.col("max_amount"), F.col("amount"))
    key = F.struct(
        (-ceiling).alias("nc"), F.col("time").isNull().alias("tnull"), F.col("time").alias("t"),
        F.col("id").alias("id"), F.col("bidder_id").alias("bidder_id"), ceiling.alias("ceiling"),
    )
    return (
        bids.where(F.col("product_id").isNotNull() & common.valid())
        .groupBy("product_id")
        .agg(F.min(key).alias("k"))
        .select("product_id", F.col("k.id").alias("bid_id"), F.col("k.bidder_id").alias("bidder_id"),
                F.col("k.ceiling").alias("ceiling"), F.col("k.t").alias("time"))
    )


def bid_history(bids: DataFrame, users: DataFrame) -> DataFrame:
    """Public history: every bid, newest first within its product, names masked, ceilings hidden."""
    nm = common.names(users, "bidder_id", "bidder_full_name")
    b = bids.where(F.col("product_id").isNotNull()).select("id", "product_id", "bidder_id", "time", "amount")
    numbered = number_rows(b, ["product_id"], [F.col("time").desc_nulls_first(), F.col("id").desc()])
    return numbered.join(nm, "bidder_id", "left").select(
        F.col("id").alias("bid_id"), "product_id", "position", "time", "amount",
        mask_name_or_unknown(F.col("bidder_full_name")).alias("bidder_name"),
    )


def seller_bids(bids: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """The seller's view: every bid on existing products, highest amount first, real names."""
    p = products.select(F.col("id").alias("product_id"), "seller_id")
    b = bids.join(p, "product_id")
    numbered = number_rows(b, ["product_id"], [F.col("amount").desc(), F.col("id").desc()])
    u = users.select(F.col("id").alias("bidder_id"), F.col("full_name").alias("fn"), F.col("rating_score").alias("rs"))
    return numbered.join(u, "bidder_id", "left").select(
        F.col("id").alias("bid_id"), "product_id", "seller_id", "position", "bidder_id",
        F.when(F.col("fn").isNull() | (F.col("fn") == ""), F.lit("Unknown")).otherwise(F.col("fn")).alias(
            "bidder_name"),
        F.coalesce(F.col("rs"), F.lit(0.0)).alias("rating_score"),
        "amount", "max_amount", "is_auto_bid", "status", "time",
    )


def bidder_audience(bids: DataFrame, users: DataFrame) -> DataFrame:
    """Per product, the distinct e-mails of users with a VALID bid, sorted."""
    u = users.select(F.col("id").alias("bidder_id"), "email")
    pairs = bids.where(F.col("product_id").isNotNull() & common.valid()).select("product_id", "bidder_id").distinct()
    return pairs.join(u, "bidder_id").groupBy("product_id").agg(
        F.array_sort(F.collect_set("email")).alias("emails")
    )


# ---------------------------------------------------------------------------
# many searches at once


def _two_cheapest(offers: DataFrame, key: str) -> DataFrame:
    """``offer`` (price, id) of the two cheapest rows of each key, as a list."""
    place = F.row_number().over(Window.partitionBy(key).orderBy("offer"))
    return offers.withColumn("place", place).where("place <= 2").groupBy(key).agg(F.array_sort(F.collect_list("offer")).alias("offers"))


def competing_listings(products: DataFrame, as_of: datetime) -> DataFrame:
    """For every product, how many other live auctions a search for its name finds, and the cheapest next bid among them.

    Products with equal words are one search and one group of finds. A search looks only at groups that hold its
    rarest word, so common words don't bring all products together. Two offers are kept, as a product is no rival of itself."""
    live = active() & (F.col("end_time") > F.lit(as_of))
    named = products.select(F.col("id").alias("product_id"), token_set(F.col("name")).alias("words"), F.coalesce(live, F.lit(False)).alias("live"),
                            F.struct(suggestion().alias("price"), F.col("id")).alias("offer"))
    found = named.where("live")
    groups = found.groupBy("words").agg(F.count("*").alias("n")).join(_two_cheapest(found, "words"), "words")
    listed = groups.select(F.explode("words").alias("word"), F.col("words").alias("found"), "n", "offers")
    common = listed.groupBy("word").agg(F.count("*").alias("uses"))
    searches = named.select("words").distinct()
    rarest = searches.select("words", F.explode("words").alias("word")).join(common, "word", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))["word"].alias("word"))
    hits = rarest.join(listed, "word").where(F.size(F.array_except("words", "found")) == 0)
    totals = hits.groupBy("words").agg(F.sum("n").alias("n")).join(
        _two_cheapest(hits.select("words", F.explode("offers").alias("offer")), "words"), "words")
    rows = named.join(totals, "words", "left").withColumn(
        "best", F.try_element_at(F.filter("offers", lambda o: o["id"] != F.col("product_id")), F.lit(1)))
    rivals = F.when(F.col("n").isNull(), 0).otherwise(F.col("n") - F.col("live").cast("int"))
    return rows.select("product_id", rivals.cast("bigint").alias("rivals"), F.col("best.price").alias("lowest_next_bid"), F.col("best.id").alias("cheapest_id"))
