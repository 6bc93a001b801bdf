"""Table maintenance: input-rule validation, integrity checks, cascading
deletes and listing intake. Single-row writes of the site become
"snapshot + batch of changes gives a new snapshot"."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT_STATUSES = ("ACTIVE", "SOLD", "EXPIRED", "CANCELLED")
USER_ROLES = ("BIDDER", "SELLER", "ADMIN")
EVENT_KINDS = ("RECEIPT", "SHIP", "DELIVER", "CALLBACK")
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _rule(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def _violations(df: DataFrame, table: str, key: str, rules: list[Column]) -> DataFrame:
    v = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), v.alias("violations")).where(
        F.size("violations") > 0
    )


def validate_records(products: DataFrame, images: DataFrame, feedbacks: DataFrame, users: DataFrame,
                     events: DataFrame) -> DataFrame:
    """Every record breaking at least one form rule, with the sorted rule names."""
    n_img = images.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_img")
    )
    p = products.join(n_img, "id", "left").withColumn("n_img", F.coalesce(F.col("n_img"), F.lit(0)))
    prod = _violations(p, "products", "id", [
        _rule(_empty(F.col("name")), "NAME_EMPTY"),
        _rule(_empty(F.col("description")), "DESCRIPTION_EMPTY"),
        _rule(F.col("category_id").isNull(), "CATEGORY_MISSING"),
        _rule(F.col("start_price") < 0, "START_PRICE_NEGATIVE"),
        _rule(F.col("n_img") < 3, "TOO_FEW_IMAGES"),
        _rule(F.col("status").isNull() | ~F.col("status").isin(*PRODUCT_STATUSES), "STATUS_DOMAIN"),
    ])
    fb = _violations(feedbacks, "feedbacks", "id", [
        _rule(F.col("score").isNull() | ~F.col("score").isin(1, -1), "SCORE_DOMAIN"),
        _rule(_empty(F.col("comment")), "COMMENT_EMPTY"),
    ])
    us = _violations(users, "users", "id", [
        _rule(F.col("email").isNull() | ~F.col("email").rlike(EMAIL_SHAPE), "EMAIL_SHAPE"),
        _rule(F.col("role").isNull() | ~F.col("role").isin(*USER_ROLES), "ROLE_DOMAIN"),
    ])
    receipt = F.col("kind") == "RECEIPT"
    ship = F.col("kind") == "SHIP"
    ev = _violations(events, "order_events", "event_id", [
        _rule(receipt & _empty(F.col("receipt_url")), "RECEIPT_URL_EMPTY"),
        _rule(receipt & _empty(F.col("shipping_address")), "ADDRESS_EMPTY"),
        _rule(ship & _empty(F.col("tracking_code")), "TRACKING_EMPTY"),
        _rule(ship & _empty(F.col("company")), "COMPANY_EMPTY"),
        _rule(F.col("kind").isNull() | ~F.col("kind").isin(*EVENT_KINDS), "KIND_DOMAIN"),
    ])
    return prod.unionByName(fb).unionByName(us).unionByName(ev)


def _dup_keys(df: DataFrame, table: str, key: str, check: str, id_col: str = "id") -> DataFrame:
    dups = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return df.join(dups.select(key), key, "left_semi").select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.lit(check).alias("check")
    )


def _orphans(df: DataFrame, table: str, col: str, target: DataFrame) -> DataFrame:
    t = target.select(F.col("id").alias("_tid"))
    return df.where(F.col(col).isNotNull()).join(t, F.col(col) == F.col("_tid"), "left_anti").select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(f"ORPHAN_{col.upper()}").alias("check")
    )


def _failed(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row for each check whose condition holds, from one pass over the table."""
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in checks.items()]))
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(failed).alias("check"))


def check_integrity(categories, users, products, bids, images, questions, feedbacks, orders) -> DataFrame:
    """Rows the source database would have refused: duplicate keys, orphans, missing values."""
    tables = {
        "categories": categories, "users": users, "products": products, "bids": bids,
        "product_images": images, "product_questions": questions, "feedbacks": feedbacks,
        "auction_orders": orders,
    }
    parts = [_dup_keys(df, name, "id", "DUPLICATE_KEY") for name, df in tables.items()]
    parts.append(_dup_keys(users, "users", "email", "DUPLICATE_EMAIL"))
    parts.append(_dup_keys(orders, "auction_orders", "product_id", "DUPLICATE_ORDER"))
    parts += [
        _orphans(categories, "categories", "parent_id", categories),
        _orphans(products, "products", "seller_id", users),
        _orphans(products, "products", "winner_id", users),
        _orphans(products, "products", "category_id", categories),
        _orphans(bids, "bids", "product_id", products),
        _orphans(bids, "bids", "bidder_id", users),
        _orphans(images, "product_images", "product_id", products),
        _orphans(questions, "product_questions", "product_id", products),
        _orphans(questions, "product_questions", "user_id", users),
        _orphans(feedbacks, "feedbacks", "product_id", products),
        _orphans(feedbacks, "feedbacks", "from_user_id", users),
        _orphans(feedbacks, "feedbacks", "to_user_id", users),
        _orphans(orders, "auction_orders", "product_id", products),
        _orphans(orders, "auction_orders", "buyer_id", users),
        _orphans(orders, "auction_orders", "seller_id", users),
    ]
    for table, cols in [
        ("users", ["email", "full_name"]), ("categories", ["name"]),
        ("products", ["name", "start_price", "step_price", "start_time", "end_time"]), ("bids", ["amount"]),
        ("product_images", ["url"]), ("product_questions", ["question"]),
        ("auction_orders", ["amount", "payment_status", "status"]),
    ]:
        parts.append(_failed(tables[table], table, {f"NULL_{c.upper()}": F.col(c).isNull() for c in cols}))
    parts.append(_failed(feedbacks, "feedbacks", {"BAD_SCORE": F.col("score").isNull() | ~F.col("score").isin(1, -1)}))
    return reduce(DataFrame.unionByName, parts).distinct()


def cascade_delete(user_ids: DataFrame, users, products, bids, images, questions, feedbacks, orders
                   ) -> dict[str, DataFrame]:
    """Rows removed or nulled when the given users are deleted, following the
    source schema's delete rules. ``user_ids`` has one column ``id``.

    Returns {"effects": (table_name, row_id, action), "<table>": new snapshot}."""
    gone_users = user_ids.select(F.col("id").alias("_uid")).distinct()
    gone_products = products.join(gone_users, F.col("seller_id") == F.col("_uid"), "left_semi").select(
        F.col("id").alias("_pid")
    )

    def removed(df: DataFrame, product_col: str | None, user_cols: list[str]) -> DataFrame:
        parts = []
        if product_col:
            parts.append(df.join(gone_products, F.col(product_col) == F.col("_pid"), "left_semi"))
        for uc in user_cols:
            parts.append(df.join(gone_users, F.col(uc) == F.col("_uid"), "left_semi"))
        return reduce(DataFrame.unionByName, parts).select("id").distinct()

    rm = {
        "users": users.join(gone_users, F.col("id") == F.col("_uid"), "left_semi").select("id"),
        "products": gone_products.select(F.col("_pid").alias("id")),
        "bids": removed(bids, "product_id", ["bidder_id"]),
        "product_images": removed(images, "product_id", []),
        "product_questions": removed(questions, "product_id", ["user_id"]),
        "feedbacks": removed(feedbacks, "product_id", ["from_user_id", "to_user_id"]),
        "auction_orders": removed(orders, "product_id", ["buyer_id", "seller_id"]),
    }
    nulled = products.join(gone_products, F.col("id") == F.col("_pid"), "left_anti").join(
        gone_users, F.col("winner_id") == F.col("_uid"), "left_semi"
    ).select("id")
    effects = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), F.lit("DELETE").alias("action"))
         for t, df in rm.items()]
        + [nulled.select(F.lit("products").alias("table_name"), F.col("id").alias("row_id"),
                         F.lit("SET_NULL").alias("action"))],
    )
    sources = {"users": users, "products": products, "bids": bids, "product_images": images,
               "product_questions": questions, "feedbacks": feedbacks, "auction_orders": orders}
    out = {"effects": effects}
    for t, df in sources.items():
        keep = df.join(rm[t].withColumnRenamed("id", "_rid"), F.col("id") == F.col("_rid"), "left_anti")
        if t == "products":
            gone_w = gone_users.withColumnRenamed("_uid", "_wid")
            keep = keep.join(gone_w, F.col("winner_id") == F.col("_wid"), "left").withColumn(
                "winner_id", F.when(F.col("_wid").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("winner_id"))
            ).drop("_wid")
        out[t] = keep
    return out


def ingest_listings(listings: DataFrame, users: DataFrame) -> DataFrame:
    """Check new listings and set opening values. ``listings`` has seller_id,
    name, category_id, start_price, step_price, buy_now_price, description,
    end_time, is_auto_extend, images (ARRAY<STRING>) and a listing key
    ``product_id``."""
    sellers = users.select(F.col("id").alias("seller_id"), F.col("role").alias("seller_role"))
    j = listings.join(sellers, "seller_id", "left")
    n_img = F.size(F.coalesce(F.col("images"), F.array().cast("array<string>")))
    reason = (
        F.when(~F.coalesce(F.col("seller_role").isin("SELLER", "ADMIN"), F.lit(False)), F.lit("NOT_SELLER"))
        .when(
            _empty(F.col("name")) | _empty(F.col("description")) | F.col("category_id").isNull()
            | F.coalesce(F.col("start_price") < 0, F.lit(False)) | (n_img < 3),
            F.lit("INVALID"),
        )
    )
    ok = reason.isNull()
    return j.select(
        "product_id",
        reason.alias("reason"),
        F.when(ok, F.col("start_price")).alias("current_price"),
        F.when(ok, F.lit("ACTIVE")).alias("status"),
        F.when(ok, F.coalesce(F.col("is_auto_extend"), F.lit(True))).alias("is_auto_extend"),
        F.when(ok, F.element_at(F.col("images"), 1)).alias("primary_url"),
        n_img.cast("int").alias("image_count"),
    )


def listings_from_products(products: DataFrame, images: DataFrame) -> DataFrame:
    """Stand-in listing requests built from stored products: each product's
    fields with its image urls ordered by id."""
    urls = images.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "url"))), lambda s: s["url"]).alias("images")
    )
    return products.select(
        F.col("id").alias("product_id"), "seller_id", "name", "category_id", "start_price", "step_price",
        "buy_now_price", "description", "end_time", "is_auto_extend",
    ).join(urls, "product_id", "left").withColumn(
        "images", F.coalesce(F.col("images"), F.array().cast("array<string>"))
    )
