"""New snapshots of users, categories and products from a log of changes.

Each change is judged on what the tables held at its time, in the order (ts,
change_id). Changes to rows that don't exist yet, and edits that name no column,
do nothing. ``updated_at`` is the time of a row's last change that did something.
Entries that the log delivers twice count once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators import accounts, activity
from gavel.operators.bidding import Resolution

EDITED = ("full_name", "address", "dob")
ORDER = ("ts", "change_id")


def _latest(column: str, when: Column | None = None) -> Column:
    """The last value of a column that isn't null."""
    filled = F.col(column).isNotNull() if when is None else when
    return F.max(F.when(filled, F.struct(*ORDER, F.col(column).alias("value"))))["value"].alias(f"new_{column}")


def registrations(users: DataFrame, changes: DataFrame) -> DataFrame:
    """user_id, email, full_name, ts and change_id of accepted registrations.

    An e-mail address goes to whoever registers it first, unless a user has it already; case matters."""
    asked = changes.where((F.col("kind") == "REGISTER") & F.col("user_id").isNotNull() & F.col("email").isNotNull())
    first = F.min(F.struct(*ORDER, "user_id", "email", "full_name")).alias("r")
    asked = asked.groupBy("user_id").agg(first).select("r.*").join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    asked = asked.join(users.select("email"), "email", "left_anti")
    return asked.groupBy("email").agg(first).select("r.*")


def changed_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The users after registrations, verifications and edits of profiles."""
    new = registrations(users, changes)
    born = F.struct(*ORDER)
    fresh = new.select(
        F.col("user_id").alias("id"), "email", "full_name", F.lit("BIDDER").alias("role"), F.lit(0.0).alias("rating_score"),
        F.lit(0).cast("bigint").alias("rating_count"), F.lit(False).alias("is_verified"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    edits = changes.where(F.col("kind").isin("VERIFY", "EDIT_USER")).join(
        new.select("user_id", born.alias("born")), "user_id", "left")
    edits = edits.where(F.col("born").isNull() | (F.struct(*ORDER) > F.col("born")))
    verified = F.col("kind") == "VERIFY"
    edits = edits.where(verified | F.coalesce(*(F.col(c).cast("string") for c in EDITED)).isNotNull())
    edits = edits.groupBy(F.col("user_id").alias("id")).agg(
        *(_latest(c, ~verified & F.col(c).isNotNull()) for c in EDITED), F.max(verified).alias("verified"), F.max("ts").alias("changed_at"))
    every = users.unionByName(fresh, allowMissingColumns=True).join(edits, "id", "left")
    values = {c: F.coalesce(f"new_{c}", c) for c in EDITED} | {
        "is_verified": F.when(F.col("verified"), True).otherwise(F.col("is_verified")), "updated_at": F.coalesce("changed_at", "updated_at")}
    return every.select(*(values.get(c, F.col(c)).alias(c) for c in users.columns))


def changed_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """The categories after new ones and new names. A new category's parent must exist by then."""
    first = F.min(F.struct(*ORDER, "parent_id", F.col("category_name").alias("name"))).alias("r")
    asked = changes.where((F.col("kind") == "NEW_CATEGORY") & F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
    asked = asked.groupBy(F.col("category_id").alias("id")).agg(first).select("id", "r.*").join(categories.select("id"), "id", "left_anti")
    there = asked.join(categories.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
    level = asked.where("parent_id is null").unionByName(there).checkpoint()
    accepted = level
    while not level.isEmpty():  # one round for each level of new categories
        parents = level.select(F.col("id").alias("parent_id"), F.struct(*ORDER).alias("born"))
        level = asked.join(parents, "parent_id").where(F.struct(*ORDER) > F.col("born")).select(*accepted.columns).checkpoint()
        accepted = accepted.unionByName(level)
    fresh = accepted.select("id", "parent_id", "name", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    renamed = changes.where((F.col("kind") == "RENAME_CATEGORY") & F.col("category_name").isNotNull()).join(
        accepted.select(F.col("id").alias("category_id"), F.struct(*ORDER).alias("born")), "category_id", "left")
    renamed = renamed.where(F.col("born").isNull() | (F.struct(*ORDER) > F.col("born")))
    renamed = renamed.groupBy(F.col("category_id").alias("id")).agg(_latest("category_name"), F.max("ts").alias("changed_at"))
    values = {"name": F.coalesce("new_category_name", "name"), "updated_at": F.coalesce("changed_at", "updated_at")}
    return categories.unionByName(fresh).join(renamed, "id", "left").select(*(values.get(c, F.col(c)).alias(c) for c in categories.columns))


def cancelled_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The products after administrators cancelled some of them, whatever their status."""
    cancels = changes.where(F.col("kind") == "CANCEL_PRODUCT").groupBy(F.col("product_id").alias("id")).agg(F.max("ts").alias("changed_at"))
    values = {"status": F.when(F.col("changed_at").isNotNull(), "CANCELLED").otherwise(F.col("status")),
              "updated_at": F.coalesce("changed_at", "updated_at")}
    return products.join(cancels, "id", "left").select(*(values.get(c, F.col(c)).alias(c) for c in products.columns))


def next_products(resolution: Resolution, products: DataFrame, changes: DataFrame, clicks: DataFrame, as_of: datetime) -> DataFrame:
    """Each auction after a resolution that took in cancellations, with new views and additions to its description."""
    until = F.col("ts") <= F.lit(as_of)
    views = activity.view_counts(products, clicks.where(until)).select("product_id", "view_count")
    texts = activity.append_descriptions(products, changes.where(until)).select("product_id", "description")
    states = resolution.states(as_of).select("product_id", "price", "winner_id", "end_time", "status")
    return states.join(views, "product_id").join(texts, "product_id")


def next_users(users: DataFrame, changes: DataFrame, requests: DataFrame, feedbacks: DataFrame, resolution: Resolution,
               since: datetime, as_of: datetime) -> DataFrame:
    """Each user after the log: profile, role, and rating with new feedback and a point off for each sale cancelled on them."""
    changes = changes.where(F.col("ts") <= F.lit(as_of))
    every = changed_users(users, changes)
    born = registrations(users, changes).select("user_id", F.struct(*ORDER).alias("born"))
    known = changes.join(born, "user_id", "left").where(
        (F.col("kind") != "ASK_UPGRADE") | F.col("born").isNull() | (F.struct(*ORDER) > F.col("born"))).drop("born")
    sellers = activity.upgrade_workflow(requests, known, every).where("makes_seller").select(F.col("user_id").alias("id")).distinct()
    rated = accounts.reputation(every, feedbacks.where(F.col("created_at") <= F.lit(as_of)), since).select(
        F.col("user_id").alias("id"), F.col("rating_score").alias("score"), F.col("rating_count").alias("count"))
    unpaid = resolution.outcomes.where("kind = 'CANCEL_SALE' and outcome = 'CANCELLED'").groupBy(F.col("winner_id").alias("id")).agg(
        F.count("*").alias("unpaid"))
    off = F.coalesce("unpaid", F.lit(0))
    rows = every.join(sellers.withColumn("sells", F.lit(True)), "id", "left").join(rated, "id").join(unpaid, "id", "left")
    return rows.select(
        F.col("id").alias("user_id"), "email", "full_name", "address", "dob",
        F.when(F.col("sells"), "SELLER").otherwise(F.col("role")).alias("role"), "is_verified",
        (F.col("score") - off).alias("rating_score"), (F.col("count") + off).alias("rating_count"))
