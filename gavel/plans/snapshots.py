"""Jobs that roll tables forward by a month of logs. The old snapshots stay as they are."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import bidding, changes
from gavel.session import LOG_END_AS_OF, SNAPSHOT_AS_OF, checkpoint_root, new_output_dir
from gavel.sources.outputs import save_table
from gavel.sources.tables import Tables, load_tables


def _with_cancellations(t: Tables, as_of: datetime) -> bidding.Resolution:
    return bidding.resolve(t.products, t.bids, t.bid_commands, as_of, new_output_dir(t.spark, "resolution"), t.change_log)


def apply_changes(spark: SparkSession, location: str, folder: str | None = None, run: str | None = None) -> DataFrame:
    """Writes users, categories and products after the change log; returns each row that is new or changed."""
    checkpoint_root(spark)
    t = load_tables(spark, location)
    before = {"users": t.users, "categories": t.categories, "products": t.products}
    after = {
        "users": changes.changed_users(t.users, t.change_log),
        "categories": changes.changed_categories(t.categories, t.change_log),
        "products": changes.cancelled_products(t.products, t.change_log),
    }
    touched = []
    for name, rows in after.items():
        old = before[name].select("id", F.col("updated_at").alias("before"), F.lit(True).alias("old"))
        rows = save_table(rows, name, run, folder).join(old, "id", "left")
        is_new = F.col("old").isNull()
        touched.append(rows.where(is_new | ~F.col("updated_at").eqNullSafe(F.col("before"))).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.when(is_new, "NEW").otherwise("CHANGED").alias("change"), "updated_at"))
    users, categories, products = touched
    return users.unionByName(categories).unionByName(products)


def next_products(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF, folder: str | None = None,
                  run: str | None = None) -> DataFrame:
    """The auctions after a month of bids, purchases, bans, cancellations, views and additions to descriptions."""
    t = load_tables(spark, location)
    rows = changes.next_products(_with_cancellations(t, as_of), t.products, t.change_log, t.product_clicks, as_of)
    return save_table(rows, "next_products", run, folder)


def next_users(spark: SparkSession, location: str, since: datetime = SNAPSHOT_AS_OF, as_of: datetime = LOG_END_AS_OF,
               folder: str | None = None, run: str | None = None) -> DataFrame:
    """The users after a month of registrations, edits, upgrades to seller, feedback and unpaid purchases."""
    t = load_tables(spark, location)
    rows = changes.next_users(t.users, t.change_log, t.upgrade_requests, t.feedbacks, _with_cancellations(t, as_of), since, as_of)
    return save_table(rows, "next_users", run, folder)
