"""Maintenance jobs: validation, integrity, deletes, listing intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import images, maintenance
from gavel.session import new_output_dir
from gavel.sources.tables import load_tables


def validate_records(spark: SparkSession, location: str) -> DataFrame:
    """Records breaking the site's input rules, quarantined with their violations."""
    t = load_tables(spark, location)
    bad = maintenance.validate_records(t.products, t.product_images, t.feedbacks, t.users, t.order_events)
    out = new_output_dir(spark, "quarantine")
    bad.write.mode("overwrite").partitionBy("table_name").parquet(out)
    return spark.read.parquet(out).select("table_name", "row_id", "violations")


def check_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate keys, orphans and missing required values."""
    t = load_tables(spark, location)
    return maintenance.check_integrity(t.categories, t.users, t.products, t.bids, t.product_images,
                                       t.product_questions, t.feedbacks, t.auction_orders)


def cascade_delete(spark: SparkSession, location: str, user_ids: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Delete users with all dependent rows; writes the new snapshots and returns the effects."""
    t = load_tables(spark, location)
    ids = spark.createDataFrame([(int(i),) for i in user_ids], "id bigint")
    res = maintenance.cascade_delete(ids, t.users, t.products, t.bids, t.product_images, t.product_questions,
                                     t.feedbacks, t.auction_orders)
    out = new_output_dir(spark, "after_delete")
    for name, df in res.items():
        if name != "effects":
            df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return res["effects"].distinct()


def ingest_listings(spark: SparkSession, location: str) -> DataFrame:
    """Intake of listing requests; here each stored product is re-submitted as one."""
    t = load_tables(spark, location)
    listings = maintenance.listings_from_products(t.products, t.product_images)
    return maintenance.ingest_listings(listings, t.users)


def image_manifest(spark: SparkSession, location: str) -> DataFrame:
    """What becomes of every uploaded image file."""
    return images.image_manifest(load_tables(spark, location).image_files)
