"""Which auctions to show beside others, from what people watch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Watched products of one user that one slice of the pairing holds.
SLICE_PRODUCTS = 500


def also_watched(watchlists: DataFrame, products: DataFrame, as_of: datetime, keep: int = 5, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """For every watched product, the ``keep`` live auctions that most of its watchers also watch.

    On ties the auction with fewer watchers comes first, then the lower id. Two live
    auctions are paired in one direction only and counted for both. A user's products
    are cut into slices of about ``slice_products``, each paired with all of that user's
    live ones, so that no task holds all pairs of someone who watches very many.
    """
    live = F.coalesce((F.col("status") == "ACTIVE") & (F.col("end_time") > F.lit(as_of)), F.lit(False))
    known = products.select(F.col("id").alias("product_id"), live.alias("live"))
    watched = watchlists.where("user_id is not null").select("user_id", "product_id").distinct().join(known, "product_id")
    slices = watched.groupBy("user_id").agg(F.ceil(F.count("*") / slice_products).cast("int").alias("slices"))
    watched = watched.join(slices, "user_id")
    left = watched.select("user_id", F.pmod(F.hash("product_id"), "slices").alias("slice"), "product_id", F.col("live").alias("both"))
    right = watched.where("live").select("user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_id").alias("also_id"))
    once = (F.col("product_id") < F.col("also_id")) | (~F.col("both") & (F.col("product_id") != F.col("also_id")))
    pairs = left.join(right, ["user_id", "slice"]).where(once).groupBy("product_id", "also_id", "both").agg(F.count("*").alias("shared"))
    there = F.struct("product_id", "also_id")
    back = F.struct(F.col("also_id").alias("product_id"), F.col("product_id").alias("also_id"))
    pairs = pairs.select(F.explode(F.when(F.col("both"), F.array(there, back)).otherwise(F.array(there))).alias("pair"), "shared").select("pair.*", "shared")
    watchers = watched.where("live").groupBy(F.col("product_id").alias("also_id")).agg(F.count("*").alias("watchers"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared"), "watchers", "also_id")
    ranked = pairs.join(watchers, "also_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select("product_id", "rank", "also_id", "shared")
