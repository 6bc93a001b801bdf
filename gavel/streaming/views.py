"""Product views counted while they arrive.

Repeated deliveries of a click are dropped, and running totals by day and product
are written whenever they change. Totals only grow, so the highest one written
stands, however often a batch was written. The leaderboard and the view counts
can be read at any time while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gavel.streaming.sinks import start_idempotent

LATENESS_SECONDS = 2 * 3600
TOTALS = T.StructType([T.StructField("day", T.DateType()), T.StructField("product_id", T.LongType()), T.StructField("views", T.LongType())])


def start(clicks: DataFrame, folder: str, lateness_seconds: int = LATENESS_SECONDS) -> StreamingQuery:
    """Counts the views in the stream ``clicks`` into ``folder``; started again with the same folder, it goes on where it stopped.

    Copies of a click carry its time. Once event time has passed a click by the allowed
    lateness, its id is forgotten and a further copy is dropped for being late."""
    seen = clicks.where("kind = 'VIEW'").withWatermark("ts", f"{lateness_seconds} seconds").dropDuplicates(["click_id", "ts"])
    days = seen.groupBy(F.window("ts", "1 day").alias("span"), "product_id").agg(F.count("*").alias("views"))
    day = F.date_from_unix_date((F.unix_seconds("span.start") / 86400).cast("int"))
    return start_idempotent(days.select(day.alias("day"), "product_id", "views"), {"totals": lambda batch: batch}, folder,
                            f"{folder}/checkpoint", mode="update")


def daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views by UTC day and product, as far as the stream has come."""
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    return totals.groupBy("day", "product_id").agg(F.max("views").alias("views"))


def top_viewed(spark: SparkSession, folder: str, products: DataFrame, keep: int = 5) -> DataFrame:
    """Each day's most viewed products, the lower id first on ties."""
    known = daily_views(spark, folder).join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    best = Window.partitionBy("day").orderBy(F.desc("views"), "product_id")
    return known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).select("day", "rank", "product_id", "views")


def running_counts(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    """Every product's stored view count plus its views so far."""
    seen = daily_views(spark, folder).groupBy("product_id").agg(F.sum("views").alias("new_views"))
    new = F.coalesce("new_views", F.lit(0))
    return products.withColumnRenamed("id", "product_id").join(seen, "product_id", "left").select(
        "product_id", new.alias("new_views"), (F.coalesce("view_count", F.lit(0)) + new).alias("view_count"))
