"""Jobs on product views that run as streams, up to the end of what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.session import new_output_dir
from gavel.sources.tables import DECLARED, load_tables
from gavel.streaming import views


def _count(spark: SparkSession, location: str, folder: str | None) -> str:
    folder = folder or new_output_dir(spark, "views")
    clicks = spark.readStream.schema(DECLARED["product_clicks"]).parquet(f"{location}/product_clicks*.parquet")
    views.start(clicks, folder).awaitTermination()
    return folder


def stream_top_viewed(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """The five most viewed auctions of each day. Run again with the same ``folder``, it reads only new files."""
    return views.top_viewed(spark, _count(spark, location, folder), load_tables(spark, location).products)


def stream_view_counts(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """View counts with the views that have arrived. Run again with the same ``folder``, it reads only new files."""
    return views.running_counts(spark, _count(spark, location, folder), load_tables(spark, location).products)
