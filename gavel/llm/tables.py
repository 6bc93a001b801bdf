"""Reading the text tables, and naming a row by its id and its text.

``doc_id`` may be null or repeated, so operators that come back to a document
join on the pair (doc_id, hash of the text): rows equal in both are one
document and share every decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def text_hash(text: str | Column = "text") -> Column:
    """64-bit hash of a text; null and empty differ."""
    text = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(text, text.isNull())


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the columns ``row_id`` and ``row_hash``, nulls equal."""
    return left["row_id"].eqNullSafe(right["row_id"]) & (left["row_hash"] == right["row_hash"])


def checkpoint_only(table: DataFrame) -> DataFrame:
    """Checkpoints a table and frees the shuffle files that led to it, which nothing reads any more."""
    conf, setting = table.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        conf.set(setting, before)
