"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, documents, location) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from gavel.llm.tables import read_table
from gavel.session import checkpoint_root


def quality(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    return quality_rules.keep_good(documents)


def repeated_passages(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    cleaned = line_dedup.remove_repeats(documents)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in documents.columns else cleaned


def near_duplicates(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    return near_dedup.keep_first(documents)


def benchmark_passages(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    return decontamination.drop_contaminated(documents, read_table(spark, location, "benchmark"))


def sequences(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    return packing.pack(documents)


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_passages),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The packed sequences of the ``documents`` under ``location``; each stage's result lies under the checkpoint folder."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    documents = read_table(spark, location, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, location).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
