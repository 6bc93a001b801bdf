"""Schema-checked loading of the marketplace tables.

Each table is one Parquet dataset ``<location>/<name>.parquet``. The file's
own schema is read from its footer and compared with the declared one; a
difference in column names, order or types fails the load rather than being
coerced. Reads then use the declared schema, so nothing is inferred and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.schemas import ACTIVITY_TABLES, KEY_COLUMN, MARKETPLACE_TABLES

DECLARED = MARKETPLACE_TABLES | ACTIVITY_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Nullability is not something a stored file promises; names and types are.
    return _type_name(a) == _type_name(b)


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    f_cols = [(f.name, _type_name(f.dataType)) for f in found.fields]
    d_cols = [(f.name, _type_name(f.dataType)) for f in declared.fields]
    if f_cols != d_cols:
        raise SchemaMismatch(f"table {name}: stored columns {f_cols} differ from declared {d_cols}")


def load_table(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    declared = DECLARED[name]
    path = table_path(location, name)
    if check:
        found = spark.read.parquet(path).schema
        check_schema(found, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """Lazily loaded bundle of the marketplace tables under one location."""

    spark: SparkSession
    location: str

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.location, name)
        return self._cache[name]


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def table_report(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """One row per table: label, rows read, and its 'name:type' schema list.

    Each table is loaded with the declared schema (failing on mismatch), and
    the counts are computed as one job: per-table counts are unioned, so
    Spark runs them side by side.
    """
    names = names or list(MARKETPLACE_TABLES)
    parts = []
    for name in names:
        df = load_table(spark, location, name)
        schema = [f"{f.name}:{_type_name(f.dataType)}" for f in df.schema.fields]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("label"),
                F.col("row_count"),
                F.array(*[F.lit(s) for s in schema]).alias("schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_census(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """Row count and distinct key count of every table, stacked in one result.

    Distinct keys use an exact count; each table's count is an aggregation
    with partial (map-side) combining, so only distinct keys are shuffled.
    """
    names = names or list(MARKETPLACE_TABLES)
    parts = []
    for name in names:
        df = load_table(spark, location, name)
        key = KEY_COLUMN[name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
            ).select(F.lit(name).alias("label"), "row_count", "distinct_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
