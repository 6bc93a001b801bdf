"""Keyed, ordered folds over a DataFrame, streamed partition by partition.

Some marketplace rules are true folds: whether a bid is accepted depends on
the price left by the bids before it, and whether a request is refused
depends on the window its predecessors opened. Such rules run in parallel
across keys but in order within a key.

``ordered_fold`` hash-partitions rows by key (one shuffle), sorts each
partition by (key, order) with Spark's external sort (which spills), and
feeds the sorted partition to a Python function through ``mapInArrow``. The
function sees rows as Arrow batches in order and keeps only the current
key's state, so memory per task is bounded by one key's state, never by the
number of rows of a key; a very hot key costs time in one task, not memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Columns = dict[str, list[Any]]
StepFn = Callable[[Iterator[Columns]], Iterator[Columns]]


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list,
    step: StepFn,
    schema: T.StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``step`` over every partition of ``df`` sorted by keys then order.

    ``step`` receives an iterator of column dictionaries (one per Arrow batch,
    rows in key/order sequence) and yields column dictionaries matching
    ``schema``.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrow_schema = _arrow_schema(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols = (b.to_pydict() for b in batches)
        for out in step(cols):
            if out and len(out[names[0]]):
                yield pa.RecordBatch.from_pydict({k: out[k] for k in names}, schema=arrow_schema)

    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported fold output type {dt}")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


class ColumnBuffer:
    """Collects output rows column-wise and hands them out in bounded batches."""

    def __init__(self, names: list[str], batch_rows: int = 8192) -> None:
        self.names = names
        self.batch_rows = batch_rows
        self._reset()

    def _reset(self) -> None:
        self.cols: dict[str, list[Any]] = {n: [] for n in self.names}
        self.size = 0

    def add(self, **row: Any) -> None:
        cols = self.cols
        for n, lst in cols.items():
            lst.append(row.get(n))
        self.size += 1

    def full(self) -> bool:
        return self.size >= self.batch_rows

    def take(self) -> dict[str, list[Any]]:
        out = self.cols
        self._reset()
        return out
