"""Row numbers within groups (or over a whole result) without hot groups.

``Window.partitionBy(g).orderBy(o)`` + ``row_number`` sends every row of a
group to one task, and a global ``row_number`` sends the whole result to
one task. Listings number every row (pages), and one auction may hold a
large share of all bids, so both are avoided here:

1. range-partition on (group, order) and sort within partitions, so rows are
   in global (group, order) sequence and a large group is split across
   several partitions;
2. number rows within (partition, group) while streaming each sorted
   partition (vectorised over Arrow batches);
3. materialise that, count rows per (partition, group), and for each group
   add the counts of the partitions before it. Only the first group of a
   partition can have started in an earlier partition, so the non-zero
   offsets number at most one per partition: a table bounded by the
   partition count, broadcast back with a proven size bound.

Order keys must be a total order (end with a unique id) for the numbering
to be deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gavel.session import checkpoint_root

_PART = "_gv_part"
_LOCAL = "_gv_local"


def _key_cols(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    out = []
    for n in names:
        col = batch.column(batch.schema.get_field_index(n))
        out.append(np.asarray(col.to_pylist(), dtype=object))
    return out


def _local_numbers(group_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last_key = None
        last_n = 0
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            if group_names:
                keys = _key_cols(b, group_names)
                same_prev = np.ones(n, dtype=bool)
                for k in keys:
                    same_prev[1:] &= k[1:] == k[:-1]
                first = tuple(k[0] for k in keys)
                same_prev[0] = last_key is not None and first == last_key
                last_key = tuple(k[-1] for k in keys)
            else:
                same_prev = np.ones(n, dtype=bool)
                same_prev[0] = last_key is not None
                last_key = ()
            # running count that restarts at each new group
            idx = np.arange(1, n + 1, dtype=np.int64)
            starts = np.where(~same_prev, idx - 1, 0)
            base = np.maximum.accumulate(starts)
            local = idx - base
            if same_prev[0]:
                # continue the group carried over from the previous batch
                carry = np.cumsum(~same_prev) == 0
                local = np.where(carry, local + last_n, local)
            last_n = int(local[-1])
            yield b.append_column(_PART, pa.array(np.full(n, part, dtype=np.int32))).append_column(
                _LOCAL, pa.array(local)
            )

    return run


def number_rows(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (INT, 1-based) numbering rows within ``partition_by`` by ``order_by``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    schema = T.StructType(
        ordered.schema.fields
        + [T.StructField(_PART, T.IntegerType(), False), T.StructField(_LOCAL, T.LongType(), False)]
    )
    tagged = ordered.mapInArrow(_local_numbers(partition_by), schema).checkpoint(eager=True)

    counts = tagged.groupBy(_PART, *partition_by).agg(F.count(F.lit(1)).alias("_gv_n"))
    w = Window.partitionBy(*[F.col(c) for c in partition_by]).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    alias = {c: f"_gv_k{i}" for i, c in enumerate(partition_by)}
    offsets = (
        counts.withColumn("_gv_off", F.coalesce(F.sum("_gv_n").over(w), F.lit(0)))
        .where(F.col("_gv_off") > 0)
        .select(F.col(_PART).alias("_gv_opart"), *[F.col(c).alias(alias[c]) for c in partition_by], "_gv_off")
    )
    cond = [F.col(_PART) == F.col("_gv_opart")] + [F.col(c).eqNullSafe(F.col(alias[c])) for c in partition_by]
    joined = tagged.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(_LOCAL) + F.coalesce(F.col("_gv_off"), F.lit(0))).cast("int").alias(name),
    )


def ceil_div(c: Column, d: int) -> Column:
    return F.ceil(c / F.lit(d)).cast("long")
