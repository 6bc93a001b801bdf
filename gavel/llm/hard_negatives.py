"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

An anchor's positives are the highest-scoring rows of its own label. For each
positive, negatives come from a window of scores below it: high enough to be
hard, low enough not to be a mislabelled positive. The windows of an anchor
overlap, so their upper limits split the scores into disjoint slots. Each task
keeps the best rows of every slot, and the slots from a window's own one
downwards, put together, hold the window's best rows. One search thus answers
all windows of an anchor.

Anchors and rows meet in tiles of bounded size, whatever their labels or number
of copies. Components are scaled to whole numbers, so scores are exact and
don't depend on the order of additions.

Rows with a null id, label or vector, or with a null or non-finite component, take no
part. Rows equal in id, label and vector count once; other rows with an anchor's
id are never its partners. A vector that is shorter than others counts as padded
with zeros. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import checkpoint_root

SCALE = 256
#: Most rows and anchors of a tile on average, and anchors scored at once.
TILE_ROWS, TILE_ANCHORS, CHUNK = 16_384, 4_096, 128
ANCHOR = ["anchor_id", "anchor_key"]
FOUND = "anchor_id bigint, anchor_key bigint, slot int, vec_id bigint, score bigint"


class Vectors:
    """The different rows of a table (vec_id, label, embedding), smallest id first, and where each came from."""

    def __init__(self, table: pa.Table):
        table = table.append_column("row", pa.array(np.arange(len(table)))).sort_by("vec_id").combine_chunks()
        vectors = table["embedding"].combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        self.matrix = np.zeros((len(table), max(sizes, default=0)))
        self.matrix[np.arange(self.matrix.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
        self.ids, self.labels, self.rows = (table[c].to_numpy() for c in ("vec_id", "label", "row"))
        if (self.ids[1:] == self.ids[:-1]).any():
            seen = {(i, n, v.tobytes()): at for at, (i, n, v) in reversed([*enumerate(zip(self.ids, self.labels, self.matrix))])}
            first = np.array(sorted(seen.values()))
            self.matrix, self.ids, self.labels, self.rows = (x[first] for x in (self.matrix, self.ids, self.labels, self.rows))


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


def highest(values: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The places, out of the rising ``among``, of the ``count`` highest values; ties go to the first place."""
    if len(among) > count:
        least = np.partition(values[among], len(among) - count)[len(among) - count]
        among = among[values[among] >= least]
    return among[np.argsort(-values[among], kind="stable")[:count]]


def _tiled(anchors: DataFrame, rows: DataFrame, search: Callable[..., Iterator[tuple[int, np.ndarray]]], partitions: int) -> DataFrame:
    """What ``search`` finds for each anchor in each tile, as (slot, places of rows)."""
    (n_anchors,), (n_rows,) = (t.agg(F.count("*")).first() for t in (anchors, rows))
    across, down = 1 + n_anchors // TILE_ANCHORS, max(partitions, 1 + n_rows // TILE_ROWS)

    def dealt(table: DataFrame, own: Column, own_count: int, others: Column, tile: Column) -> DataFrame:
        placed = table.withColumn("own", F.pmod(own, F.lit(own_count))).withColumn("other", F.explode(others))
        return placed.withColumn("tile", tile).drop("own", "other")

    right = dealt(rows, F.xxhash64("vec_id"), down, F.sequence(F.lit(0), F.lit(across - 1)), F.col("own") * across + F.col("other"))
    left = dealt(anchors, F.xxhash64("vec_id", F.lit(1)), across, F.sequence(F.lit(0), F.lit(down - 1)), F.col("other") * across + F.col("own"))

    def compare(tile: pa.Table) -> pa.Table:
        wanted, others = tile.filter(pc.is_valid(tile["limits"])), tile.filter(pc.is_null(tile["limits"]))
        found = [np.empty((0, 5), np.int64)]
        if len(wanted) and len(others):
            mine, theirs = Vectors(wanted), Vectors(others)
            keys, limits = wanted["anchor_key"].to_numpy(), wanted["limits"].to_pylist()
            for start in range(0, len(mine.ids), CHUNK):
                for at, values in enumerate(scores(mine.matrix[start:start + CHUNK], theirs.matrix), start):
                    row = mine.rows[at]
                    same, other = theirs.labels == mine.labels[at], theirs.ids != mine.ids[at]
                    for slot, places in search(values, same & other, ~same & other, limits[row]):
                        own = np.broadcast_to([mine.ids[at], keys[row], slot], (len(places), 3))
                        found.append(np.column_stack([own, theirs.ids[places], values[places]]))
        columns = np.concatenate(found).T
        return pa.table([columns[0], columns[1], columns[2].astype(np.int32), columns[3], columns[4]],
                        ["anchor_id", "anchor_key", "slot", "vec_id", "score"])

    return left.unionByName(right, allowMissingColumns=True).groupBy("tile").applyInArrow(compare, FOUND)


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy(*ANCHOR, "slot").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding. A negative scores between
    ``low`` and ``high`` per cent of its positive; rank counts from the highest.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    partitions = 2 * spark.sparkContext.defaultParallelism
    rows = vectors.where(is_anchor.isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding", is_anchor.alias("is_anchor"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    anchors = rows.where("is_anchor").withColumn("anchor_key", F.xxhash64("label", "embedding")).drop("is_anchor")
    rows = rows.drop("is_anchor")

    def same_label(values, same, different, limits):
        yield 0, highest(values, np.flatnonzero(same), positives)

    found = _tiled(anchors.withColumn("limits", F.array().cast("array<bigint>")), rows, same_label, partitions)
    score = F.col("positive_score")
    near = _best(found, positives).select(*ANCHOR, F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.withColumn("upper", F.floor(score * high / F.lit(100))).withColumn("lower", F.ceil(score * low / F.lit(100)))
    near = near.where("lower <= upper").checkpoint()

    def by_slot(values, same, different, limits):
        *uppers, least = limits  # falling; no window reaches below the last
        for slot, (upper, below) in enumerate(zip(uppers, [*uppers[1:], least - 1])):
            yield slot, highest(values, np.flatnonzero(different & (values <= upper) & (values > below)), negatives)

    limits = F.concat(F.sort_array(F.collect_set("upper"), asc=False), F.array(F.min("lower")))
    limited = anchors.join(near.groupBy(*ANCHOR).agg(limits.alias("limits")).withColumnRenamed("anchor_id", "vec_id"), ["vec_id", "anchor_key"])
    slots = _best(_tiled(limited, rows, by_slot, partitions), negatives)
    every = slots.groupBy(*ANCHOR).agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))).alias("every"))
    window = F.filter(F.slice(F.filter("every", lambda r: -r["down"] <= F.col("upper")), 1, negatives), lambda r: -r["down"] >= F.col("lower"))
    listed = near.join(every, ANCHOR).select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("rank", "found"))
    return listed.select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("found.vec_id").alias("negative_id"),
                         "positive_score", (-F.col("found.down")).alias("negative_score"))
