"""Groups of near-duplicate documents, found with HyperMinHash sketches.

A document is its set of distinct five-word shingles. Each bucket of its sketch
holds the smallest hash of the set, kept as the count of leading zeros and the
ten bits after them. Equal bands of registers propose candidates; a Jaccard
estimate corrected for chance collisions rules out the unlike ones, and the
rest are compared on their full sets, so every link is exact.

Copies with equal sets count once. Documents that share a band with others,
directly or through third ones, form a neighbourhood; its sets meet in one task,
which follows exact links from set to set and never lists pairs. Neighbourhoods
over ``BLOCK_SHINGLES`` are split into blocks that meet two at a time, so memory
stays bounded. At a similarity of 0.8 a link is missed with a chance below 1 in
10,000, at 0.85 below 1 in a million.

Null texts and texts without words have an empty set and no links. A group's
first document is the one with the smallest id, null last. Rows equal in id and
text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.graph import connected
from gavel.llm.tables import read_table, same_document, text_hash
from gavel.session import checkpoint_root

WORDS = 5
BANDS, ROWS = 40, 7
MANTISSA_BITS = 10
BLOCK_SHINGLES = 3_000_000
SKETCH_TYPE = "struct<n_shingles: bigint, set_key: binary, bands: array<bigint>>"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles, A-Z in lower case."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if 0 < len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        total = mixed(total + hashes[i:i + len(total)])
    return np.unique(total)


def registers(hashes: np.ndarray) -> np.ndarray:
    """One register a bucket: leading zeros and mantissa of the smallest of the set's hashes there."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(1 << 32, size=BANDS * ROWS, dtype=np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 1024):
        np.minimum(least, ((high[i:i + 1024, None] ^ shifts) * factors).min(axis=0), out=least)
    zeros = 32 - np.frexp(least.astype(np.float64))[1]
    after = (least.astype(np.uint64) << (zeros + 1).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | after >> np.uint64(32 - MANTISSA_BITS)).astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """A key for each band of registers; equal keys mean equal registers."""
    rows = sketch.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0x100000001B3) + rows[:, i])
    return keys.view(np.int64)


def estimated(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less those that are equal by chance."""
    chance = 0.68 * 2.0**-MANTISSA_BITS * size * sizes / (size + sizes) ** 2.0
    return ((others == sketch).mean(axis=1) - chance) / (1 - chance)


def sketch_column(text: str | Column) -> Column:
    @F.arrow_udf(SKETCH_TYPE)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, found = [], [], []
        for text in texts:
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            found.append(bands(registers(hashes)) if len(hashes) else np.array([], np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            ["n_shingles", "set_key", "bands"],
        )

    return sketch(text)


def linked_roots(texts: list[str], percent: int) -> list[int]:
    """For each text the index of the first one that exact links lead to.

    Follows links from set to set; each step compares one set with those not
    reached yet, which are few once a group of copies is found."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(dense, np.cumsum(sizes)[:-1])
    marked = np.zeros(dense.max() + 1, np.int64)
    root, rest = np.arange(len(sets)), np.arange(len(sets))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            x = reached.pop()
            near = 100 * np.minimum(sizes[rest], sizes[x]) >= percent * np.maximum(sizes[rest], sizes[x])
            near[near] = estimated(sketches[x], sizes[x], sketches[rest[near]], sizes[rest[near]]) >= percent / 100 - 0.14
            tried = rest[near]
            if not len(tried):
                continue
            marked[ids[x]] = 1
            starts = np.concatenate([[0], np.cumsum(sizes[tried])[:-1]])
            common = np.add.reduceat(marked[np.concatenate([ids[t] for t in tried])], starts)
            marked[ids[x]] = 0
            hit = tried[100 * common >= percent * (sizes[tried] + sizes[x] - common)]
            root[hit] = first
            reached.extend(hit)
            rest = rest[~np.isin(rest, hit)]
    return root.tolist()


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """row_id, row_hash, n_shingles and ``first`` (row_id, row_hash of the group's first document) of every document.

    Two documents are linked if 100 * |intersection| >= percent * |union|; groups
    are what links connect.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col("doc_id").alias("row_id"), text_hash().alias("row_hash"), "text")
    sketched = rows.select("row_id", "row_hash", sketch_column("text").alias("s")).select("row_id", "row_hash", "s.*").checkpoint()
    sets = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("bands").alias("bands"))
    banded = sets.select("set_key", F.explode("bands").alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a < b")
    near = connected(banded.join(shared.select("band", "a"), "band").select("a", F.col("set_key").alias("b")))

    firsts = sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("row_id").isNull(), "row_id", "row_hash", "n_shingles")).alias("first"))
    firsts = firsts.select("set_key", "first.row_id", "first.row_hash", "first.n_shingles")
    members = firsts.join(near.withColumnRenamed("node", "set_key"), "set_key")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    found = rows.join(members, same_document(rows, members)).select("root", "set_key", "text", "block", F.explode(F.expr(
        "filter(sequence(0L, blocks - 1), other -> other <> block or blocks = 1)")).alias("other"))

    def link(table: pa.Table) -> pa.Table:
        keys, texts = table["set_key"].to_pylist(), table["text"].to_pylist()
        return pa.table({"a": table["set_key"], "b": pa.array([keys[i] for i in linked_roots(texts, percent)], pa.binary())})

    pair = [F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other")]
    links = found.select("root", "set_key", "text", *pair).groupBy("root", "block", "other").applyInArrow(link, "a binary, b binary")
    groups = connected(links)

    placed = firsts.join(groups.withColumnRenamed("node", "set_key"), "set_key")
    heads = placed.groupBy("root").agg(F.min(F.struct(F.col("row_id").isNull(), "row_id", "row_hash")).alias("head"))
    placed = placed.join(heads, "root").select("set_key", F.struct("head.row_id", "head.row_hash").alias("head"))
    alone = firsts.select("set_key", F.struct("row_id", "row_hash").alias("own"))
    first = alone.join(placed, "set_key", "left").select("set_key", F.coalesce("head", "own").alias("first"))
    return sketched.drop("bands").join(first, "set_key", "left").select(
        "row_id", "row_hash", "n_shingles", F.coalesce("first", F.struct("row_id", "row_hash")).alias("first"))


def keep_first(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that have a near duplicate earlier in their group."""
    groups = near_duplicate_groups(documents, percent)
    later = groups.where(~F.struct("row_id", "row_hash").eqNullSafe(F.col("first"))).select("row_id", "row_hash")
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"),
                            F.col("doc_id").alias("row_id"), text_hash().alias("row_hash"))
    return rows.join(later, same_document(rows, later), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Each document's set size and group, linked at a similarity of 0.85."""
    groups = near_duplicate_groups(read_table(spark, location, "documents"), 85)
    component = F.col("first.row_id")
    return groups.select(F.col("row_id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                         F.col("row_id").eqNullSafe(component).alias("kept"))
