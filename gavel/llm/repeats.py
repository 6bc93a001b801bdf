"""Removes byte strings that an earlier document holds already.

Any string of ``WINDOW`` bytes has an anchor: its ``GRAM`` bytes with the
smallest hash. Equal strings have equal anchors, so only the suffixes that start
at anchors are indexed, and only at anchors found in more than one text. Tasks
take anchors by hash and build an enhanced suffix array of what follows them and
one of what precedes them. Common-prefix intervals of the first, split by the
left extensions of the second, are the groups of all occurrences of a repeated
string; those in documents with a larger id than the group's smallest are removed.
Within a text, equal surroundings of an anchor are indexed once. Anchors in more
than ``CROWD`` texts don't meet in a task: the strings around them are grouped by
Spark, which aggregates before the shuffle.

Strings don't cross documents, overlaps count, and every document is compared
as it came. Null texts are empty; a null id counts as the largest. Documents
with equal texts are indexed once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import checkpoint_only, read_table
from gavel.session import checkpoint_root

WINDOW, GRAM = 50, 20
LEFT = WINDOW - GRAM
#: Bytes hashed at once (few enough to stay in the processor's cache), and anchors that a task indexes on average.
SLICE = 1 << 15
BUCKET_ANCHORS = 100_000
#: Texts that may share an anchor before the strings around it are grouped one by one.
CROWD = 100_000
NO_ID = (1 << 63) - 1
#: Two independent hashes of a text name it. Anchors are looked up by the first alone: a clash there only adds anchors.
TEXT = ["text_key", "text_check"]


def text_names(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_key"), F.xxhash64(F.lit("check"), text).alias("text_check")]


def gram_hashes(text: np.ndarray) -> np.ndarray:
    base, size = np.uint64(0x9E3779B97F4A7C15), 1
    total = text.astype(np.uint64) + np.uint64(1)
    doubled = {1: total}
    while size < 16:
        total = total[:-size] * base ** np.uint64(size) + total[size:]
        size *= 2
        doubled[size] = total
    total = doubled[16][:-4] * base ** np.uint64(4) + doubled[4][16:]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (last: where they end)."""
    every = [(t or "").encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(every), np.uint8), np.cumsum([0, *map(len, every)])


def anchors(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in ``data`` and hash of the anchors of all windows that lie within a text."""
    places, hashes, grams = [np.array([], np.int64)], [np.array([], np.uint64)], LEFT + 1
    for start in range(0, len(data) - WINDOW + 1, SLICE):
        own = gram_hashes(data[start:start + SLICE + WINDOW - 1])
        least = sliding(np.minimum, own, grams)
        borders = begins[(begins > start) & (begins < start + len(least) + WINDOW)] - start
        crossing = (borders[:, None] - np.arange(1, WINDOW)).ravel()
        least[crossing[(crossing >= 0) & (crossing < len(least))]] = 0
        found = np.flatnonzero(sliding(np.maximum, np.pad(least, grams - 1), grams) == own)
        places.append(found + start)
        hashes.append(own[found])
    every, first = np.unique(np.concatenate(places), return_index=True)
    return np.searchsorted(begins, every, "right") - 1, every, np.concatenate(hashes)[first].view(np.int64)


def depths(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of the rows, the length of each one's common prefix with the row before, and
    for each row, in the given order, that of its longest common prefix with any other."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")
    differ = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    common = np.concatenate([[0], common, [0]])
    longest = np.empty(len(order), np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return order, common[:-1], longest


def covered(around: np.ndarray, before: np.ndarray, after: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far left and right of each anchor lie strings that a smaller id holds too (-1, -1: none do).

    ``around`` has LEFT bytes before each anchor and WINDOW from it on, of which
    ``before`` and ``after`` belong to the text."""
    left, right = np.full(len(ids), -1), np.full(len(ids), -1)
    follow, follow_common, follow_longest = depths(around[:, LEFT:])
    precede, precede_common, precede_longest = depths(around[:, :LEFT][:, ::-1])
    before, after = np.minimum(before, precede_longest), np.minimum(after, follow_longest)  # beyond these, a string is unique
    group, extension = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for size in range(LEFT + 1):
        valid = np.flatnonzero((before >= size) & (after >= WINDOW - size))
        group[follow] = np.cumsum(follow_common < WINDOW - size)
        extension[precede] = np.cumsum(precede_common < size)
        key = group[valid] * (len(ids) + 1) + extension[valid]
        order = np.lexsort((ids[valid], key))
        key, valid = key[order], valid[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
        smallest = ids[valid][np.flatnonzero(new)][np.cumsum(new) - 1]
        hit = valid[ids[valid] > smallest]
        left[hit] = size
        right[hit] = np.maximum(right[hit], WINDOW - size)
    return left, right


def _anchor_hashes(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        text, _, found = anchors(*joined(texts))
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)]
        return _lists(text[new], len(texts), pa.array(found[new]))

    return hashes(text)


def _lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """``count`` lists; each value goes to the list that ``owner`` (ascending) gives."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), values)


def _surroundings(text: Column, shared: Column) -> Column:
    """The bytes around the anchors whose hashes are in ``shared``, and all places where the text has
    them so; bytes beyond the text's ends have no meaning."""

    @F.arrow_udf("array<struct<anchor: bigint, places: array<int>, before: int, after: int, around: binary>>")
    def surroundings(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        data, begins = joined(texts)
        text, place, anchor = anchors(data, begins)
        spread = np.int64(0x5851F42D4C957F2D)  # tells equal hashes of different texts apart
        listed = wanted.flatten().to_numpy() ^ pc.list_parent_indices(wanted).to_numpy().astype(np.int64) * spread
        chosen = np.isin(anchor ^ text * spread, listed)
        text, place, anchor = text[chosen], place[chosen], anchor[chosen]
        size = LEFT + WINDOW
        around = np.lib.stride_tricks.sliding_window_view(np.pad(data, (LEFT, WINDOW)), size)[place]
        place -= begins[text]
        before, after = np.minimum(LEFT, place), np.minimum(WINDOW, np.diff(begins)[text] - place)
        whole = np.concatenate([np.stack([text, before, after], axis=1).astype(">i4").view(np.uint8), around], axis=1)
        _, first, same = np.unique(whole.view(f"V{whole.shape[1]}").ravel(), return_index=True, return_inverse=True)
        places = _lists(np.sort(same), len(first), pa.array(place[np.argsort(same, kind="stable")], pa.int32()))
        text, around = text[first], around[first]
        ends = np.arange(0, size * len(first) + 1, size, dtype=np.int32)
        rows = pa.StructArray.from_arrays([
            pa.array(anchor[first]), places, pa.array(before[first], pa.int32()), pa.array(after[first], pa.int32()),
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(around.tobytes())]),
        ], ["anchor", "places", "before", "after", "around"])
        return _lists(text, len(texts), rows)

    return surroundings(text, shared)


def _find(table: pa.Table) -> pa.Table:
    around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(-1, LEFT + WINDOW)
    left, right = covered(around, *(table[c].to_numpy() for c in ("before", "after", "owner")))
    hit = left >= 0
    return pa.table({**{c: table[c] for c in TEXT}, "places": table["places"], "left": pa.array(left, pa.int32()),
                     "right": pa.array(right, pa.int32())}).filter(pa.array(hit))


def _find_crowded(around: DataFrame) -> DataFrame:
    """What ``_find`` returns, for anchors that too many texts share to compare them in one task."""
    sizes = F.sequence(WINDOW - F.col("after"), F.col("before"))
    strings = around.where(F.col("before") + F.col("after") >= WINDOW).withColumn("size", F.explode(sizes))
    strings = strings.withColumn("string", F.substring("around", LEFT + 1 - F.col("size"), F.lit(WINDOW)))
    repeated = strings.groupBy("string").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where("least < most")
    hits = strings.join(repeated.drop("most"), "string").where("owner > least")
    return hits.select(*TEXT, "places", F.col("size").alias("left"), (WINDOW - F.col("size")).alias("right"))


def _removed(text: Column, spans: Column, copy: Column) -> Column:
    """Sizes and the checksum of what is left; ``copy``: an earlier document has the same text."""

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string, kept_text: binary>")
    def remove(texts: pa.Array, found: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for text, some, copied in zip(texts, found, copies):
            text = (text.as_py() or "").encode()
            pairs = [(s["first"], s["last"]) for s in some.as_py() or ()]
            if copied.as_py() and len(text) >= WINDOW:
                pairs = [(0, len(text))]
            kept, end, spans = [], 0, 0
            for first, last in sorted(pairs):
                if first > end or not spans:
                    spans += 1
                    kept.append(text[end:first])
                end = max(end, last)
            left = b"".join([*kept, text[end:]])
            rows.append((len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return remove(text, spans, copy)


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text (bytes) of every document."""
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", *text_names(text), text.alias("text"))
    order = F.coalesce("doc_id", F.lit(NO_ID))

    anchored = rows.select("text_key", F.explode(_anchor_hashes(F.col("text"))).alias("anchor"))
    same = Window.partitionBy("anchor")
    held = anchored.select("*", *(f("text_key").over(same).alias(n) for f, n in ((F.min, "a"), (F.max, "b"), (F.count, "n"))))
    shared = held.where("a < b").groupBy("text_key").agg(
        F.collect_set(F.when(F.col("n") <= CROWD, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("n") > CROWD, F.col("anchor"))).alias("crowded"))
    owners = rows.groupBy(*TEXT).agg(F.min(order).alias("owner"))
    texts = checkpoint_only(owners.join(shared, "text_key", "left"))
    n_shared, n_crowded = texts.agg(F.sum(F.size("shared")), F.sum(F.size("crowded"))).first()
    buckets = 1 + (n_shared or 0) // BUCKET_ANCHORS

    placed = rows.repartition(*TEXT).join(texts, TEXT)
    indexed = placed.where(order <= F.col("owner"))  # not ==, which would become a join key

    def around(chosen: str) -> DataFrame:
        some = indexed.where(F.size(chosen) > 0)
        return some.select(*TEXT, "owner", F.inline(_surroundings(F.col("text"), F.col(chosen))))

    bucketed = around("shared").withColumn("bucket", F.pmod("anchor", F.lit(buckets))).drop("anchor")
    found = bucketed.groupBy("bucket").applyInArrow(_find, "text_key bigint, text_check bigint, places array<int>, left int, right int")
    if n_crowded:
        found = found.unionByName(_find_crowded(around("crowded").checkpoint()))
    found = found.select(*TEXT, "left", "right", F.explode("places").alias("place"))
    spans = found.groupBy(*TEXT).agg(F.collect_set(F.struct(
        (F.col("place") - F.col("left")).alias("first"), (F.col("place") + F.col("right")).alias("last"))).alias("spans"))
    result = placed.drop("shared", "crowded").join(spans, TEXT, "left")
    return result.select("doc_id", _removed(F.col("text"), F.col("spans"), order > F.col("owner")).alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document earlier ones hold already, and a checksum of the rest."""
    return without_repeats(read_table(spark, location, "documents")).drop("kept_text")
