"""Finds benchmark items inside documents, up to a budget of edits.

By the q-gram lemma, a passage within ``e`` edits of an item of ``m``
characters shares at least ``m - q + 1 - q * e`` q-grams with it, all on
neighbouring diagonals (position in the document less position in the item).
Shared q-grams are counted in diagonal bands that overlap by half; bands that
reach the bound are verified by a banded alignment.

Case, ASCII punctuation and white space don't count. The item set is split
into blocks of bounded size; each is indexed once and sent to the executors,
so documents are read once and never shuffled. Items shorter than one q-gram,
null and empty items match nothing; null documents hold nothing.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

Q = 12
EDIT_RATE = 0.05
#: Benchmark text indexed in one piece, and document text searched at once, in bytes.
BLOCK_BYTES = 2_000_000
SEARCH_BYTES = 4_000_000
TABLE_BITS = 22
#: Pairs of equal q-grams counted at once; repetitive texts have very many.
PAIRS = 4_000_000
FOUND_TYPE = "array<struct<item_id: bigint, start: int, edits: int>>"
BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def normalised(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().translate(BLANKS).replace(b"\0", b" ").split())


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes at each position, put together from halves."""
    base = np.uint64(0x9E3779B97F4A7C15)
    one = text.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * base + one[1:]
    four = two[:-2] * base**np.uint64(2) + two[2:]
    eight = four[:-4] * base**np.uint64(4) + four[4:]
    twelve = eight[:-4] * base**np.uint64(4) + four[8:]
    return (twelve ^ (twelve >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class ItemIndex:
    """The q-grams of a block of items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        known = [(i, t) for i, t in ((i, normalised(t)) for i, t in items) if len(t) >= Q]
        self.ids, self.texts = [i for i, _ in known], [t for _, t in known]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - Q * self.edits
        grams = [gram_hashes(np.frombuffer(t, np.uint8)) for t in self.texts]
        hashes = np.concatenate([np.array([], np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.array([], np.int64), *(np.arange(len(g)) for g in grams)])[order]

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(text, item, start, edits) of the best match of each item in each text."""
        joined = b"\0".join(texts)
        if len(joined) < Q or not len(self.hashes):
            return []
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        grams = gram_hashes(np.frombuffer(joined, np.uint8))
        may = np.zeros(1 << TABLE_BITS, bool)
        shift = np.uint64(64 - TABLE_BITS)
        may[self.hashes >> shift] = True
        at = np.flatnonzero(may[grams >> shift])
        low = np.searchsorted(self.hashes, grams[at])
        count = np.searchsorted(self.hashes, grams[at], "right") - low
        spread = len(joined) + int(self.edits.max()) + len(max(self.texts, key=len)) + 2  # diagonals from below zero
        found, shared = np.array([], np.int64), np.array([], np.int64)
        pairs = np.cumsum(count)
        for part in np.split(np.arange(len(at)), np.searchsorted(pairs, np.arange(PAIRS, pairs[-1], PAIRS)) if len(at) else []):
            some = count[part]
            entry = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some) + np.repeat(low[part], some)
            place, item = np.repeat(at[part], some), self.items[entry]
            text = np.searchsorted(starts, place, "right") - 1
            band = (place - starts[text] - self.places[entry]) // (self.edits[item] + 1)
            key = (text * len(self.ids) + item) * 2 * spread + band + spread
            new, n = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            found, same = np.unique(np.concatenate([found, new]), return_inverse=True)
            shared = np.bincount(same, np.concatenate([shared, n]), len(found)).astype(np.int64)
        of, band = found // (2 * spread), found % (2 * spread) - spread
        text, item = of // len(self.ids), of % len(self.ids)
        enough = shared >= self.needed[item]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, b in zip(text[enough].tolist(), item[enough].tolist(), band[enough].tolist()):
            edits = int(self.edits[i])
            least = best.get((t, i), (edits + 1, 0))
            if least[0] == 0:
                continue  # bands come in order, so no later one is better
            start, off = aligned(self.texts[i], texts[t], b * (edits + 1) - edits, 4 * edits + 3)
            if off <= edits and (off, start) < least:
                best[t, i] = off, start
        return [(t, i, start, off) for (t, i), (off, start) in sorted(best.items())]


def aligned(item: bytes, text: bytes, first: int, width: int) -> tuple[int, int]:
    """Start and edits of the best alignment of ``item`` on diagonals first .. first + width of ``text``."""
    exact = text.find(item, max(0, first), max(0, first + width + len(item)))
    if exact >= 0:
        return exact, 0
    padded = np.zeros(width + len(item) + 1, np.uint8)
    part = np.frombuffer(text[max(0, first):max(0, first + len(padded))], np.uint8)
    padded[max(0, -first):max(0, -first) + len(part)] = part[:len(padded) - max(0, -first)]
    along = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        up = np.append(cost[1:], len(item)) + 1
        cost = np.minimum(cost + (padded[i:i + width] != letter), up)
        cost = np.minimum.accumulate(cost - along) + along
    end = int(cost.argmin())
    return max(0, first + end), int(cost[end])


def benchmark_items(text: str | Column, benchmark: DataFrame) -> Column:
    """The items of ``benchmark`` (item_id, text) that each text holds; ``start`` is a place in the normalised text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ItemIndex([(r["item_id"], r["text"]) for r in mine.select("item_id", "text").collect()])  # BLOCK_BYTES
        parts.append(_searched(text, benchmark.sparkSession.sparkContext.broadcast(index)))
    return F.concat(*parts)


def _searched(text: str | Column, index) -> Column:
    @F.arrow_udf(FOUND_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in texts]
        batch, first, size = [], 0, 0
        for n, text in enumerate(texts, 1):
            batch.append(normalised(text.as_py()))
            size += len(batch[-1])
            if size > SEARCH_BYTES or n == len(texts):
                for t, i, start, edits in index.value.search(batch):
                    found[first + t].append({"item_id": index.value.ids[i], "start": start, "edits": edits})
                batch, first, size = [], n, 0
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("edits", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return search(text)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start and edits of every benchmark item found in a document."""
    return documents.select("doc_id", F.inline(benchmark_items("text", benchmark)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.where(F.size(benchmark_items("text", benchmark)) == 0)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
