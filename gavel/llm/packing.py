"""Packs documents, in their order, into training sequences of a fixed length.

Sequences may end at a document or at a sentence. Only where no sentence ends
within a sequence's length may they end at every 32nd token. Dynamic programming picks the ends that minimise padding plus a
penalty for each cut document; as the cost of a sequence is linear in its
length, the best earlier end is the minimum of a sliding window, which a
monotone queue gives in constant time.

Each task packs the documents it reads as they come, a million tokens at a
time, so nothing is shuffled and memory doesn't grow with the input. What is
left at a task's end goes into sequences of a power of two, which need no
padding. Null and empty texts are documents of one end token. Where a text holds
the vocabulary's own end mark, that is one token, as the vocabulary defines it.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

LENGTH = 2048
END_ID = 1
#: Tokens packed at once.
BLOCK = 1 << 20
FREE_CUT = 32
#: Cost in tokens of a sequence that ends with a document, with a sentence, or within one.
PENALTIES = np.array([0, 0, 2, 6])
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's only added token; its id follows those of the merged ones.
END_MARK = "<|endoftext|>"
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Encoder(dict):
    """Text to ids. Remembers words, as most of a text repeats; a space before a
    word always begins a new token, so words can be encoded by themselves."""

    def __init__(self, rank_file: str, most: int = 300_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: max(ranks.values()) + 1})
        self.closes = np.zeros(self.encoding.n_vocab, bool)
        self.closes[[i for t, i in ranks.items() if t.endswith((b".", b"!", b"?")) or b"\n" in t]] = True
        self.closes[-1] = True
        self.most = most

    def plain(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if END_MARK in text else self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(word) < 50:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        if any(not w or w[0].isspace() for w in words):
            return np.frombuffer(self.plain(text), "<u4")
        return np.frombuffer(self.plain(first) + b"".join(map(self.__getitem__, words)), "<u4")


def best_ends(places: list[int], penalties: list[int], length: int = LENGTH) -> list[int]:
    """The ends, out of ``places``, of the cheapest sequences that cover everything up to the last place."""
    queue = deque([(0, 0, -1)])  # cost + place of an end, its place, its index: both rising
    back = []
    for i, (place, penalty) in enumerate(zip(places, penalties)):
        while queue[0][1] < place - length:
            queue.popleft()
        cost, _, before = queue[0]
        back.append(before)
        reach = cost + length + penalty
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, place, i))
    ends, i = [], len(places) - 1
    while i >= 0:
        ends.append(places[i])
        i = back[i]
    return ends[::-1]


class Packer:
    """Cuts a stream of documents into sequences and yields their pieces."""

    def __init__(self, first_sequence: int, closes: np.ndarray):
        self.sequence, self.closes = first_sequence, closes
        self.waiting: list[tuple[int | None, np.ndarray, int]] = []  # id, ids and how many are packed
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc_id, np.append(ids, np.array(END_ID, "<u4")), 0))
        self.size += len(ids) + 1
        if self.size >= BLOCK:
            yield from self.cut(self.ends()[:-1])

    def ends(self) -> list[int]:
        places, penalties, before = [], [], 0
        for _, ids, done in self.waiting:
            kind = np.zeros(len(ids), np.int8)
            kind[:-1][self.closes[ids[:-1]]] = 2
            kind[-1] = 1
            closed = np.flatnonzero(kind)
            sizes = np.diff(closed, prepend=-1)
            for long in np.flatnonzero(sizes > LENGTH):
                kind[closed[long] - sizes[long] + FREE_CUT:closed[long]:FREE_CUT] = 3
            here = np.flatnonzero(kind[done:])
            places.extend((here + before + 1).tolist())
            penalties.extend(PENALTIES[kind[done:][here]].tolist())
            before += len(ids) - done
        return best_ends(places, penalties)

    def finish(self) -> Iterator[tuple]:
        if self.size:
            *ends, last = self.ends()
            at = ends[-1] if ends else 0
            for power in reversed(range(LENGTH.bit_length())):
                if last - at >= 1 << power:
                    at += 1 << power
                    ends.append(at)
            yield from self.cut(ends)

    def cut(self, ends: list[int]) -> Iterator[tuple]:
        documents = iter(self.waiting)
        doc_id, ids, start = next(documents)
        at = 0
        for end in ends:
            offset = 0
            while at < end:
                if start == len(ids):
                    doc_id, ids, start = next(documents)
                n = min(end - at, len(ids) - start)
                yield doc_id, start, n, len(ids), self.sequence, offset, ids[start:start + n].tobytes()
                at, start, offset = at + n, start + n, offset + n
            self.sequence += 1
        self.waiting = [(doc_id, ids, start)] * (start < len(ids)) + list(documents)
        self.size -= at


def pack(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The pieces of all sequences, with their ids as little-endian unsigned 32-bit numbers.

    ``rank_file`` is the vocabulary on the executors; by default the byte-level
    one in the folder that TOKENIZER_DIR names there."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        packer = Packer(TaskContext.get().partitionId() << 33, encoder.closes)
        kinds = [*[pa.int64()] * 6, pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for some in batches:
            for doc_id, text in zip(some["doc_id"], some["text"]):
                rows.extend(packer.add(doc_id.as_py(), encoder.ids(text.as_py() or "")))
                if len(rows) > 2000:
                    yield batch(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield batch(rows)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, location, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
