"""Aligns the tokens of two vocabularies on the same text by interval coalescing.

Tokens of both are byte ranges. Sorted by start, a group of tokens ends where
the next start reaches the running maximum of the ends: there both vocabularies
cut the text. Within a group, each start links the two tokens that cover it, so
all overlapping pairs are found in one pass over the sorted ranges.

Texts are encoded once, into a table of ids that both later passes read: one
counts the links, one describes each document.

How often each pair of ids is linked is counted over all documents. Pairs that
hold at least one in ``FREQUENT`` of all links are at most ``FREQUENT`` many;
they are sent to every task. Only links of rarer pairs are joined with their
counts, so no common pair meets in one task.

A is a byte-level vocabulary, B one of pieces with a space before each word; both
read the text with a space before it. Marks such as <|endoftext|> within a text
are plain text. Null and empty texts have no tokens, nor do texts that B can't
give back byte for byte. Rows keep their number, whatever repeats.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.packing import Encoder
from gavel.llm.tables import checkpoint_only, read_table
from gavel.session import checkpoint_root

FREQUENT = 300_000
#: Characters encoded and bytes of ids aligned at once, pairs counted before they are passed on, and words whose pieces are remembered.
SLICE, COUNTED, REMEMBERED = 500_000, 2_000_000, 700_000
SPACED_WORD = re.compile(" +[^ ]*")
SEPARATORS = (b",", b"|", b";", b"")
ENCODED = "doc_id bigint, a binary, b binary"
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "n_best bigint, count_sum bigint, rare array<bigint>")


class ByteVocabulary(Encoder):
    """Text to ids of vocabulary A."""

    def __init__(self, rank_file: str):
        super().__init__(rank_file, REMEMBERED)
        sizes = {i: len(t) for t, i in self.encoding._mergeable_ranks.items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(self.encoding.n_vocab)])

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


class PieceVocabulary(dict):
    """Words to their ids in vocabulary B; None if the pieces don't give back the word.
    No piece holds a letter and a space after it, so words can be encoded by themselves, with all spaces before them."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        pieces = [(model.is_byte(i), model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]
        self.sizes = np.array(list(map(len, self.bytes)))
        self.space = model.piece_to_id("▁")

    def encode(self, words: list[str]) -> None:
        """Adds words, all at once; an empty one is a space."""
        found = self.model.encode(words, num_threads=1)
        found = [ids or [self.space] for ids in found]
        same = self.spell(itertools.chain.from_iterable(found)) == (" " + " ".join(words)).encode()
        for word, ids in zip(words, found):
            self[word] = array("I", ids).tobytes() if same or self.spell(ids) == b" " + word.encode() else None

    def spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def ids(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text; None for those without any."""
        split = [[] if not t else [w[1:] for w in SPACED_WORD.findall(" " + t)] if "  " in " " + t else t.split(" ") for t in texts]
        words = set(itertools.chain.from_iterable(split))
        if len(self) + len(words) > REMEMBERED:
            self.clear()
        self.encode(list(words - self.keys()))
        found = [list(map(self.__getitem__, some)) for some in split]
        for word in words:
            if len(word) > 50:
                del self[word]
        return [None if not some or None in some else np.frombuffer(b"".join(some), np.uint32) for some in found]


class Alignment:
    """The aligned tokens of some texts; ``ends`` has each text's last position in bytes."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.ids = np.concatenate([np.array([], np.uint32), *a, *b])
        self.n_a, self.n_b = np.array(list(map(len, a)), np.int64), np.array(list(map(len, b)), np.int64)
        cut = self.n_a.sum()
        ends = np.concatenate([np.cumsum(a_sizes[self.ids[:cut]]), np.cumsum(b_sizes[self.ids[cut:]])])
        starts = np.concatenate([ends[:cut] - a_sizes[self.ids[:cut]], ends[cut:] - b_sizes[self.ids[cut:]]])
        self.borders = np.concatenate([[0], ends[:cut]])[np.cumsum(np.concatenate([[0], self.n_a]))]

        order = np.argsort(starts, kind="stable")  # of equal starts, A's comes first
        start, is_b = starts[order], order >= cut
        reach = np.maximum.accumulate(ends[order])
        first = np.append(True, start[1:] >= reach[:-1])[:len(order)]
        self.group_starts = start[first]

        place = np.arange(len(order))
        last = np.append(start[1:] != start[:-1], True)[:len(order)]
        self.link_starts = start[last]
        current = [np.maximum.accumulate(np.where(side, place, 0))[last] for side in (~is_b, is_b)]
        self.links = self.ids[order[current[0]]].astype(np.int64) << 32 | self.ids[order[current[1]]]
        self.order, self.group, self.is_b = order, np.cumsum(first), is_b

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Where each text's part of something with the rising ``starts`` begins, and where the last one ends."""
        return np.searchsorted(starts, self.borders)

    def groups(self, names: list[bytes]) -> list[str]:
        """Each text's groups, as in ``1,2|7;3|8,9``: ids of A, then of B. ``names`` has every id before each separator."""
        by_side = np.lexsort((self.is_b, self.group))
        group, is_b = self.group[by_side], self.is_b[by_side]
        separator = np.where(group[1:] != group[:-1], 2, is_b[1:] != is_b[:-1])
        separator = np.append(separator, 3)[:len(group)]
        bounds = np.cumsum(np.concatenate([[0], self.n_a + self.n_b]))
        separator[bounds[1:][bounds[1:] > 0] - 1] = 3
        codes = self.ids[self.order[by_side]].astype(np.int64) * len(SEPARATORS) + separator
        parts = list(map(names.__getitem__, codes.tolist()))
        return [b"".join(parts[low:high]).decode() for low, high in zip(bounds, bounds[1:])]


class Aligner:
    """Both vocabularies: encodes texts and aligns their ids."""

    def __init__(self, rank_file: str | None, model_file: str | None):
        folder = os.environ.get("TOKENIZER_DIR", "")
        self.a = ByteVocabulary(rank_file or os.path.join(folder, "byte_bpe_50k.tiktoken"))
        self.b = PieceVocabulary(model_file or os.path.join(folder, "piece_bpe_32k.model"))
        self.id_type = np.uint16 if max(len(self.a.sizes), len(self.b.sizes)) <= 1 << 16 else np.uint32

    def names(self) -> list[bytes]:
        return [b"%d%s" % (i, s) for i in range(max(len(self.a.sizes), len(self.b.sizes))) for s in SEPARATORS]

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """The ids of each text in both vocabularies, none if they don't give it back."""
        b = self.b.ids(texts)
        a = [None if ids is None else self.a.ids(" " + text) for text, ids in zip(texts, b)]
        return self.packed(a), self.packed(b)

    def packed(self, found: list[np.ndarray | None]) -> list[bytes]:
        return [b"" if ids is None else ids.astype(self.id_type).tobytes() for ids in found]

    def align(self, batch: pa.RecordBatch) -> Iterator[Alignment]:
        """Aligns encoded texts, some at a time."""
        a, b = (batch[c].to_pylist() for c in "ab")
        for some in slices(map(len, map(bytes.__add__, a, b))):
            yield Alignment(*([np.frombuffer(ids, self.id_type) for ids in side[some]] for side in (a, b)), self.a.sizes, self.b.sizes)


def slices(sizes: Iterable[int]) -> Iterator[slice]:
    """Cuts rows of the given sizes into parts of about SLICE."""
    start = end = total = 0
    for size in sizes:
        end, total = end + 1, total + size + 100
        if total > SLICE:
            yield slice(start, end)
            start, total = end, 0
    if end > start:
        yield slice(start, end)


def encode(documents: DataFrame, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Every document's ids in both vocabularies, checkpointed so that later passes don't encode again."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(rank_file, model_file)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for some in slices(len(t or "") for t in texts):
                ids = [pa.array(side, pa.binary()) for side in aligner.encode(texts[some])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][some], *ids], ["doc_id", "a", "b"])

    checkpoint_root(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, ENCODED).checkpoint()


def link_counts(encoded: DataFrame, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """pair (id of A * 2^32 + id of B) and n, how many links of all documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(rank_file, model_file)
        pairs, counts = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            for part in aligner.align(batch):
                new, n = np.unique(part.links, return_counts=True)
                pairs, same = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(same, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return encoded.select("a", "b").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def align(documents: DataFrame, groups: Column | None = None, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Every document's numbers of tokens, groups and links, its groups, and how common its links are.

    n_best counts the links whose pair is the most frequent of all with their id
    of B, count_sum adds up the frequencies of all links. ``groups`` may replace the
    groups' text, say by a checksum. The files are those on the executors, by default
    in the folder that TOKENIZER_DIR names there.
    """
    spark = documents.sparkSession
    encoded = encode(documents, rank_file, model_file)
    piece = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    counts = checkpoint_only(link_counts(encoded, rank_file, model_file))
    most = counts.groupBy(piece.alias("b")).agg(F.max("n").alias("most"))
    counts = counts.join(most, piece == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT >= total
    common = counts.where(is_frequent).orderBy("pair").toArrow()  # at most FREQUENT rows
    known = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(rank_file, model_file)
        names = aligner.names()
        pairs, n, best = (np.append(column, 0) for column in known.value)
        pairs[-1] = np.iinfo(np.int64).max
        for batch in batches:
            done = 0
            for part in aligner.align(batch):
                at = np.searchsorted(pairs, part.links)
                hit = pairs[at] == part.links
                bounds = part.per_text(part.link_starts)
                sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(hit, column[at], 0))])[bounds]) for column in (best, n)]
                rare = np.concatenate([[0], np.cumsum(~hit)])[bounds].astype(np.int32)
                count = len(part.n_a)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, count), pa.array(part.n_a), pa.array(part.n_b),
                    pa.array(np.diff(part.per_text(part.group_starts))), pa.array(np.diff(bounds)), pa.array(part.groups(names)),
                    *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(rare), pa.array(part.links[~hit])),
                ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum", "rare"])
                done += count

    rows = encoded.mapInArrow(aligned, ALIGNED)
    rows = rows.withColumn("groups", F.col("groups") if groups is None else groups).withColumn("row", F.monotonically_increasing_id())
    rows = rows.checkpoint()  # row numbers must stay
    links = rows.select("row", F.explode("rare").alias("pair")).join(counts.where(~is_frequent), "pair")
    rest = links.groupBy("row").agg(F.sum("best").alias("rare_best"), F.sum("n").alias("rare_sum"))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def aligned_documents(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a checksum of the groups."""
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = align(read_table(spark, location, "documents"), checksum)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
