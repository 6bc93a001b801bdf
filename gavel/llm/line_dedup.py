"""Removes passages that the corpus holds more than once.

Texts are cut into chunks of lines whose boundaries depend on the lines around
them alone: where a rolling hash over the hashes of neighbouring lines has a
certain remainder. Equal passages thus fall into equal chunks wherever they
stand. As a chunk at the edge of a passage also holds lines from outside, every
two neighbouring lines and every line of 50 words or more are passages too. All
passages of several lines have ``LEAST_WORDS`` words or more, so shared brackets
or refrains stay.

Passages are first matched by hash; of those that match, the bytes are compared,
and all but the first occurrence (smallest doc_id, then position) are removed.
What is removed is their union, so a line goes only if an earlier place has it
too, and every line stays somewhere.

Blank lines belong to the line before them: they don't part neighbours, are
never a passage, and go with their line. Everything runs on DataFrame
functions. Null texts stay null; a text may become empty, its row stays.
Documents equal in id and text are one document: all of its copies keep and
lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import checkpoint_only, read_table, same_document, text_hash
from gavel.session import checkpoint_root

#: Ends a line if the next one isn't blank; so each block is a line with the blank lines after it.
BLOCK_END = r"\n(?=[^\S\n]*\S)"
#: Words of a line that is a passage by itself, and of passages of several lines.
LINE_WORDS, LEAST_WORDS = 50, 12
#: Lines of a chunk on average.
CHUNK_LINES = 4
#: A word. Chinese and Japanese have no spaces: each character counts.
LETTERS = r"\u3040-\u30ff\u3400-\u9fff\x{20000}-\x{3ffff}"
WORD = rf"[{LETTERS}]|[^\s{LETTERS}]++"
#: Where a rolling hash over the hashes of two lines ends a chunk; the last line always does.
CHUNK_ENDS = ("filter(sequence(0, size(hashes) - 1), i -> i = size(hashes) - 1 or "
              f"pmod(xxhash64(get(hashes, i - 1), get(hashes, i)), {CHUNK_LINES}) = 0)")
#: The first and last block, and the hash, of long lines, of neighbouring lines and of chunks.
PASSAGES = f"""concat(
    transform(filter(sequence(0, size(words) - 1), i -> get(words, i) >= {LINE_WORDS}), i -> struct(struct(i as first, i as last) as place, get(hashes, i) as key)),
    transform(filter(sequence(0, size(words) - 1), i -> get(words, i - 1) > 0 and get(words, i - 1) + get(words, i) >= {LEAST_WORDS}),
              i -> struct(struct(i - 1 as first, i as last) as place, xxhash64(get(hashes, i - 1), get(hashes, i)) as key)),
    transform(filter(transform(ends, (e, k) -> struct(if(k = 0, 0, get(ends, k - 1) + 1) as first, e as last)),
                     c -> c.last > c.first + 1 and get(words, c.first) > 0
                          and aggregate(slice(words, c.first + 1, c.last - c.first + 1), 0, (n, w) -> n + w) >= {LEAST_WORDS}),
              c -> struct(c as place, xxhash64(slice(hashes, c.first + 1, c.last - c.first + 1)) as key)))"""
LAST_LINE = "substring_index(get(blocks, p.last), '\\n', 1)"
PASSAGE = f"if(p.first = p.last, {LAST_LINE}, concat(array_join(slice(blocks, p.first + 1, p.last - p.first), '\\n'), '\\n', {LAST_LINE}))"


def repeated_lines(documents: DataFrame) -> DataFrame:
    """row_id, row_hash and ``gone``, the blocks to remove, of documents that lose any."""
    rows = documents.select(F.col("doc_id").alias("row_id"), text_hash().alias("row_hash"), "text").where("text is not null")
    blocks = rows.select("row_id", "row_hash", F.split("text", BLOCK_END).alias("blocks"))
    hashed = blocks.select(
        "row_id", "row_hash", F.transform("blocks", lambda b: F.regexp_count(b, F.lit(WORD))).alias("words"),
        F.transform("blocks", lambda b: F.xxhash64(F.substring_index(b, "\n", 1))).alias("hashes"))
    hashed = hashed.withColumn("ends", F.expr(CHUNK_ENDS)).select("row_id", "row_hash", F.inline(F.expr(PASSAGES)))
    where = F.xxhash64("row_id", "row_hash", "place")
    often = hashed.groupBy("key").agg(F.min(where).alias("a"), F.max(where).alias("b")).where("a <> b").select("key")
    shared = checkpoint_only(
        hashed.join(often, "key", "left_semi").groupBy("row_id", "row_hash").agg(F.collect_set("place").alias("shared")))

    texts = rows.join(shared, same_document(rows, shared)).select(rows["row_id"], rows["row_hash"], "text", "shared")
    texts = texts.withColumn("blocks", F.split("text", BLOCK_END))
    passages = F.inline(F.expr(f"transform(shared, p -> struct(p as place, {PASSAGE} as passage))"))
    matched = checkpoint_only(texts.select("row_id", "row_hash", passages).withColumn("key", F.xxhash64("passage")))
    where = F.struct("row_id", "place", "row_hash")
    first = matched.groupBy("key", "passage").agg(F.min(where).alias("first"))
    later = matched.join(first, ["key", "passage"]).where(~where.eqNullSafe(F.col("first")))
    # In a line that is repeated at once, the second pair shares a line with the first.
    overlaps = F.struct("row_id", "row_hash").eqNullSafe(F.struct("first.row_id", "first.row_hash")) & (
        F.col("place.first") <= F.col("first.place.last"))
    blocks = F.explode(F.sequence("place.first", "place.last"))
    return later.where(~overlaps).select("row_id", "row_hash", blocks.alias("block")).groupBy("row_id", "row_hash").agg(
        F.collect_set("block").alias("gone"))


def remove_repeats(documents: DataFrame, removed_column: str | None = None) -> DataFrame:
    """The documents without their repeated passages; ``removed_column`` adds the number of lines removed."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("row"),
        F.col("doc_id").alias("row_id"), text_hash().alias("row_hash"),
    )
    gone = checkpoint_only(repeated_lines(documents))
    joined = rows.join(gone, same_document(rows, gone), "left").select("row", "gone", F.col("row.text").alias("text"))
    # blocks is named twice so that the optimizer doesn't move split() into the loop over blocks.
    kept = F.expr("array_join(transform(array_except(sequence(0, size(blocks) - 1), gone), b -> get(blocks, b)), '\\n')")
    lines = F.expr("aggregate(coalesce(gone, array()), 0L, (n, b) -> n + if(b < size(blocks), size(split(get(blocks, b), '\\n')), 0))")
    cleaned = joined.withColumn("blocks", F.when(F.col("gone").isNotNull(), F.split("text", BLOCK_END)))
    cleaned = cleaned.select("row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"), lines.alias("removed"))
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return cleaned.select(*columns, *([F.col("removed").alias(removed_column)] if removed_column else []))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document's id and text without repeated passages, and how many lines went."""
    return remove_repeats(read_table(spark, location, "documents").select("doc_id", "text"), "n_removed_lines")
