"""Predicts the language of texts by cross-parsing.

Text of each known language is put into a suffix automaton, which tells for
any string the longest piece of it that occurs there. A text is parsed greedily
into such pieces, across words; the language that needs the fewest, times the
bits it takes to point into its text, explains it best and wins.

Learning takes at most ``SAMPLE_TEXTS`` labelled documents a language, short ones
first, and whole texts of ``SAMPLE_CHARS`` characters together (one text at least).
Predictions read whole texts and nothing else. Null texts and texts without letters
give ``und`` with score 0; ties go to the first label by name.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

SAMPLE_TEXTS = 60
SAMPLE_CHARS = 60_000
#: Texts up to this length count as equally short.
SHORT = 4_000
OTHER = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words in lower case, with a space before and after each."""
    plain = OTHER.sub(" ", (text or "").lower()).strip()
    return f" {plain} " if plain else ""


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the automaton that accepts every substring of ``text``; 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at, last = last, new
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = links[at]
        if at < 0:
            continue
        onward = moves[at][letter]
        if lengths[onward] == lengths[at] + 1:
            links[new] = onward
            continue
        copy = len(moves)
        moves.append(dict(moves[onward]))
        lengths.append(lengths[at] + 1)
        links.append(links[onward])
        links[onward] = links[new] = copy
        while at >= 0 and moves[at].get(letter) == onward:
            moves[at][letter] = copy
            at = links[at]
    return moves


def linked(moves: list[dict[str, int]]) -> dict[str, dict]:
    """The automaton's start, with states that hold one another."""
    states: list[dict] = [{} for _ in moves]
    for state, onward in zip(states, moves):
        state.update((letter, states[i]) for letter, i in onward.items())
    return states[0]


def phrases(text: str, start: dict[str, dict]) -> int:
    """How many longest matches cover the text; an unknown letter is a phrase of its own."""
    count, nothing = 0, {}
    at = nothing
    for letter in text:
        at = at.get(letter)
        if at is None:
            count += 1
            at = start.get(letter, nothing)
    return count


class Parser:
    """The automata of all languages, each with the bits it takes to point into its text."""

    def __init__(self, texts: dict[str, str]):
        self.names = sorted(texts)
        self.known = [(linked(suffix_automaton(texts[n])), math.log2(len(texts[n]) + 2)) for n in self.names]

    def predict(self, text: str | None) -> tuple[str, float]:
        plain = letters(text)
        if not plain or not self.known:
            return "und", 0.0
        bits = [phrases(plain, start) * size for start, size in self.known]
        best = min(range(len(bits)), key=bits.__getitem__)
        others = min(bits[:best] + bits[best + 1:], default=math.inf)
        return self.names[best], 1.0 if others == math.inf else others / (others + bits[best])


def learn(labelled: DataFrame) -> dict[str, str]:
    """Sample text of each ``lang`` of the labelled (lang, text)."""
    size = F.greatest(F.length("text"), F.lit(SHORT))
    known = labelled.where("lang is not null and text is not null").select("lang", size.alias("size"), F.xxhash64("text").alias("place"))
    order = Window.partitionBy("lang").orderBy("size", "place")
    first = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    total = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = first.withColumn("total", total).where((F.col("total") <= SAMPLE_CHARS) | (F.col("n") == 1)).select("lang", "place").distinct()
    labelled = labelled.withColumn("place", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "place"])  # SAMPLE_TEXTS a language
    texts: dict[str, set[str]] = {}
    for row in labelled.select("lang", "text").distinct().collect():
        texts.setdefault(row["lang"], set()).add(letters(row["text"]))
    return {lang: "".join(sorted(some)) for lang, some in texts.items()}


def predicted(text: str | Column, labelled: DataFrame) -> Column:
    """A struct (lang, score) for each text, learnt from the labelled documents."""
    model = labelled.sparkSession.sparkContext.broadcast(learn(labelled))
    parsers: list[Parser] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not parsers:
            parsers.append(Parser(model.value))
        found = [parsers[0].predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict(text)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the documents; the rest is held out."""
    documents = read_table(spark, location, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    found = documents.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                             predicted("text", documents.where(fold != 0)).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
