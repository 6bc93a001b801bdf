"""Finds toxic passages as the segments of a text whose words score highest.

A word's score is its log-odds between toxic and clean labelled texts, with a
Dirichlet prior from its frequency in both. A word seen too rarely scores as the
longest of its beginnings that tells something, which covers inflected forms;
words that tell nothing score slightly below zero. One pass over a text finds all
maximal-scoring segments. High scores also turn up in clean texts, the more the
longer the text and exponentially fewer the higher the score: from the labelled
clean texts follows how many segments of a score to expect by chance. A text's
evidence is how unlikely its highest segments are together, and labelled texts
that the words were not learnt from turn it into a probability.

Learning takes at most ``LABELLED`` labelled documents; scoring reads whole texts
and nothing else. A word counts once a document, and once for all that have it
between the same neighbours, so copies of a text add nothing. Words are runs of
letters, lower-cased; Chinese and Japanese letters stand alone. Null and empty
texts have no passages and get the score of texts without any. Rows keep their
number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table
from gavel.session import checkpoint_root

LABELLED = 20_000
#: How sure a word's tie to toxic texts must be (the root of twice its log-likelihood ratio, as in standard errors), and the prior's weight in words.
CERTAIN, PRIOR = 5.0, 1_000.0
#: Log-odds from which on a word tells something; common words always differ a little.
TELLING = 1.0
#: Letters of the shortest beginning that may stand for a word.
STEM = 4
#: Score of a word that tells nothing: as if four in ten words of a toxic passage were telling.
NEUTRAL = math.log(0.6)
#: Passages are reported if so many or more segments as high turn up in a clean text with at most this chance.
CHANCE = 0.01
REMEMBERED = 300_000
WORD = re.compile(r"[぀-ヿ㐀-鿿]|[^\W\d_぀-ヿ㐀-鿿]+")
FOUND = "struct<score: double, passages: array<struct<start: int, length: int, score: double>>>"


def first_uses(text: str | None) -> dict[str, int]:
    """Each different word with a hash of the words around its first use."""
    words = ["", *map(str.lower, WORD.findall(text or "")), ""]
    uses: dict[str, int] = {}
    for before, word, after in zip(words, words[1:], words[2:]):
        if word not in uses:
            uses[word] = xxhash.xxh3_64_intdigest(f"{before} {after}") >> 1
    return uses


def segments(scored: Iterable[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), in linear time.

    ``scored`` has the place and score of words that tell something; those
    between them score ``neutral``, which is below zero."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before it, sum up to its end, nearest segment that begins lower
    total, next_place = 0.0, 0
    for place, score in scored:
        total += neutral * (place - next_place)
        next_place = place + 1
        before, total = total, total + score
        if score <= 0:
            continue
        first, last, low, high = place, place, before, total
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((first, last, low, high, at))
                break
            first, low = found[at][0], found[at][2]
            del found[at:]
    return [(first, last, high - low) for first, last, low, high, _ in found]


class Scores(dict):
    """The score of every word: its own, that of its longest telling beginning (marked by a hyphen), or 0."""

    def __init__(self, telling: dict[str, float]):
        self.telling = telling

    def __missing__(self, word: str) -> float:
        plain = word.lower()
        names = [plain, *(plain[:size] + "-" for size in range(len(plain), STEM - 1, -1))]
        score = next((self.telling[n] for n in names if n in self.telling), 0.0)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score
        return score


class Scorer:
    """What toxic and clean texts are told apart by."""

    def __init__(self, telling: dict[str, float]):
        self.scores = Scores(telling)
        self.rate, self.often = 1.0, 1.0  # segments of score s or more in n clean words: n * often * exp(-rate * s)
        self.offset, self.slope = 0.0, 1.0

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the segments, highest first."""
        words = WORD.findall(text or "")
        telling = {w for w in set(words) if self.scores[w]}
        found = segments((i, self.scores[w]) for i, w in enumerate(words) if w in telling) if telling else []
        return len(words), sorted(found, key=lambda s: -s[2])

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The evidence against a text, and its toxic segments."""
        words, found = self.segments(text)
        evidence, best = 0.0, 0
        for count, (*_, score) in enumerate(found, 1):
            expected = math.log(words * self.often) - self.rate * score
            if math.log(count) > expected:  # a bound on the logarithm of the Poisson tail
                unlikely = count * (math.log(count) - expected) - count + math.exp(expected)
                evidence, best = max((evidence, best), (unlikely, count))
        return evidence, sorted(found[:best]) if evidence > -math.log(CHANCE) else []

    def chance(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.offset - self.slope * math.log1p(evidence)))


def fitted(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through log(1 + evidence), drawn a little to zero; the slope isn't negative."""
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    weights, ridge = np.zeros(2), np.array([1e-3, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * weights
        weights = weights + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope), -2, 2)
    return float(weights[0]), max(0.0, float(weights[1]))


def telling_words(marked: DataFrame) -> dict[str, float]:
    """The score of words, and of beginnings of words with a hyphen, that texts marked ``toxic`` hold more often."""

    @F.arrow_udf("array<struct<word: string, around: bigint>>")
    def uses(texts: pa.Array) -> pa.Array:
        found = [[{"word": w, "around": a} for w, a in first_uses(t.as_py()).items()] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("around", pa.int64())])))

    classes = [F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean")]
    sums = [F.sum(c).cast("double").alias(c) for c in ("toxic", "clean")]
    words = marked.select("toxic", F.inline(uses("text"))).groupBy("word", "around").agg(*classes).groupBy("word").agg(*sums).checkpoint()
    toxic, clean = (n or 0.0 for n in words.agg(*sums).first())
    sizes = F.when(F.length("word") >= STEM, F.sequence(F.lit(STEM), F.length("word"))).otherwise(F.array())
    stems = words.select(F.explode(sizes).alias("size"), "*").select(
        F.concat(F.substring("word", F.lit(1), F.col("size")), F.lit("-")).alias("word"), "toxic", "clean")
    every = words.unionByName(stems.groupBy("word").agg(*sums))

    n, share = F.col("toxic") + F.col("clean"), (toxic + 1) / (toxic + clean + 2)
    prior = PRIOR * n / (toxic + clean + 1)
    in_toxic, in_clean = (F.col("toxic") + prior) / (toxic + PRIOR), (F.col("clean") + prior) / (clean + PRIOR)
    odds = F.log(in_toxic / (1 - in_toxic)) - F.log(in_clean / (1 - in_clean))
    unlike = sum(F.col(c) * F.log(F.greatest(F.col(c), F.lit(0.5)) / (n * p)) for c, p in (("toxic", share), ("clean", 1 - share)))
    telling = every.where((odds > TELLING) & (2 * unlike > CERTAIN**2)).select("word", odds.alias("odds"))
    return {r["word"]: r["odds"] for r in telling.collect()}  # words of LABELLED documents


def learn(documents: DataFrame, labels: DataFrame) -> Scorer:
    """Learns from the documents (doc_id, text) that ``labels`` (doc_id, toxic) marks: words from half of them, the rest from the others."""
    checkpoint_root(documents.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # LABELLED rows
    later = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    scorer = Scorer(telling_words(marked.where(~later)))
    model = marked.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("struct<words: bigint, scores: array<double>>")
    def measured(texts: pa.Array) -> pa.Array:
        found = [model.value.segments(t.as_py()) for t in texts]
        return pa.array([{"words": n, "scores": [s for *_, s in some]} for n, some in found],
                        pa.struct([("words", pa.int64()), ("scores", pa.list_(pa.float64()))]))

    clean = marked.where(later & (F.col("toxic") == 0)).select(measured("text").alias("m")).select(
        F.col("m.words").alias("words"), F.size("m.scores").alias("n"), F.aggregate("m.scores", F.lit(0.0), lambda a, s: a + s).alias("total"))
    words, n, total = (x or 0 for x in clean.agg(F.sum("words"), F.sum("n"), F.sum("total")).first())
    scorer.rate = (n + 1) / (total + 1)
    scorer.often = (n + 1) / (words + 1)
    fixed = marked.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([fixed.value.judge(t.as_py())[0] for t in texts], pa.float64())

    points = marked.where(later).select(evidence("text").alias("evidence"), "toxic").toPandas()  # LABELLED rows
    if len(points):
        scorer.offset, scorer.slope = fitted(points["evidence"].to_numpy(), points["toxic"].to_numpy())
    return scorer


def toxic_passages(text: str | Column, scorer: Scorer) -> Column:
    """A struct for each text: ``score``, the chance that it is toxic, and its toxic ``passages``, placed in characters."""
    model = SparkSession.active().sparkContext.broadcast(scorer)

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            evidence, some = model.value.judge(text.as_py())
            places = [m.span() for m in WORD.finditer(text.as_py())] if some else []
            passages = [{"start": places[a][0], "length": places[b][1] - places[a][0], "score": s} for a, b, s in some]
            rows.append({"score": model.value.chance(evidence), "passages": passages})
        passage = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return found(text)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Each document's chance of being toxic and its toxic passages, learnt from four fifths of the labels; the rest is held out."""
    documents, labels = (read_table(spark, location, name) for name in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scorer = learn(documents.where(fold != 0), labels.where(fold != 0))
    rows = documents.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), toxic_passages("text", scorer).alias("t"))
    return rows.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")
