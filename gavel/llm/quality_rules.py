"""Quality rules that vote, weighed by how far they agree with one another.

Every rule votes for a text (1), against it (-1) or abstains (0). No rule is
trusted by itself: expectation-maximisation over the votes of all documents
estimates how often each rule is right and how common good text is, and a
document's posterior probability of being good replaces an all-must-pass
filter. The votes of a corpus take at most 3^rules patterns, so what reaches
Spark's driver is bounded by the number of rules, not of documents.

A null text counts as empty. Empty texts fail the base rule (fewer than ten
words). Documents equal in id and text get equal results; nothing is dropped.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table
from gavel.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: How often a rule may be right at most.
TRUST = 0.9
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to in is that it for on with as are this be by from or a was "
    b"der die das und ist von zu den mit sich auf im dem ein eine nicht "
    b"le la les et des est un une que du dans pour qui par sur "
    b"el los las y en es del se por con para al lo como".split()
)
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_closed_lines", "n_upper_words", "n_function_words", "n_distinct_words",
)
MEASURE_TYPE = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if often[window] > 1:
            total += start + WINDOW - max(start, end)
            end = start + WINDOW
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in MEASURES; words are runs without ASCII white space."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(line.rstrip().endswith((".", "!", "?", '"', ":")) for line in lines),
        sum(map(bytes.isupper, words)),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        len(set(words)),
    )


def measures(text: str | Column = "text") -> Column:
    """A struct column with the counts of each text."""

    @F.arrow_udf(MEASURE_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py()) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))

    return measured(text)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on the counts ``m``: against beyond one limit, for within another."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))

    def vote(against: Column, good: Column) -> Column:
        return F.when(against, -1).when(good, 1).otherwise(0)

    symbols, upper = m["n_symbols"] / words, m["n_upper_words"] / words
    function, length = m["n_function_words"] / words, m["word_chars"] / words
    repeats, copies = m["n_repeat_words"] / words, m["n_dup_lines"] / lines
    closed, distinct = m["n_closed_lines"] / lines, m["n_distinct_words"] / words
    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "upper_case": vote(upper > 0.3, upper < 0.05),
        "function_words": vote((function < 0.05) & (words >= 50), function > 0.12),
        "word_length": vote((length < 3) | (length > 12), length.between(3.5, 9)),
        "repeated_words": vote(repeats > 0.2, repeats < 0.02),
        "repeated_lines": vote(copies > 0.2, F.lit(False)),
        "closed_lines": vote(closed < 0.2, closed > 0.8),
        "variety": vote((distinct < 0.2) & (words < 2000), F.lit(False)),
    }


def estimate(patterns: dict[tuple[int, ...], int], rules: int, rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Prior log-odds of good text, and what a vote against and a vote for of each rule adds to them.

    A rule's accuracy is learnt for good and for bad texts apart, from how far it agrees with the others: at first all
    votes weigh the same. A vote never counts against its own direction, which keeps the two classes from changing
    places. In the result, no rule is trusted beyond ``TRUST``, nor beyond the prior where most text is good: one vote alone never
    rejects a text there, so prose in a language that a rule doesn't know stays.
    """
    prior, weights = 0.0, [(-1.0, 1.0)] * rules
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        good = 0.0
        cast = [[[0.1, 1.0, 1.0], [1.0, 1.0, 1.0]] for _ in range(rules)]  # by rule and class: against, none, for
        for pattern, n in patterns.items():
            odds = prior + sum(w[v > 0] for v, w in zip(pattern, weights) if v)
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for votes_of, v in zip(cast, pattern):
                votes_of[0][v + 1] += n * p
                votes_of[1][v + 1] += n * (1 - p)
        share = min(0.95, max(0.05, good / total))
        prior = math.log(share / (1 - share))
        ratio = [[math.log(g / sum(c[0]) * sum(c[1]) / b) for g, b in zip(*c)] for c in cast]
        weights = [(min(0.0, r[0]), max(0.0, r[2])) for r in ratio]
    most = math.log(TRUST / (1 - TRUST))
    least = -min(most, prior) if prior > 0 else -most
    return prior, [(max(least, against), min(most, good)) for against, good in weights]


def good_probability(counted: DataFrame, m: Column) -> Column:
    """Fits the vote model on all rows of ``counted`` (with counts ``m``) and
    returns the posterior probability that a row's text is good."""
    cast = list(votes(m).values())
    seen = counted.groupBy(F.array(*cast).alias("pattern")).count().collect()  # at most 3^rules rows
    prior, weights = estimate({tuple(r["pattern"]): r["count"] for r in seen}, len(cast))
    odds = F.lit(prior)
    for vote, (against, good) in zip(cast, weights):
        odds += F.when(vote < 0, against).when(vote > 0, good).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def base_failed(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def judge_documents(documents: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, the posterior ``good_probability`` and ``kept`` of every document."""
    checkpoint_root(documents.sparkSession)
    counted = documents.select("doc_id", measures("text").alias("m")).checkpoint()
    m = F.col("m")
    probability = good_probability(counted, m)
    return counted.select(
        "doc_id", *(m[c].alias(c) for c in MEASURES[:5]),
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & (probability >= 0.5)).alias("kept"),
        probability.alias("good_probability"),
        *(v.alias(f"vote_{name}") for name, v in votes(m).items()),
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    m = measures("text")
    probability = good_probability(documents.select(m.alias("m")), F.col("m"))
    row, judged = F.struct(*(documents[c] for c in documents.columns)), F.col("m")
    kept = documents.select(row.alias("row"), m.alias("m")).where(~base_failed(judged) & (probability >= 0.5))
    return kept.select("row.*")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge_documents(read_table(spark, location, "documents"))
