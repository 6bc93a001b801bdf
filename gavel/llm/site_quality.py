"""Classifies documents by their text and by the sites they come from.

A text's evidence is the log-odds of the words and traits that labelled
documents tie to bad or to toxic text: the strongest for and the strongest
against, as words of one kind come together and would count many times. All documents of a host, and of each
path on it, are then averaged by grouped aggregation. These averages are
shrunk by empirical Bayes: a path towards its host, a host towards all
documents, by as much as sites are seen to differ, so a site with few documents
says little. A document's probability joins its own evidence with its path's.

The classifier is fitted on at most ``LABELLED`` labelled documents and keeps all
words with a certain tie; everything else covers all documents. Null texts count
as empty, null hosts and paths as ''. Rows keep their number, whatever repeats.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.quality_rules import MEASURES, measure
from gavel.llm.tables import read_table
from gavel.session import checkpoint_root

LABELLED = 20_000
#: How sure a word's tie to a target must be: the root of twice its log-likelihood ratio, as in standard errors.
CERTAIN = 5.0
TARGETS = ("bad", "toxic")


def traits(text: str | None) -> set[str]:
    """The distinct words in lower case, and shares of odd ones in tenths (marked by a space)."""
    m = dict(zip(MEASURES, measure(text)))
    words = max(1, m["n_words"])
    shares = {"symbols": m["n_symbols"], "repeats": m["n_repeat_words"], "upper": m["n_upper_words"], "distinct": m["n_distinct_words"]}
    tenths = {f" {name} {min(10, 10 * n // words)}" for name, n in shares.items()}
    return {w.strip(".,;:!?\"'()") for w in (text or "").lower().split()} | tenths


def learn(documents: DataFrame, labels: DataFrame) -> tuple[list[float], dict[str, tuple[float, ...]]]:
    """Prior log-odds of each target, and what each telling word adds to them."""

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(traits(t.as_py())) for t in texts], pa.list_(pa.string()))

    labelled = labels.where("doc_id is not null and quality is not null and toxic is not null")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).alias("bad"), F.max("toxic").alias("toxic"))
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # LABELLED rows at most
    sums = [F.count("*").alias("n"), *(F.sum(t).cast("double").alias(t) for t in TARGETS)]
    words = known.select(*TARGETS, F.explode(found("text")).alias("word")).groupBy("word").agg(*sums)
    total = known.agg(*sums).first()

    def log_odds(target: str) -> tuple[Column, Column]:
        n, hits, total_hits = F.col("n"), F.col(target), (total[target] or 0) + 0.5
        misses, share = n - hits, total_hits / (total["n"] + 1)
        odds = F.log((hits + 0.5) / (misses + 0.5)) - math.log(share / (1 - share))
        unlike = hits * F.log(F.greatest(hits, F.lit(0.5)) / (n * share)) + misses * F.log(F.greatest(misses, F.lit(0.5)) / (n * (1 - share)))
        return odds, F.sqrt(F.greatest(2 * unlike, F.lit(0.0)))

    odds = {t: log_odds(t) for t in TARGETS}
    kept = [F.when(certain > CERTAIN, value).otherwise(0.0).alias(t) for t, (value, certain) in odds.items()]
    certain = F.greatest(*(c for _, c in odds.values()))
    telling = words.where((F.col("n") > 5) & (certain > CERTAIN))
    weights = {r["word"]: tuple(r[t] for t in TARGETS) for r in telling.select("word", *kept).collect()}  # words of LABELLED documents
    return [math.log(((total[t] or 0) + 1) / (total["n"] - (total[t] or 0) + 9)) for t in TARGETS], weights


def evidence(text: str | Column, model) -> Column:
    """Log-odds of each target from the text alone."""

    @F.arrow_udf("struct<" + ", ".join(f"{t}: double" for t in TARGETS) + ">")
    def weigh(texts: pa.Array) -> pa.Array:
        prior, weights = model.value
        rows = []
        for text in texts:
            hits = [weights[w] for w in traits(text.as_py()) & weights.keys()]
            strongest = [[0.0] * len(prior), *hits]
            rows.append([p + max(h[i] for h in strongest) + min(h[i] for h in strongest) for i, p in enumerate(prior)])
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.float64()) for i in range(len(TARGETS))], list(TARGETS))

    return weigh(text)


def shrunk(sites: DataFrame, target: str) -> Column:
    """A site's share of ``target`` (its sum over n), drawn towards ``<target>_above``.

    The weight of the level above, in documents, is its variance over the variance
    between sites beyond what chance alone makes, by the method of moments."""
    above, n = F.col(f"{target}_above"), F.col("n")
    mean = F.col(target) / n
    spread = sites.agg(F.sum(n * (mean - above) ** 2 - above * (1 - above)), F.sum(n), F.avg(above * (1 - above))).first()
    between = max((spread[0] or 0) / (spread[1] or 1), 1e-6)
    strength = max(1.0, (spread[2] or 0) / between)
    return (F.col(target) + strength * above) / (n + strength)


def classify(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """doc_id, probabilities ``bad`` and ``toxic``, those of the document's path, and ``kept`` if both are under a half."""
    checkpoint_root(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(learn(documents, labels))
    place = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    scored = documents.select("doc_id", *place, evidence("text", model).alias("e")).select("doc_id", "host", "path", "e.*").checkpoint()

    def chance(odds: str | Column) -> Column:
        return 1 / (1 + F.exp(-(F.col(odds) if isinstance(odds, str) else odds)))

    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(chance(t)).alias(t) for t in TARGETS))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS)))
    everywhere = hosts.agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS))).first()
    overall = {t: min(1 - 1e-6, max(1e-6, (everywhere[t] or 0) / (everywhere["n"] or 1))) for t in TARGETS}
    hosts = hosts.select("*", *(F.lit(overall[t]).alias(f"{t}_above") for t in TARGETS))
    hosts = hosts.select("host", *(shrunk(hosts, t).alias(f"{t}_above") for t in TARGETS))
    paths = paths.join(hosts, "host")
    paths = paths.select("host", "path", *(shrunk(paths, t).alias(f"site_{t}") for t in TARGETS))
    joined = scored.join(paths, ["host", "path"])
    odds = {t: F.col(t) + F.log(F.col(f"site_{t}") / (1 - F.col(f"site_{t}"))) - math.log(overall[t] / (1 - overall[t])) for t in TARGETS}
    kept = (odds["bad"] < 0) & (odds["toxic"] < 0)
    return joined.select("doc_id", *(chance(odds[t]).alias(t) for t in TARGETS), *(f"site_{t}" for t in TARGETS), kept.alias("kept"))


def document_classes(spark: SparkSession, location: str) -> DataFrame:
    """Every document's chances of being bad and toxic; its source is the host, a language section the path."""
    documents = read_table(spark, location, "documents")
    return classify(documents, read_table(spark, location, "labels"), F.col("source"), F.col("lang"))
