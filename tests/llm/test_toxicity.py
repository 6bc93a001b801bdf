"""Toxic passages against repeated search for the best segment, and held-out texts. All texts are made up."""

import random

import pytest

from gavel.llm import toxicity as t


def best_first(scores, low=0):
    """Segments by definition: the best one, then the same on either side of it."""
    spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    top = max(spans, default=(0,))
    if top[0] <= 1e-9:
        return []
    total, _, a, b = top
    return best_first(scores[:a], low) + [(low + a, low + b - 1, total)] + best_first(scores[b:], low + b)


def test_segments_are_those_of_repeated_search():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-0.5, -0.5, rng.uniform(-3, 4)]) for _ in range(rng.randrange(25))]
        found = t.segments([(i, s) for i, s in enumerate(scores) if s != -0.5], neutral=-0.5)
        assert [s[:2] for s in found] == [s[:2] for s in best_first(scores)]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in best_first(scores)])


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in "river stone house walk green".split() for b in "abcdefgh"]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randrange(20, 300))
        if i % 6 == 0:
            at = rng.randrange(len(words))
            words[at:at] = ["Vile", "you", "grumpish" + rng.choice(plain), "vile"]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    return rows


def test_held_out_texts(spark, made_up):
    documents = spark.createDataFrame([r[:2] for r in made_up], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in made_up if i < 600] + [(0, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    scorer = t.learn(documents, labels)
    for i, text, toxic in made_up[600:]:
        evidence, found = scorer.judge(text)
        assert (scorer.chance(evidence) >= 0.5) == bool(toxic) == bool(found)
    odd = [(1, "İİ vile grumpishriver vile", 1), (1, "İİ vile grumpishriver vile", 1), (None, None, 0), (2, "", 0), (3, " 12 !", 0), (4, "word " * 50_000, 0)]
    rows = spark.createDataFrame(odd, "doc_id long, text string, score int")
    judged = rows.select("doc_id", "text", t.toxic_passages("text", scorer).alias("t")).collect()
    assert len(judged) == 6 and all((r["t"]["score"] >= 0.5) == (r["doc_id"] == 1) for r in judged)
    place = next(r["t"]["passages"][0] for r in judged if r["doc_id"] == 1)
    assert odd[0][1][place["start"]:place["start"] + place["length"]] == "vile grumpishriver vile"


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert 0 <= t.learn(documents, labels).chance(0.0) <= 1
