"""Languages are told apart on held-out texts; the automaton equals a search."""

import random

from gavel.llm import language as l

WORDS = {
    "en": "the of and that with which there would their people other through where water should great thing night".split(),
    "de": "der die und nicht werden schon zwischen durch immer straße wasser nacht große sollte welche einfach über ich".split(),
    "fr": "le les des avec pour dans être cette comme leur deux même aussi l'eau nuit grande chose où était très".split(),
}


def test_phrases_equal_a_search():
    rng = random.Random(4)
    known = "".join(rng.choice("abc ") for _ in range(300))
    start = l.linked(l.suffix_automaton(known))
    for _ in range(200):
        text = "".join(rng.choice("abcd ") for _ in range(rng.randrange(30)))
        count, rest = 0, text
        while rest:
            size = max((n for n in range(len(rest) + 1) if rest[:n] in known), default=0)
            count, rest = count + 1, rest[max(1, size):]
        assert l.phrases(text, start) == count
    assert [l.phrases(text, start) for text in ("XX", "aXb", "")] == [2, 3, 0]


def test_held_out_texts(spark):
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(12)) + "."
    labelled = spark.createDataFrame([(lang, text(lang)) for lang in WORDS for _ in range(40)] + [(None, "x"), ("en", None)], "lang string, text string")
    asked = [(lang, text(lang)) for lang in WORDS for _ in range(30)] + [("und", None), ("und", ""), ("und", "12 -- 3")]
    found = spark.createDataFrame(asked, "score string, text string").select("score", l.predicted("text", labelled).alias("p")).collect()
    assert all(r["score"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    unlearnt = spark.createDataFrame(asked[:2], "a string, text string").select(l.predicted("text", labelled.limit(0)).alias("p"))
    assert {r["p"]["lang"] for r in unlearnt.collect()} == {"und"}


def test_matches_cross_words():
    parser = l.Parser({"a": " one two three ", "b": " one  two  three "})
    assert parser.predict("ONE, two; 3 three!") == ("a", parser.predict("one two three")[1])


def test_long_texts_count_only_without_short_ones(spark):
    rows = [("a", "word " * 60_000), ("b", "word " * 60_000), ("b", "other")]
    known = l.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert len(known["a"]) > 100_000 and known["b"] == " other "
