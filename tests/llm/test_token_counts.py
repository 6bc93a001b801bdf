"""Token counts against trying every way to spell a word."""

import random

from gavel.llm import token_counts as t


def spelled(word, weights, unknown):
    """(score, pieces) of the best spelling, shortest prefix first."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        ways = [(best[end - 1][0] + size * unknown, best[end - 1][1] + size)]
        ways += [(best[s][0] + weights[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in weights]
        best.append(max(ways, key=lambda way: way[0]))
    return best[-1]


def test_counts_equal_plain_forward_scores(monkeypatch):
    rng = random.Random(7)
    pieces = {"".join(rng.choice("▁abc") for _ in range(rng.randrange(1, 5))) for _ in range(60)}
    weights = {p: -rng.random() * 9 for p in sorted(pieces)}
    trie = t.TokenTrie(weights)
    for most in (10**6, 5):
        monkeypatch.setattr(t, "MOST_NODES", most)
        for _ in range(100):
            words = ["".join(rng.choice("abcü") for _ in range(rng.randrange(1, 12))) for _ in range(8)]
            assert trie.count(words) == sum(spelled(t.SPACE + w, weights, trie.unknown)[1] for w in words)


def test_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "the the")], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r["c"]) for r in rows.select("doc_id", t.token_counts("text").alias("c")).collect()}
    assert found[1] == found[2] == found[3] == (0, 0) and found[4] == (2, 2)
