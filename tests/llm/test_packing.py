"""Packed pieces give back every document's ids, in order and with little padding."""

import os
from itertools import pairwise

import numpy as np
import pytest

from gavel.llm import packing as p


def test_round_trip(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    texts = ["", None, "One. Two  three\n four", "don't <|endoftext|> 12", "a.<|endoftext|>b  <|endoftext|>\n<|endoftext|><|endoftext|> <|endoftext", "<|endoftext|>", " a", "ü" * 500, "x y. " * 9000, "long" * 9000]
    texts += [f"Sentence {i} of {i * 7} words, and more. " * (i % 9) for i in range(300)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").coalesce(2)
    pieces = p.pack(documents).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found: dict[int, list] = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        ids = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids) and r["length"] > 0
        ids.extend(np.frombuffer(r["ids"], "<u4").tolist())
        assert len(r["ids"]) == 4 * r["length"]
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert all(r["doc_tokens"] == len(found[r["doc_id"]]) for r in pieces)
    sequences: dict[int, list] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sum(sequences.setdefault(r["sequence_id"], []))
        sequences[r["sequence_id"]].append(r["length"])
    sizes = [sum(s) for s in sequences.values()]
    assert max(sizes) <= p.LENGTH
    assert sum(p.LENGTH - s for s in sizes if s & (s - 1)) < 0.02 * sum(sizes)


def test_sentences_that_fit_stay_whole():
    rng = np.random.default_rng(3)
    closes = np.zeros(10, bool)
    closes[9] = True
    packer = p.Packer(0, closes)
    ids = rng.integers(2, 9, 60_000).astype("<u4")
    ids[rng.choice(50_000, 900, replace=False)] = 9  # no sentence ends in the last 10,000
    pieces = [*packer.add(1, ids), *packer.finish()]
    ends = np.cumsum([x[2] for x in pieces])
    assert sum(x[2] for x in pieces) == len(ids) + 1
    assert all(ids[e - 1] == 9 for e in ends if e < np.flatnonzero(ids == 9).max())


def test_ends_are_the_cheapest():
    places, penalties, length = [3, 5, 9, 10, 14, 17, 18], [0, 2, 0, 6, 1, 0, 0], 8
    cost = {0: 0}
    for end, penalty in zip(places, penalties):
        cost[end] = min(cost[a] + length - end + a + penalty for a in list(cost) if end - a <= length)
    ends = p.best_ends(places, penalties, length)
    paid = sum(length - b + a for a, b in pairwise([0, *ends])) + sum(dict(zip(places, penalties))[e] for e in ends)
    assert ends[-1] == 18 and paid == cost[18]


def test_empty_table(spark):
    assert p.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
