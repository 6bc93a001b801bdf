"""Removed bytes against a search for every 50-byte string, on texts made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from gavel.llm import repeats as r


def expected(rows):
    first, result = {}, []
    texts = [(r.NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - 49):
            first[text[k:k + 50]] = min(i, first.get(text[k:k + 50], i))
    for i, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result.append((i, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def test_removes_what_an_earlier_document_holds(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abü\0") for _ in range(rng.randrange(1, 6)))
    parts = [" ".join(word() for _ in range(rng.randrange(4, 40))) for _ in range(30)]
    rows = [(i, "".join(rng.choice([*parts, word(), p[7:70]]) for p in rng.sample(parts, 6))) for i in range(70)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (None, rows[4][1] + "x"), (202, None), (203, ""), (204, "a" * 300),
             (205, "b" + "a" * 120), (206, "x" * 49), (207, "x" * 49), (208, "x" * 50), (208, "x" * 50), (209, "x" * 51)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")

    def found():
        return sorted((r.NO_ID if x["doc_id"] is None else x["doc_id"], *x[1:5]) for x in r.without_repeats(documents).collect())

    assert found() == expected(rows)
    monkeypatch.setattr(r, "SLICE", 64)
    monkeypatch.setattr(r, "BUCKET_ANCHORS", 50)
    assert found() == expected(rows)
    monkeypatch.setattr(r, "CROWD", 4)
    assert found() == expected(rows)
    assert r.without_repeats(documents.limit(0)).count() == 0


def test_texts_with_equal_hashes_stay_apart(spark, monkeypatch):
    names = r.text_names
    monkeypatch.setattr(r, "text_names", lambda text: [F.lit(7).cast("bigint").alias("text_key"), names(text)[1]])
    texts = ["one " * 20, "two " * 20, "one " * 20]
    found = r.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["n_removed"] for x in found} == {0: 0, 1: 0, 2: 80}
