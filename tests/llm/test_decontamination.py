"""Benchmark items are found with up to the allowed edits, and nowhere else."""

import random

from gavel.llm import decontamination as d


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_planted_items_are_found(spark):
    rng = random.Random(1)
    items = [(i, prose(rng, 30)) for i in range(20)] + [(20, "short"), (21, None), (22, "")]
    rows, planted = [], set()
    for i in range(60):
        text = prose(rng, 80)
        if i % 3 == 0:
            k = i % 20
            edits = rng.randrange(int(len(d.normalised(items[k][1])) * d.EDIT_RATE) + 1)
            letters = list(items[k][1])
            for place in rng.sample(range(len(letters)), edits):
                letters[place] = rng.choice(["", "z", letters[place] + "z"])
            middle = "".join(letters)
            text = f"{text}\n{middle.upper() if i % 2 else middle}, {prose(rng, 40)}"
            planted.add((i, k))
        rows.append((i, text, "x"))
    rows += [(100, None, None), (101, "", ""), (102, prose(rng, 20_000), None), (None, items[3][1], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = d.contaminated(documents, benchmark).collect()
    assert {(r[0], r["item_id"]) for r in found} == planted | {(None, 3)}
    clean = d.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - {i for i, _ in planted} - {None}
    assert d.drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)


def test_equals_alignment_everywhere(monkeypatch):
    rng = random.Random(5)
    items = ["".join(rng.choice("ab ") for _ in range(rng.randrange(12, 60))).strip() or "a" * 12 for _ in range(8)] + ["ab" * 20]
    texts = ["".join(rng.choice("ab ") for _ in range(200)) + rng.choice(items) + "b" * rng.randrange(90) for _ in range(12)] + ["ab" * 90]
    texts = [d.normalised(t) for t in texts]
    index = d.ItemIndex(list(enumerate(items)))

    def least_edits(item, text):  # anywhere in the text
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(item, 1):
            before, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(before[j - 1] + (letter != other), before[j] + 1, row[-1] + 1))
        return min(row)

    wanted = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(index.texts) if least_edits(item, text) <= index.edits[i]}
    assert {x[:2] for x in index.search(texts)} == wanted
    monkeypatch.setattr(d, "PAIRS", 50)
    assert {x[:2] for x in index.search(texts)} == wanted


def test_one_letter_a_million_times():
    index = d.ItemIndex([(1, "a" * 200)])
    assert index.search([b"a" * 1_000_000]) == [(0, 0, 0, 0)]


def test_alignment_counts_edits():
    text = b"xxxx the quick brown fox jumps xxxx"
    assert d.aligned(b"the quick brown fox", text, 0, 12) == (5, 0)
    assert d.aligned(b"the quikc brown fox", text, 0, 12)[1] == 2
    assert d.aligned(b"the quick brow fox", text, 0, 12)[1] == 1
    assert d.aligned(b"the quick  brown fox", text, 2, 8)[1] == 1
