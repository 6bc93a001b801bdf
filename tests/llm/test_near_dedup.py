"""Near-duplicate groups against all pairs of sets, on texts made up for the test."""

import random

from gavel.llm import near_dedup as n
from gavel.llm.graph import connected


def edited(words, share, rng):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def made_up(seed=3):
    rng = random.Random(seed)
    rows, i = [], 0
    for family in range(12):
        base = [f"w{family}x{rng.randrange(900)}" for _ in range(rng.choice([3, 8, 60, 300]))]
        for _ in range(14):
            rows.append((i, " ".join(edited(base, rng.choice([0, 0.004, 0.01, 0.02, 0.04]), rng))))
            i += 1
    return rows + [(i, None), (i + 1, ""), (i + 2, " \n"), (i + 3, "ONE Two"), (i + 4, "one  two")]


def expected(rows, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def groups(spark, rows, percent):
    found = n.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    return {r["row_id"]: (r["n_shingles"], r["first"]["row_id"]) for r in found}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up()
    assert groups(spark, rows, 85) == expected(rows, 85)
    monkeypatch.setattr(n, "BLOCK_SHINGLES", 400)  # neighbourhoods in many blocks
    assert groups(spark, rows, 80) == expected(rows, 80)


def test_first_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text, 1), (3, text, 2), (None, text, 3), (9, "other", None), (8, None, None), (7, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, band int")
    kept = n.keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 9]
    assert n.keep_first(documents.limit(0)).count() == 0


def test_path_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
