"""Repeated passages go but for their first occurrence; everything else stays as it was."""

import random

import pytest

from gavel.llm.line_dedup import remove_repeats


def own_lines(i, n=6):
    return [f"line {k} of document {i}" for k in range(n)]


PASSAGE = [f"shared line {k}" for k in range(12)]


def cleaned(spark, rows, schema="doc_id long, text string, gone string"):
    return remove_repeats(spark.createDataFrame(rows, schema), "removed").collect()


def test_passage_is_found_at_any_offset(spark):
    rows = [(i, "\n".join([*own_lines(i, i + 1), *PASSAGE, *own_lines(-i - 1)]), "x") for i in range(8)]
    got = {r["doc_id"]: r for r in cleaned(spark, rows)}
    assert got[0]["text"] == rows[0][1] and got[0]["removed"] == 0
    for i in range(1, 8):
        before, after = rows[i][1].split("\n"), got[i]["text"].split("\n")
        assert set(before) - set(after) <= set(PASSAGE)
        assert len(before) - len(after) == got[i]["removed"] >= 5
        assert [x for x in before if x in after] == after


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_short_passage_amid_other_lines(spark, n):
    passage = [" ".join(f"word{k}x{j}" for j in range(50)) for k in range(n)]
    rows = [(i, "\n".join([*own_lines(i, i + 2), *passage, *own_lines(-i - 1)]), "x") for i in range(6)]
    got = {r["doc_id"]: r for r in cleaned(spark, rows)}
    assert got[0]["text"] == rows[0][1]
    for i in range(1, 6):
        assert got[i]["text"] == "\n".join([*own_lines(i, i + 2), *own_lines(-i - 1)]) and got[i]["removed"] == n


LONG = [" ".join(f"{name}{k}" for k in range(6)) for name in "abcdef"]


def test_what_is_one_passage(spark):
    a, b, c, d, *_ = LONG
    texts = [f"{a}\n\n{b}\nc", f"own\n\n{a}\n\n{b}\n\nend", f"{b}\n\nx", f"{b}\n\ny", "\n".join([d] * 3), "字" * 50, "字" * 50 + "\nz",
             "字" * 49, "字" * 49, f"\n\n{c} {c}\n1", f"\n\n{c} {c}\n2", "x {\n}\n}\n}", "y {\n}\n}\n}"]
    got = {r["doc_id"]: r["text"] for r in cleaned(spark, [(i, t, "x") for i, t in enumerate(texts)])}
    assert got == dict(enumerate(texts)) | {1: "own\n\nend", 6: "z"}


def test_odd_rows(spark):
    a, b, c, d, *_ = LONG
    rows = [(1, None, None), (2, "", None), (None, f"{a}\n{b}\n\n", None), (3, "\n\n\n\n", "x"), (4, "\n\n\n\n", "x"),
            (5, "one line", "x"), (6, "one line", "x"), (7, f"{c}\n{d}", "x"), (7, f"{c}\n{d}", "x"), (8, f"{c}\n{d}", "x")]
    got = cleaned(spark, rows)
    assert len(got) == len(rows)
    texts = {r["doc_id"]: r["text"] for r in got}
    assert texts == {1: None, 2: "", None: f"{a}\n{b}\n\n", 3: "\n\n\n\n", 4: "\n\n\n\n", 5: "one line", 6: "one line",
                     7: f"{c}\n{d}", 8: ""}
    assert [r["text"] for r in got if r["doc_id"] == 7] == [f"{c}\n{d}"] * 2
    assert cleaned(spark, []) == []


def test_equals_removal_of_every_repeated_passage(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice([rng.choice(LONG), "}", f"own {i} {rng.random()}"]) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    first, expected = {}, {}
    for i, text in rows:
        lines = text.split("\n")
        for k, pair in enumerate(zip(lines, lines[1:])):
            if len(" ".join(pair).split()) >= 12:
                first.setdefault(pair, (i, k))
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if pair in first and first[pair] != (i, k) and not (first[pair][0] == i and k <= first[pair][1] + 1):
                gone |= {k, k + 1}
        expected[i] = gone
    got = {r["doc_id"]: r for r in cleaned(spark, [(*r, "x") for r in rows])}
    for i, text in rows:  # chunks may remove more: short lines between those of a repeated passage
        kept = [line for k, line in enumerate(text.split("\n")) if k not in expected[i]]
        assert got[i]["removed"] >= len(expected[i])
        after = iter(kept)
        assert all(line in after for line in (got[i]["text"].split("\n") if got[i]["removed"] < len(text.split("\n")) else []))
