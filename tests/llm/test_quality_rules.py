"""Quality rules against plain counts, and the vote model on texts made up for the test."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm import quality_rules as q


@given(st.text("ab \n\t| ", max_size=60))
@settings(max_examples=300, deadline=None)
def test_counts_equal_plain_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    got = dict(zip(q.MEASURES, q.measure(text)))
    assert got["n_words"] == len(words)
    assert got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
    assert got["n_dup_lines"] == copies
    assert got["n_repeat_words"] == len(covered)


def prose(i):
    return " ".join(f"the w{i}x{k} of and thing{k * i % 97}" for k in range(30)) + "."


def test_junk_goes_and_prose_stays(spark):
    rows = [(i, prose(i), "x") for i in range(60)]
    rows += [(100 + i, " ".join(f"w{i * k}### buy|now***" for k in range(40)), "x") for i in range(12)]
    rows += [(200 + i, "CLICK HERE NOW!! " * 40, "x") for i in range(6)]
    rows += [(80 + i, " ".join(f"слово{i * k} стоит{k} между" for k in range(30)) + ".", "x") for i in range(4)]  # none of the listed languages
    rows += [(300, None, "x"), (301, "", None), (None, prose(7), "x"), (1, prose(1), "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, m string")
    got = {r["doc_id"]: r for r in q.judge_documents(documents).collect()}
    assert all(got[i]["kept"] for i in [*range(60), *range(80, 84)]) and got[None]["kept"]
    assert not any(r["kept"] for i, r in got.items() if i is not None and i >= 100)
    kept = q.keep_good(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted([*range(60), *range(80, 84), 1])
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert q.judge_documents(empty).count() == 0
    assert q.keep_good(empty).count() == 0


def test_one_common_fault_does_not_hide_another():
    """Two rules agree on one kind of junk; more texts fail a third rule alone."""
    votes = {(1, 1, 1): 17_000, (-1, -1, 1): 1_300, (1, 1, -1): 2_000, (-1, 1, 1): 50}
    prior, weights = q.estimate(votes, 3)
    odds = {v: prior + sum(w[x > 0] for x, w in zip(v, weights)) for v in votes}
    assert odds[1, 1, 1] > 0 > odds[-1, -1, 1] and odds[1, 1, -1] >= 0 and odds[-1, 1, 1] >= 0
