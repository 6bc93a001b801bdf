"""Words tell bad and toxic texts; sites tip the scales as far as their documents allow. All rows are made up."""

import random

from pyspark.sql import functions as F

from gavel.llm import site_quality as s


def test_classes(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice(["river", "stone", "house", "walk", "green", "old", "and", "the"]) + str(rng.randrange(9)) for _ in range(40))
    rows, labels = [], []
    for i in range(600):
        bad, toxic = i % 6 == 0, i % 7 == 0
        text = plain() + " buynow" * 3 * bad + " nastyword" * toxic
        rows.append((i, text, "h1" if i % 5 else "h2", "p"))
        if i < 400:
            labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", "new", "p"), (None, plain(), "h1", None), (5, rows[5][1], "h1", "p")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, bad string, site_bad string")
    known = spark.createDataFrame([*labels, labels[0], (None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    found = s.classify(documents, known, F.col("bad"), F.col("site_bad")).collect()
    assert len(found) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[i] == (i % 6 != 0 and i % 7 != 0) for i in range(600))
    assert kept[None]
    assert s.classify(documents.limit(0), known, F.col("bad"), F.col("site_bad")).count() == 0


def test_sparse_sites_are_drawn_to_the_level_above(spark):
    sites = spark.createDataFrame([("a", 1000, 900.0, 0.5), ("b", 1000, 100.0, 0.5), ("c", 1, 1.0, 0.5)], "site string, n long, bad double, bad_above double")
    share = {r["site"]: r["p"] for r in sites.select("site", s.shrunk(sites, "bad").alias("p")).collect()}
    assert abs(share["a"] - 0.9) < 0.01 and abs(share["b"] - 0.1) < 0.01 and 0.5 < share["c"] < 0.85
