"""The stages on a small corpus made up for the test."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    prose = lambda i: "\n".join(" ".join(f"the w{i}x{k}x{j} of and" for k in range(8)) + "." for j in range(6))
    rows = [(i, prose(i), "en", "s", 0) for i in range(30)]
    item = " ".join(f"question{k}" for k in range(20))
    rows += [(100, prose(3).replace("\n", " ") + " end", "en", "s", 0), (101, prose(50) + item, "en", "s", 0), (102, "BUY NOW!! " * 60, "en", "s", 0),
             (103, None, None, None, None), (None, prose(60), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {*range(30), None}
