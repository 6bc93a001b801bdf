"""Column helpers and row numbering against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import hmac
import random
import unicodedata
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.functions import payment
from gavel.operators.positions import number_rows

SECRET = "TESTSECRET4HMAC0000000000000000ZZ"


def _tokens(text: str) -> list[str]:
    t = text.replace("đ", "d").replace("Đ", "d")
    t = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)).lower()
    out, cur = set(), ""
    for ch in t:
        if ch.isalpha() or ch.isdigit():
            cur += ch
        else:
            if cur:
                out.add(cur)
            cur = ""
    if cur:
        out.add(cur)
    return sorted(out)


def _canonical(qs: str) -> str:
    pairs = []
    for part in qs.split("&"):
        if not part:
            continue
        k, _, v = part.partition("=")
        pairs.append((unquote_plus(k), unquote_plus(v)))
    pairs = sorted(p for p in pairs if p[0] not in ("vnp_SecureHash", "vnp_SecureHashType"))
    return "&".join(f"{k}={quote_plus(v, safe='-_.!~*()' + chr(39))}" for k, v in pairs)


def test_canonical_query_and_hmac(spark):
    # made-up callback parameters for the test
    qs = [
        "vnp_TxnRef=12&vnp_Amount=100&vnp_OrderInfo=Thanh+to%C3%A1n+%2312+(x)!&vnp_SecureHash=abc",
        "b=2&a=1&c=hello%20world%7E*&vnp_SecureHashType=SHA512",
        "k&z=%E2%82%AC",
    ]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    pairs = payment.parse_query(F.col("q"))
    data = payment.join_pairs(payment.canonical_pairs(pairs))
    rows = df.select(data.alias("d"), payment.hmac_sha512_hex(data, SECRET).alias("h")).collect()
    for q, r in zip(qs, rows):
        want = _canonical(q)
        assert r["d"] == want
        assert r["h"] == hmac.new(SECRET.encode(), want.encode(), hashlib.sha512).hexdigest()


def test_number_rows_matches_window(spark):
    rng = random.Random(7)
    # one hot group holding a third of the rows, many small ones, null keys and tied order values
    rows = [(1 if i % 3 == 0 else rng.choice([None, 2, 3, 4, 5, 6]), rng.randrange(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, v int, id bigint")
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = number_rows(df, ["g"], order, num_partitions=7)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=lambda t: t[2]) == sorted(map(tuple, want.collect()), key=lambda t: t[2])
    got_all = number_rows(df, [], order, num_partitions=5)
    want_all = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got_all.collect()), key=lambda t: t[2]) == sorted(
        map(tuple, want_all.collect()), key=lambda t: t[2])
