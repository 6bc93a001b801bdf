"""Raw command records, damaged in ways made up for the test."""

from datetime import datetime, timezone
from decimal import Decimal

from gavel.sources.raw_commands import ingest_raw_commands, parse_commands

SOUND = '{"ts":"2026-11-02T03:04:05.678901Z","product_id":7,"kind":"BID","amount":1234567890123.45,"is_auto_bid":true,"note":[1]}'
TEXTS = {
    1: (SOUND, None), 2: (SOUND[:-1], "NOT_JSON"), 3: ('{"amount":"n/a"}', "BAD_FIELD"),
    4: ("[1]", "NOT_JSON"), 5: ("", "NOT_JSON"), 6: (None, "NOT_JSON"), 7: ('{"product_id":1.5}', "BAD_FIELD"), 8: ('{"amount":1.005}', "BAD_FIELD"),
    9: ("{}", None), 10: ('{"ts":"yesterday"}', "BAD_FIELD"), 11: ('{"amount":null,"user_id":3}', None), 12: ('{"a":1} x', "NOT_JSON"),
    13: ('{"a":1}{"b":2}', "NOT_JSON"), 14: ('{"a":1},{"b":2}', "NOT_JSON"), 15: ('{"a":1}] {"b":2}', "NOT_JSON"), 16: ("7", "NOT_JSON"),
}


def test_records(spark, tmp_path):
    records = spark.createDataFrame([(i, t) for i, (t, _) in TEXTS.items()] + [(1, SOUND)], "seq long, text string")
    found = {r["seq"]: r for r in ingest_raw_commands(records, str(tmp_path / "bad")).collect()}
    assert {i: r["damage"] for i, r in found.items()} == {i: d for i, (_, d) in TEXTS.items()}
    assert found[1]["amount"] == Decimal("1234567890123.45") and found[1]["product_id"] == 7 and found[1]["is_auto_bid"] is True
    assert found[1]["ts"].astimezone(timezone.utc) == datetime(2026, 11, 2, 3, 4, 5, 678901, timezone.utc)
    assert all(v is None for i in (2, 3, 7) for c, v in found[i].asDict().items() if c not in ("seq", "damage"))
    aside = {r["seq"]: r["text"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert aside == {i: t for i, (t, d) in TEXTS.items() if d}


def test_stream_gives_the_same_rows(spark, tmp_path):
    records = spark.createDataFrame([(i, t) for i, (t, _) in TEXTS.items()], "seq long, text string")
    records.write.parquet(str(tmp_path / "log"))
    stream = parse_commands(spark.readStream.schema(records.schema).parquet(str(tmp_path / "log")))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
    assert query.awaitTermination(60)
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "out")).collect())) == sorted(map(str, parse_commands(records).collect()))


def test_texts_are_parsed_once(spark, tmp_path):
    records = spark.createDataFrame([(i, t) for i, (t, _) in TEXTS.items()], "seq long, text string")
    files = ingest_raw_commands(records, str(tmp_path / "bad")).inputFiles()
    assert files and all("/bad-parsed/" in f for f in files)  # what is returned reads the parsed rows
