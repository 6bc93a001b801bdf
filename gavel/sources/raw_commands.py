"""Reading bid commands from a log of JSON texts, damaged ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.schemas import BID_COMMANDS

#: A number with a fraction is no id, and money has whole cents: both are read wider first, to see what would be lost.
WIDE = "decimal(38,10)"


def parse_commands(records: DataFrame) -> DataFrame:
    """The typed columns of each record (seq, text), with ``damage`` and the text.

    NOT_JSON is a text that isn't one complete JSON object, BAD_FIELD one with a field that its column can't hold. The other
    columns of damaged records are null. Unknown fields are ignored, absent ones null. Works on batches and streams alike."""
    # The parser ignores what follows a value. Only one whole value fits both into a list and into an object.
    rows = records.withColumn("v", F.try_parse_json(F.concat(F.lit('{"r":'), "text", F.lit("}"))))
    rows = rows.withColumn("list", F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]"))))
    is_object = F.coalesce(F.schema_of_variant("list").startswith("ARRAY<OBJECT"), F.lit(False))
    whole = F.col("v").isNotNull() & is_object & F.try_variant_get("list", "$[1]", "variant").isNull()
    # One call reads all fields: each call costs far more than a field.
    fields = [f for f in BID_COMMANDS.fields if f.name != "seq"]
    numbers = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.DecimalType))]
    typed = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in fields)
    wide = ",".join(f"{name}:{WIDE}" for name in numbers)
    read = rows.select("seq", "text", "v", whole.alias("whole"), F.try_variant_get("v", "$.r", f"struct<{typed}>").alias("c"),
                       F.try_variant_get("v", "$.r", f"struct<{wide}>").alias("wide"))
    bad = F.lit(False)
    for f in fields:
        bad = bad | (F.col("c")[f.name].isNull() & F.try_variant_get("v", f"$.r.{f.name}", "string").isNotNull())
    for name in numbers:
        bad = bad | F.coalesce(F.col("wide")[name] != F.col("c")[name], F.lit(False))
    read = read.select("seq", "c", F.when(~F.col("whole"), "NOT_JSON").when(bad, "BAD_FIELD").alias("damage"), "text")
    kept = [F.when(F.col("damage").isNull(), F.col("c")[f.name]).alias(f.name) for f in fields]
    return read.select("seq", *kept, "damage", "text")


def ingest_raw_commands(records: DataFrame, quarantine: str) -> DataFrame:
    """One row for each seq; damaged records are also written to the folder ``quarantine`` with their text.

    Texts are parsed once, into a folder beside it, from which both are read."""
    spark = records.sparkSession
    # Parsing takes far longer than its bytes suggest, so small partitions must not be merged before it.
    dealt = records.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "seq")
    rows = parse_commands(dealt.groupBy("seq").agg(F.min("text").alias("text")))
    rows.withColumn("text", F.when(F.col("damage").isNotNull(), F.col("text"))).write.parquet(f"{quarantine}-parsed")
    rows = spark.read.schema(rows.schema).parquet(f"{quarantine}-parsed")
    rows.where("damage is not null").select("seq", "damage", "text").write.parquet(quarantine)
    return rows.drop("text")
