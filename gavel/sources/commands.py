"""Ingestion of the bid command log: typed read, de-duplication of
redelivered copies, and validity labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMAND_KINDS = ("BID", "BUY_NOW", "BAN")


def label_commands(commands: DataFrame) -> DataFrame:
    """One row per distinct seq with ``valid`` and the first failing ``reason``.

    Copies of a command are identical rows sharing its seq, so keeping any one
    of them is exact. The command's free-text ``reason`` (of a ban) is returned
    as ``reason_text``."""
    c = commands.dropDuplicates(["seq"]).withColumnRenamed("reason", "reason_text")
    bid = F.col("kind") == "BID"
    ban = F.col("kind") == "BAN"
    reason = (
        F.when(F.col("kind").isNull() | ~F.col("kind").isin(*COMMAND_KINDS), F.lit("UNKNOWN_KIND"))
        .when(bid & F.col("amount").isNull(), F.lit("MISSING_AMOUNT"))
        .when(bid & (F.col("is_auto_bid") == F.lit(True)) & F.col("max_amount").isNull(), F.lit("MISSING_CEILING"))
        .when(bid & (F.col("amount") <= 0), F.lit("NON_POSITIVE_AMOUNT"))
        .when(ban & F.col("target_user_id").isNull(), F.lit("MISSING_TARGET"))
        .when(ban & (F.col("reason_text").isNull() | F.col("reason_text").rlike(r"^(?U)\s*$")), F.lit("BLANK_REASON"))
    )
    return c.select(
        "seq", "ts", "received_at", "product_id", "kind", "user_id", "amount", "is_auto_bid", "max_amount",
        "target_user_id", "reason_text", "client_ip", reason.isNull().alias("valid"), reason.alias("reason"),
    )
