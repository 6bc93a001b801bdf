"""Bid-resolution jobs over the command log.

The command log is resolved up to ``LOG_END_AS_OF``; the fold output is
written once under the session's checkpoint folder and read back by each
view, so a job never recomputes the fold and its lineage is cut.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import bidding
from gavel.session import LOG_END_AS_OF, SNAPSHOT_AS_OF, new_output_dir
from gavel.sources.tables import load_tables


def resolution(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> bidding.Resolution:
    t = load_tables(spark, location)
    return bidding.resolve(
        t.products, t.bids, t.bid_commands, as_of, materialize_to=new_output_dir(spark, "resolution")
    )


def resolve_bids(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Each distinct command's outcome and the auction state after it."""
    return bidding.resolve_bids_view(resolution(spark, location, as_of))


def bid_ledger(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """The ledger after the log, written as a table partitioned by day.

    Rows are brought together by day before the write, and busy days are split
    across tasks, so there are few files per day. Entries derive from bid ids and command seqs, so a
    rerun writes the same entries."""
    from pyspark.sql import functions as F

    res = resolution(spark, location, as_of)
    ledger = res.ledger()
    out = new_output_dir(spark, "bid_ledger")
    (
        ledger.withColumn("day", F.to_date("time"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(out)
    )
    return spark.read.parquet(out).select(*ledger.columns)


def auction_state(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Per auction, the settled state after the log, written as a new snapshot table."""
    res = resolution(spark, location, as_of)
    out = new_output_dir(spark, "auction_state")
    res.states(as_of, settle=True).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def auction_updates(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Live-update messages, one per accepted bid or buy-now."""
    return bidding.auction_updates(resolution(spark, location, as_of))


def outcome_counts(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """Cross-check counts of a resolution run."""
    return bidding.outcome_counts(resolution(spark, location, as_of), as_of)


def hot_auctions_leaderboard(spark: SparkSession, location: str, as_of: datetime = LOG_END_AS_OF) -> DataFrame:
    """The five live auctions with the most ledger rows after the log."""
    t = load_tables(spark, location)
    res = resolution(spark, location, as_of)
    return bidding.hot_auctions(res, t.products, t.users)


def settle_auctions(spark: SparkSession, location: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Close overdue auctions of the snapshot; writes the settled snapshot as a new table."""
    t = load_tables(spark, location)
    out = new_output_dir(spark, "settled_products")
    t.products.withColumn("status", bidding.settled_status(as_of)).write.parquet(out)
    return bidding.settle_auctions(t.products, as_of)


def apply_bans(spark: SparkSession, location: str) -> DataFrame:
    """Apply the log's seller bans to the bid snapshot and reprice affected auctions."""
    t = load_tables(spark, location)
    bans = bidding.seller_bans(t.bid_commands, t.products)
    return bidding.apply_bans(t.products, t.bids, bans)


def ingest_bid_commands(spark: SparkSession, location: str) -> DataFrame:
    """Typed, de-duplicated and labelled command log; invalid commands go to a
    quarantine table and valid ones to a typed table."""
    from pyspark.sql import functions as F

    from gavel.sources.commands import label_commands

    labelled = label_commands(load_tables(spark, location).bid_commands)
    out = new_output_dir(spark, "commands")
    labelled.write.mode("overwrite").parquet(out + "/labelled")
    result = spark.read.parquet(out + "/labelled")
    result.where(~F.col("valid")).write.mode("overwrite").parquet(out + "/quarantine")
    result.where(F.col("valid")).drop("valid", "reason").write.mode("overwrite").parquet(out + "/valid")
    return result
