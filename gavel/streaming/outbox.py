"""The notification outbox over a stream of raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import notifications


def deduplicated(messages: DataFrame) -> DataFrame:
    """Messages with redelivered copies removed across micro-batches.

    The set of seen msg_ids lives in the checkpointed state store, so a copy
    arriving in a later batch, or after a restart, is still dropped."""
    return messages.dropDuplicates(["msg_id"])


def outbox_of_batch(batch: DataFrame) -> DataFrame:
    return notifications.outbox(notifications.decode(batch))


def dead_letters_of_batch(batch: DataFrame) -> DataFrame:
    d = notifications.decode(batch)
    return d.where(F.col("dead_letter").isNotNull()).select("msg_id", "ts", "type", "dead_letter")
