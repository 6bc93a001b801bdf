"""Tables that jobs leave for others: one folder for each table and run.

A run's table appears as a whole or not at all, and is never changed: a job that
runs again under the same key finds its table there and leaves it. Changed input
needs a new key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from gavel.session import new_output_dir


def save_table(rows: DataFrame, name: str, run: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes ``rows`` to ``<folder>/<name>/<run>`` and reads them back.

    Without a folder, the table goes to a new one under the session's checkpoint folder."""
    spark = rows.sparkSession
    if folder is None:
        place = new_output_dir(spark, name)
        rows.write.parquet(place)
        return spark.read.schema(rows.schema).parquet(place)
    if not run:
        raise ValueError("a table in a given folder needs the key of its run")
    place, draft = os.path.join(folder, name, run), os.path.join(folder, name, f"_draft-{uuid.uuid4().hex}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(place)):
        rows.write.parquet(draft)
        if files.exists(path(place)) or not files.rename(path(draft), path(place)):
            files.delete(path(draft), True)  # another run was first
    return spark.read.schema(rows.schema).parquet(place)
