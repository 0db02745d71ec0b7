"""Latest fetch state per URL, maintained incrementally from the fetch log.

Ordering rules: the latest ``fetched_at`` wins, and on equal times the
larger status; a late row with an older time never replaces a newer state.
Both follow from keeping ``max(struct(fetched_at, status))``, which is
order-independent, so any batching gives the batch result.  Times without a
zone are read as session-zone timestamps, as everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.streaming.keyed_state import (
    read_stream, stream_folder, update_state)


def fetch_state(log: DataFrame) -> DataFrame:
    """The aggregate itself; works on a batch or a streaming DataFrame."""
    ok = F.col("status") == 200
    return log.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.struct("fetched_at", "status")).alias("_last"),
        F.max(ok).alias("ever_ok"),
        F.max(ok & F.col("content").isNotNull()).alias("has_content"),
    ).select("url", "n_fetches",
             F.col("_last.fetched_at").alias("last_fetched_at"),
             F.col("_last.status").cast("int").alias("last_status"),
             "ever_ok", "has_content")


def run_fetch_state(spark: SparkSession, source_dir: str,
                    file_glob: str = "*.parquet",
                    files_per_batch: int = 100,
                    folder: str | None = None) -> str:
    """Process every file available now, then stop; returns the folder.

    ``source_dir`` is the log table: a folder of part files or a single file.

    Calling it again later picks up only files that arrived in between.
    """
    folder = folder or stream_folder(spark, f"{source_dir}/{file_glob}",
                                     "fetch_state")
    log = read_stream(spark, source_dir, file_glob, files_per_batch).select(
        "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        "status", "content")
    update_state(spark, fetch_state(log), "url", folder)
    return folder
