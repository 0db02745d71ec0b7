"""Each PE investor's position in each firm, from holder lists as a stream.

The state of a firm is the date of its newest list and the dates at which each
PE investor stood in one: at most ten names a quarter.  All that is reported
follows from these sets, so lists may come in any order and batching, and rows
that are delivered twice change nothing.  A newer list without a name closes
its position; a late list can only move the entry back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.columns import split_holders
from eventscope.operators.ownership import pe_registry
from eventscope.streaming.keyed_state import (
    current_state, read_stream, stream_folder, update_state)


def firm_sightings(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Newest list and PE sightings per firm; takes a batch or a stream."""
    names = pe_registry(registry).select("holder", F.lit(True).alias("is_pe"))
    lists = snapshots.filter(F.col("holder_names").isNotNull()).select(
        "stock_code", "snapshot_date",
        F.explode_outer(split_holders("holder_names")).alias("holder"))
    return lists.join(names, "holder", "left").groupBy("stock_code").agg(
        F.max("snapshot_date").alias("latest"),
        F.collect_set(F.when(F.col("is_pe"), F.struct(
            "holder", "snapshot_date"))).alias("seen"))


def positions(sightings: DataFrame) -> DataFrame:
    """One row per firm and PE investor: entry, last sighting, still held."""
    return sightings.select("stock_code", "latest", F.explode("seen").alias(
        "s")).groupBy("stock_code", "s.holder").agg(
        F.min("s.snapshot_date").alias("entered"),
        F.max("s.snapshot_date").alias("last_seen"),
        F.count("*").alias("n_quarters"),
        F.max("latest").alias("latest")).select(
        "stock_code", "holder", "entered", "last_seen", "n_quarters",
        (F.col("last_seen") == F.col("latest")).alias("still_held"))


def run_positions(spark: SparkSession, source: str, registry: DataFrame,
                  files_per_batch: int = 100, folder: str | None = None
                  ) -> DataFrame:
    """Read the lists that arrived since the last run; return all positions."""
    folder = folder or stream_folder(spark, source, "positions")
    lists = read_stream(spark, source, files_per_batch=files_per_batch)
    update_state(spark, firm_sightings(lists, registry), "stock_code", folder)
    return positions(current_state(spark, folder))
