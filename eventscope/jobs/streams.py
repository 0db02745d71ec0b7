"""Streaming jobs over the study's fetch log and holder lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.sources.tables import read_table, table_path
from eventscope.streaming.fetch_log import run_fetch_state
from eventscope.streaming.keyed_state import current_state
from eventscope.streaming.positions import run_positions


def fetch_log_stream(spark: SparkSession, base: str) -> DataFrame:
    """Latest fetch state per URL, brought up to date from the log stream."""
    folder = run_fetch_state(spark, table_path(base, "web_fetches"))
    return current_state(spark, folder)


def pe_position_stream(spark: SparkSession, base: str) -> DataFrame:
    """PE investors' positions, brought up to date from the holder lists."""
    return run_positions(spark, table_path(base, "holder_snapshots"),
                         read_table(spark, base, "investor_registry"))
