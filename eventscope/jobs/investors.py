"""Jobs on PE investors across firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.operators import investors as inv
from eventscope.plans.presets import LONG_RUN_OUTCOMES
from eventscope.sources.tables import read_table


def _lists(spark, base):
    return (read_table(spark, base, "holder_snapshots"),
            read_table(spark, base, "investor_registry",
                       ["row_ord", "holder", "investor_type", "nature"]))


def pe_exit_survival(spark: SparkSession, base: str) -> DataFrame:
    """Share of PE stakes that outlast each number of quarters after a deal,
    for state-owned and other investors, counting stakes still open."""
    stakes = inv.stakes(read_table(spark, base, "deal_events"),
                        *_lists(spark, base))
    return inv.product_limit(stakes, "state", "quarters", "ended")


def coinvestor_network(spark: SparkSession, base: str) -> DataFrame:
    """Which PE investors hold the same firms together, how often and when."""
    return inv.joint_holdings(*_lists(spark, base))


def missed_investor_names(spark: SparkSession, base: str) -> DataFrame:
    """Holders that miss the registry only through blanks, case or width."""
    return inv.missed_names(*_lists(spark, base))


def investor_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Long-run performance of the deals that each PE investor stands behind."""
    return inv.track_record(
        read_table(spark, base, "top_holders"),
        read_table(spark, base, "investor_registry",
                   ["row_ord", "holder", "investor_type", "nature"]),
        read_table(spark, base, "study_sample",
                   ["event_id", *LONG_RUN_OUTCOMES]), LONG_RUN_OUTCOMES)
