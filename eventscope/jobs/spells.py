"""Holding-spell jobs over a folder of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators import spells as sp
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import read_table


def _inputs(spark, base):
    events = read_table(spark, base, "deal_events")
    snaps = read_table(spark, base, "holder_snapshots")
    listings = read_table(spark, base, "listings", ["stock_code", "ipo_date"])
    registry = read_table(spark, base, "investor_registry",
                          ["row_ord", "holder", "investor_type", "nature"])
    return events, snaps, listings, registry


def _persisted_spells(spark, base) -> DataFrame:
    """Compute spells, persist the event -> investor -> dates map as a nested
    table, and continue from the reloaded table (the stage boundary)."""
    events, snaps, listings, registry = _inputs(spark, base)
    spells = sp.holding_spells(events, snaps, listings, registry)
    stored = save_table(spark, sp.history_map(spells), "spell_history")
    return sp.spells_from_history(stored)


def listing_quarters(spark: SparkSession, base: str) -> DataFrame:
    return sp.listing_quarters(read_table(spark, base, "listings"))


def snapshot_holders(spark: SparkSession, base: str) -> DataFrame:
    return sp.snapshot_holders(read_table(spark, base, "holder_snapshots"))


def events_with_investor(spark: SparkSession, base: str) -> DataFrame:
    events, snaps, _, registry = _inputs(spark, base)
    return sp.events_with_investor(events, snaps, registry)


def quarter_calendar(spark: SparkSession, base: str) -> DataFrame:
    events, _, listings, _ = _inputs(spark, base)
    return sp.quarter_calendar(events, listings)


def holder_history(spark: SparkSession, base: str) -> DataFrame:
    return sp.holder_history(*_inputs(spark, base))


def holding_spells(spark: SparkSession, base: str) -> DataFrame:
    return _persisted_spells(spark, base).select(
        "event_id", "holder", "start", "end", "dates", "n_quarters", "b_ipo")


def rank_spells(spark: SparkSession, base: str) -> DataFrame:
    return sp.rank_spells(_persisted_spells(spark, base)).select(
        "event_id", "holder", "rank", "start", "end")


def pivot_spells(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return sp.pivot_spells(sp.rank_spells(_persisted_spells(spark, base)), n)


def drop_empty_columns(spark: SparkSession, base: str) -> DataFrame:
    wide = save_table(spark, pivot_spells(spark, base), "spell_table")
    return sp.drop_empty_columns(wide)


def current_spells(spark: SparkSession, base: str) -> DataFrame:
    events = read_table(spark, base, "deal_events")
    top = read_table(spark, base, "top_holders")
    return sp.current_spells(events, top, _persisted_spells(spark, base))


def tenure_table(spark: SparkSession, base: str) -> DataFrame:
    """Spell counts and tenure per event; history persisted, table written."""
    events, _, listings, _ = _inputs(spark, base)
    top = read_table(spark, base, "top_holders")
    spells = _persisted_spells(spark, base)
    current = sp.current_spells(events, top, spells)
    table = sp.tenure_table(events, listings, spells, current)
    return save_table(spark, table, "tenure_table")


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    """Check events; write clean ones and a quarantine table with reasons."""
    events, _, listings, _ = _inputs(spark, base)
    checked = save_table(spark, sp.validate_events(events, listings),
                         "event_checks")
    save_table(spark, checked.filter("valid").drop("valid", "reason"),
               "valid_events")
    save_table(spark, checked.filter(~F.col("valid")).drop("valid"),
               "quarantined_events")
    return checked.select("event_id", "valid", "reason")


def investor_footprint(spark: SparkSession, base: str) -> DataFrame:
    _, snaps, _, registry = _inputs(spark, base)
    return sp.investor_footprint(snaps, registry)
