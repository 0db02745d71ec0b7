"""Holding spells: the hand-worked case and DuckDB over the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from eventscope.jobs import spells as jobs
from eventscope.operators import spells as sp
from tests.conftest import assert_same, duck

D = dt.date


def _case(spark, report_list="B;A;X"):
    events = spark.createDataFrame(
        [(1, "000001", D(2019, 12, 31), D(2019, 8, 15), D(2019, 11, 30))],
        "event_id long, stock_code string, report_date date, "
        "first_disclosure date, latest_disclosure date")
    listings = spark.createDataFrame([("000001", D(2018, 5, 10))],
                                     "stock_code string, ipo_date date")
    registry = spark.createDataFrame(
        [(0, "A", "PE", "国有"), (1, "B", "VC", "非国有"),
         (2, "C", "战略投资者", "国有")],
        "row_ord long, holder string, investor_type string, nature string")
    snaps = spark.createDataFrame([
        ("000001", D(2018, 6, 30), "A;X"),
        ("000001", D(2018, 9, 30), "C;X"),
        ("000001", D(2018, 12, 31), "X;C"),
        ("000001", D(2018, 12, 31), "X;C"),  # an exact copy
        ("000001", D(2019, 3, 31), None),
        ("000001", D(2019, 6, 30), "X;;"),
        ("000001", D(2019, 9, 30), "B;X"),
        ("000001", D(2019, 12, 31), report_list),
        ("000001", D(2020, 3, 31), "A;B;C"),  # after the report date
    ], "stock_code string, snapshot_date date, holder_names string")
    cols = ["event_id long", "t int"]
    for i in range(1, 11):
        cols += [f"holder_{i} string", f"stake_{i} double"]
    row = [1, 0, "A", 5.0, "B", 4.0, "X", 1.0] + [None] * 14
    top = spark.createDataFrame([tuple(row)], ", ".join(cols))
    return events, snaps, listings, registry, top


def test_spells_and_tenure_hand_case(spark):
    events, snaps, listings, registry, top = _case(spark)
    spells = sp.holding_spells(events, snaps, listings, registry)
    got = {r.holder: r for r in sp.rank_spells(spells).collect()}
    assert set(got) == {"A", "B", "C"}
    assert (got["B"].rank, got["B"].start, got["B"].b_ipo) == (
        1, D(2019, 9, 30), 0)
    assert (got["A"].rank, got["A"].start, got["A"].end, got["A"].b_ipo) == (
        2, D(2018, 6, 30), D(2019, 12, 31), 1)
    assert got["A"].dates == [D(2018, 6, 30), D(2019, 12, 31)]
    assert (got["C"].rank, got["C"].end) == (3, D(2018, 12, 31))
    current = sp.current_spells(events, top, spells)
    assert [r.holder for r in current.collect()] == ["A"]
    t = sp.tenure_table(events, listings, spells, current).first()
    assert (t.ipo_date, t.hist_pe_num, t.b_ipo_num, t.first_entry) == (
        D(2018, 6, 30), 3, 1, D(2018, 6, 30))
    assert abs(t.pe_time - 518 / 365) < 1e-12
    assert abs(t.mean_years - 518 / 365) < 1e-12


def test_gate_failure_gives_zero_counts(spark):
    events, snaps, listings, registry, top = _case(spark, report_list="X")
    spells = sp.holding_spells(events, snaps, listings, registry)
    assert spells.count() == 0
    current = sp.current_spells(events, top, spells)
    t = sp.tenure_table(events, listings, spells, current).first()
    assert (t.hist_pe_num, t.b_ipo_num, t.first_entry, t.pe_time) == (
        0, 0, None, None)


def test_history_round_trip_keeps_rows(spark):
    events, snaps, listings, registry, _ = _case(spark)
    spells = sp.holding_spells(events, snaps, listings, registry)
    back = sp.spells_from_history(sp.history_map(spells))
    cols = ["event_id", "holder", "start", "end", "dates", "n_quarters",
            "b_ipo", "end_position"]
    assert sorted(map(tuple, spells.select(cols).collect())) == sorted(
        map(tuple, back.select(cols).collect()))


def test_quarter_calendar_bounds(spark):
    events, _, listings, _, _ = _case(spark)
    qs = [r.quarter_end for r in
          sp.quarter_calendar(events, listings).orderBy("quarter_end").collect()]
    assert qs[0] == D(2018, 6, 30) and qs[-1] == D(2019, 12, 31)
    assert len(qs) == 7


def test_drop_empty_columns_keeps_key(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)],
                               "event_id long, x string, y string")
    assert sp.drop_empty_columns(df).columns == ["event_id", "y"]


@pytest.mark.parametrize("job,sql", [
    (jobs.listing_quarters, sp.LISTING_QUARTERS_SQL),
    (jobs.snapshot_holders, sp.SNAPSHOT_HOLDERS_SQL),
    (jobs.events_with_investor, sp.EVENTS_WITH_INVESTOR_SQL),
    (jobs.quarter_calendar, sp.QUARTER_CALENDAR_SQL),
    (jobs.holder_history, sp.HOLDER_HISTORY_SQL),
    (jobs.holding_spells, sp.HOLDING_SPELLS_SQL),
    (jobs.rank_spells, sp.RANK_SPELLS_SQL),
    (jobs.pivot_spells, sp.PIVOT_SPELLS_SQL),
    (jobs.current_spells, sp.CURRENT_SPELLS_SQL),
    (jobs.tenure_table, sp.TENURE_TABLE_SQL),
    (jobs.validate_events, sp.VALIDATE_EVENTS_RESULT_SQL),
    (jobs.investor_footprint, sp.INVESTOR_FOOTPRINT_SQL),
])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), duck(base, sql))
