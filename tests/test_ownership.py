"""Ownership matching against hand-made rows and DuckDB over the tables."""

from __future__ import annotations

import pytest

from eventscope.jobs import ownership as jobs
from eventscope.operators import ownership as own
from tests.conftest import assert_same, duck

REG_SCHEMA = "row_ord long, holder string, investor_type string, nature string"


def _registry(spark):
    return spark.createDataFrame([
        (0, "A", "PE", "国有"), (1, "B", "VC", "非国有"),
        (2, "C", "战略投资者", "国有"), (3, "D", "其他", "国有"),
        # a repeated name keeps its first entry; a NULL name never matches
        (4, "A", "其他", "非国有"), (5, None, "PE", "国有"),
        (6, "E ", "PE", None)], REG_SCHEMA)


def _top(spark, rows):
    cols = ["event_id long", "t int"]
    for i in range(1, 11):
        cols += [f"holder_{i} string", f"stake_{i} double"]
    full = []
    for eid, t, pairs in rows:
        vals = [eid, t]
        for i in range(10):
            h, s = pairs[i] if i < len(pairs) else (None, None)
            vals += [h, s]
        full.append(tuple(vals))
    return spark.createDataFrame(full, ", ".join(cols))


def test_pe_registry_first_entry_and_state(spark):
    got = {r.holder: r for r in own.pe_registry(_registry(spark)).collect()}
    assert set(got) == {"A", "B", "C", "E "}
    assert got["A"].row_ord == 0 and got["A"].state is True
    assert got["E "].state is False


def test_ownership_metrics_hand_cases(spark):
    top = _top(spark, [
        (1, 0, [("D", 20.0), ("X", 15.0), ("A", 10.0), ("B", 5.0)]),
        (2, 0, [("D", 30.0), ("X", 10.0)]),
        (3, 0, [("X", 10.0), ("A", 0.0)]),
        (4, 0, [("X", 6.0), ("C", 4.0), ("A", None)]),
        (4, 0, [("X", 6.0), ("C", 4.0), ("A", None)]),  # an exact copy
        (5, 0, [("E", 5.0), (None, None)]),  # 'E' is not 'E '
        (6, 0, [(None, None)]),
    ])
    got = {r.event_id: r for r in
           own.ownership_metrics(top, _registry(spark)).collect()}
    assert len(got) == 6
    r = got[1]
    assert (r.pe_num, r.pe_ratio, r.state_num, r.state_ratio) == (2, 15, 1, 10)
    assert r.state_over_pe_num == 0.5
    assert abs(r.state_over_pe_ratio - 2 / 3) < 1e-12
    assert abs(r.pe_over_ten_ratio - 0.3) < 1e-12
    r = got[2]
    assert (r.pe_num, r.state_over_pe_num, r.state_over_pe_ratio,
            r.pe_over_ten_ratio) == (0, 0.0, 0.0, 0.0)
    r = got[3]
    assert (r.pe_num, r.state_num, r.state_over_pe_num,
            r.state_over_pe_ratio) == (1, 1, 1.0, 0.0)
    r = got[4]
    assert (r.pe_num, r.pe_ratio, r.state_num, r.state_over_pe_num) == (
        1, 4.0, 2, 2.0)
    assert abs(r.pe_over_ten_ratio - 0.4) < 1e-12
    assert got[5].pe_num == 0
    assert got[6].pe_over_ten_ratio is None


def test_ownership_panel_fills_absent_periods(spark):
    top = _top(spark, [(1, 0, [("A", 10.0)]), (1, 2, [("B", 5.0), ("C", None)])])
    events = spark.createDataFrame([(1,), (2,)], "event_id long")
    got = {r.event_id: r for r in
           own.ownership_panel(events, top, _registry(spark)).collect()}
    assert (got[1].pe_num_0, got[1].pe_ratio_0) == (1, 10.0)
    assert (got[1].pe_num_1, got[1].pe_num_2, got[1].pe_ratio_2) == (0, 1, 5.0)
    assert (got[2].pe_num_3, got[2].pe_ratio_3) == (0, 0.0)


@pytest.mark.parametrize("job,sql", [
    (jobs.pe_registry, own.PE_REGISTRY_SQL),
    (jobs.matched_holder_slots, own.MATCHED_HOLDER_SLOTS_SQL),
    (jobs.ownership_metrics, own.OWNERSHIP_METRICS_SQL),
    (jobs.top_holder_totals, own.TOP_HOLDER_TOTALS_SQL),
    (jobs.ownership_panel, own.OWNERSHIP_PANEL_SQL),
])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), duck(base, sql))


def test_build_registry_matches_sql(spark, sf001):
    from eventscope.operators import registry as reg
    got = jobs.build_investor_registry(spark, sf001)
    assert_same(got, duck(sf001, reg.BUILD_INVESTOR_REGISTRY_SQL))


def test_registry_tags_are_disjoint(spark):
    from eventscope.operators import registry as reg
    df = spark.createDataFrame(
        [(1, "a", "PE", "国有", "inv-国有-2019.xlsx"),
         (2, "b", "PE", "国有", "inv-非国有-2019.xlsx"),
         (3, "c", "VC", None, "inv-2019.xlsx"),
         (4, "a", "PE", "国有", "inv-国有-2020.xlsx")],
        "row_ord long, holder string, investor_type string, nature string, "
        "source_file string")
    got = {r.row_ord: r.registry for r in reg.build_registry(df).collect()}
    assert got == {1: "state", 2: "non_state", 4: "state"}
