"""PE investors across firms: reference SQL, brute force and laws."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from eventscope.jobs import investors as jobs
from eventscope.operators import investors as inv
from tests.conftest import assert_same, duck

REGISTRY = ("row_ord long, holder string, investor_type string, nature string")
LISTS = "stock_code string, snapshot_date date, holder_names string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.pe_exit_survival, inv.EXIT_SURVIVAL_SQL),
    (jobs.coinvestor_network, inv.JOINT_HOLDINGS_SQL),
    (jobs.investor_track_record, inv.TRACK_RECORD_SQL)])
def test_jobs_equal_their_sql(spark, folder, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base, sql))


def test_survival_of_known_spans(spark):
    spans = spark.createDataFrame(
        [("a", 1, True), ("a", 2, False), ("a", 2, True), ("a", 5, True),
         ("b", 3, False)], "g string, n int, ended boolean")
    rows = inv.product_limit(spans, "g", "n", "ended").orderBy("n").collect()
    assert [tuple(r)[:4] for r in rows] == [
        ("a", 1, 4, 1), ("a", 2, 3, 1), ("a", 5, 1, 1)]
    assert [r.survival for r in rows] == pytest.approx([3 / 4, 1 / 2, 0])


def test_missed_names_by_blanks_case_and_width(spark):
    q = [dt.date(2020, 3, 31), dt.date(2020, 6, 30)]
    registry = spark.createDataFrame(
        [(3, "Alpha（PE）", "PE", None), (1, "ALPHA(pe)", "VC", None),
         (2, "Beta", "其他", None), (4, "Gamma", "PE", None),
         (5, None, "PE", None), (6, " ", "PE", None)], REGISTRY)
    lists = spark.createDataFrame(
        [("1", q[0], "alpha（PE） ;Beta;Ｂｅｔａ;G amma;Gamma;;　"),
         ("1", q[1], "alpha（PE） ;alpha（PE） "), ("2", q[0], "alpha（PE） "),
         ("2", q[0], "alpha（PE） "), ("3", q[0], None)], LISTS)
    found = {r.holder: tuple(r)[1:] for r in
             inv.missed_names(lists, registry).collect()}
    assert found == {"alpha（PE） ": ("ALPHA(pe)", 2, 3),
                     "G amma": ("Gamma", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_names_of_tables(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    registry = pd.read_parquet(f"{base}/investor_registry.parquet")
    pe = registry[registry.investor_type.isin(["PE", "VC", "战略投资者"])
                  & registry.holder.notna()].sort_values("row_ord")
    forms = {}
    for name in pe.holder:
        forms.setdefault(inv.spelling_form(name), name)
    seen = set()
    lists = pd.read_parquet(f"{base}/holder_snapshots.parquet").dropna(
        subset=["holder_names"])
    for r in lists.itertuples():
        seen |= {(n, r.stock_code, r.snapshot_date) for n in
                 r.holder_names.split(";") if n}
    exact = set(registry.holder.dropna())
    rows = pd.DataFrame(
        [(n, forms[inv.spelling_form(n)], code, day) for n, code, day in seen
         if n not in exact and forms.get(inv.spelling_form(n))],
        columns=["holder", "registered", "code", "day"])
    want = rows.groupby(["holder", "registered"]).agg(
        n_firms=("code", "nunique"), n_firm_quarters=("day", "size"))
    assert_same(jobs.missed_investor_names(spark, base), want.reset_index())
