"""Governance enrichment: hand cases, DuckDB over the tables, bounds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from eventscope.jobs import governance as jobs
from eventscope.operators import governance as gov
from tests.conftest import assert_same, duck

D = dt.date
PAY = "row_ord long, stock_code double, report_date string, pay double"


def test_pad_and_parse(spark):
    df = spark.createDataFrame(
        [(0, 1.0, "2010-12-31"), (1, 600000.0, "2010/06/30"),
         (2, 1234567.0, "20101231"), (3, None, " 2010-12-31"),
         (4, 2.4, "2010.12.31")],
        "row_ord long, stock_code double, report_date string")
    got = {r.row_ord: r for r in gov.normalize_firm_keys(df).collect()}
    assert [got[i].stock_code_text for i in range(5)] == [
        "000001", "600000", "1234567", None, "000002"]
    assert got[0].report_date_parsed == D(2010, 12, 31)
    assert got[1].report_date_parsed == D(2010, 6, 30)
    assert got[2].report_date_parsed == D(2010, 12, 31)
    assert got[3].report_date_parsed is None  # blanks are not removed
    assert got[4].report_date_parsed is None


def test_head_mean_and_defaults(spark):
    pay = spark.createDataFrame([
        (3, 1.0, "2010-12-31", 100.0), (0, 1.0, "2010-12-31", 10.0),
        (1, 1.0, "2010-12-31", None), (2, 1.0, "20101231", 30.0),
        (4, 2.0, "2010-12-31", None), (5, None, "2010-12-31", 7.0)], PAY)
    got = {r.stock_code: r for r in gov.head_mean_pay(pay).collect()}
    assert got["000001"].top3_pay == 20.0 and got["000001"].n_rows == 4
    assert got["000002"].top3_pay is None
    assert None not in got
    base = spark.createDataFrame(
        [(1.0, "2010-12-31", "x", 9, 0.3), (2.0, "2010-12-31", None, 7, 0.4),
         (3.0, "2010-12-31", None, 5, 0.5), (3.0, "2010-12-31", None, 5, 0.5)],
        "stock_code double, report_date string, defect_type string, "
        "board_size int, indep_ratio double")
    audits = spark.createDataFrame(
        [(0, 1.0, "2010-12-31", None, "a"), (1, 1.0, "2010-12-31", "b", "a")],
        "row_ord long, stock_code double, report_date string, opinion string, "
        "auditor string")
    out = gov.governance_panel(base, pay, audits)
    assert "defect_type" not in out.columns
    rows = {(r.stock_code, r.top3_pay, r.audit_opinion) for r in out.collect()}
    assert rows == {("000001", 20.0, None), ("000002", None, None),
                    ("000003", 0.0, None)}
    assert out.count() == 4


def test_recode_and_related_party(spark):
    base = spark.createDataFrame(
        [(1.0, "2010-12-31"), (2.0, "2010-12-31"), (3.0, "2010-12-31"),
         (4.0, "2010-12-31")], "stock_code double, report_date string")
    recs = spark.createDataFrame(
        [(0, 1.0, "2010-12-31", 9, "一般缺陷"), (1, 2.0, "2010-12-31", 9, "其他"),
         (2, 2.0, "2010-12-31", 7, "重要缺陷"), (3, 3.0, "2010-12-31", 5, "重大缺陷")],
        "row_ord long, stock_code double, report_date string, code int, "
        "label string")
    got = {r.stock_code: r.severity
           for r in gov.recode_deficiency(base, recs).collect()}
    assert got == {"000001": 2, "000002": 3, "000003": 5, "000004": 1}
    labels = ["一般缺陷", "重要缺陷", "重大缺陷", "无", None, "unheard of"]
    own = spark.createDataFrame(
        [(float(i), "2010-12-31", label) for i, label in enumerate(labels)],
        "stock_code double, report_date string, defect_type string")
    assert [r.severity for r in gov.recode_deficiency(own).orderBy(
        "stock_code").collect()] == [2, 3, 4, 1, 1, None]
    rel = spark.createDataFrame(
        [(1.0, "2010-12-31", 5.0), (1.0, "2010/12/31", 6.0),
         (2.0, "2010-12-31", None)],
        "stock_code double, report_date string, amount double")
    got = {r.stock_code: r.amount
           for r in gov.related_party_total(base, rel).collect()}
    assert got == {"000001": 11.0, "000002": 0.0, "000003": 0.0,
                   "000004": 0.0}


def test_trim_footer(spark):
    rows = [(i, "f1", f"n{i}") for i in range(3)] + [
        (3, "f1", None), (4, "f1", gov.FOOTER_MARKER)] + [
        (10 + i, "f2", f"m{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "row_ord long, source_file string, "
                               "exec_name string")
    out = gov.trim_footer(df, "exec_name", by=["source_file"])
    counts = {r.source_file: r["count"]
              for r in out.groupBy("source_file").count().collect()}
    assert counts == {"f1": 3, "f2": 5}
    one = gov.trim_footer(df.filter("source_file = 'f1'"), "exec_name")
    assert one.count() == 3


def test_approx_describe_pay_rank_bounds(spark, sf001):
    out = jobs.approx_describe_pay(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/exec_pay.parquet").toPandas()
    raw["year"] = raw.report_date.str.replace("/", "-").map(
        lambda s: int(s[:4]))
    raw = raw[raw.pay.notna()]
    for _, r in out.iterrows():
        vals = np.sort(raw[raw.year == r.year].pay.values)
        n = len(vals)
        assert r.n == n and abs(r["mean"] - vals.mean()) < 1e-6
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"),
                       (0.75, "p75"), (0.99, "p99")]:
            ranks = np.nonzero(vals == r[col])[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("job,sql", [
    (jobs.normalize_firm_keys, gov.NORMALIZE_FIRM_KEYS_SQL),
    (jobs.head_mean_pay, gov.HEAD_MEAN_PAY_SQL),
    (jobs.first_audit_opinion, gov.FIRST_AUDIT_OPINION_SQL),
    (jobs.pay_by_firm_year, gov.PAY_BY_FIRM_YEAR_SQL),
    (jobs.governance_panel, gov.GOVERNANCE_PANEL_SQL),
])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), duck(base, sql))
