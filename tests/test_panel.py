"""Changes after deals: reference SQL, direct fits and laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventscope.jobs import study
from eventscope.operators import governance_change as gc
from eventscope.operators.panel import treatment_effect
from eventscope.plans.presets import INDICATORS
from eventscope.sources.sinks import read_current
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_governance_changes_equal_their_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = study.governance_change_study(spark, base)
    assert_same(result, duck(base, gc.GOVERNANCE_CHANGE_SQL))
    assert result.count() == 12
    measures = read_current(spark, "firm_period_measures")
    assert measures.count() == measures.select(*gc.gov.KEYS).distinct().count()


def direct_effect(rows: pd.DataFrame, name: str) -> tuple:
    """The same fit with one column per event and year."""
    rows = rows[["event_id", "pe_yes", "t", "report_date", name]].dropna() \
        .drop_duplicates()
    post = (rows.t >= 0).to_numpy(float)
    others = np.column_stack([
        pd.get_dummies(rows.event_id), post,
        pd.get_dummies(pd.to_datetime(rows.report_date).dt.year)]).astype(float)
    x, y = post * (rows.pe_yes == 1), rows[name].to_numpy()

    def rest(v):
        return v - others @ np.linalg.lstsq(others, v, rcond=None)[0]

    u, left = rest(x.to_numpy()), rest(y)
    beta = u @ left / (u @ u)
    sums = pd.Series(u * (left - beta * u)).groupby(
        rows.event_id.to_numpy()).sum()
    g = len(sums)
    error = np.sqrt((sums ** 2).sum() * g / (g - 1)) / (u @ u)
    return beta, error, len(rows), g


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pe_effect_equals_direct_fits(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pd.read_parquet(f"{base}/fin_indicators.parquet").merge(
        pd.read_parquet(f"{base}/study_sample.parquet")[["event_id", "pe_yes"]])
    found = study.pe_effect_panel(spark, base).toPandas().set_index("variable")
    assert sorted(found.index) == sorted(INDICATORS)
    for name in INDICATORS:
        got = found.loc[name]
        assert (got.beta, got.std_error, got.n, got.events) == pytest.approx(
            direct_effect(rows, name), rel=1e-6), name
        assert 0 <= got.p_value <= 1


def test_pe_effect_of_small_panels(spark):
    days = {t: dt.date(2015 + t, 12, 31) for t in (-1, 0, 1)}
    rows = [(e, t, days[t], float(e + (t >= 0) * (1 + 2 * (e % 2))), 1.0 * e * t)
            for e in range(6) for t in days]
    panel = spark.createDataFrame(
        rows, "event_id long, t int, report_date date, a double, b double")
    units = spark.createDataFrame([(e, e % 2) for e in range(6)],
                                  "event_id long, pe_yes int")
    exact = treatment_effect(panel, units, ["a"]).first()
    assert exact.beta == pytest.approx(2) and exact.n == 18
    assert exact.std_error == 0 and exact.p_value is None
    # the level of an event makes no difference
    moved = panel.withColumn("b", F.col("b") + F.when(
        F.col("event_id") == 3, 1000.0).otherwise(0.0))
    first, second = (treatment_effect(p, units, ["b"]).first()
                     for p in (panel, moved))
    assert tuple(first)[1:] == pytest.approx(tuple(second)[1:])
    # all events treated, then none at all
    for kept, n in ((units.filter("pe_yes = 1"), 9), (units.limit(0), 0)):
        row = treatment_effect(panel, kept, ["a"]).first()
        assert tuple(row) == ("a", None, None, None, n, n // 3)
