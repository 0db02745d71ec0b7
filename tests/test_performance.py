"""Performance study: adequacy, components and score changes against a
brute-force NumPy/pandas computation over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from eventscope.jobs import performance as jobs
from eventscope.operators import pca
from eventscope.plans.presets import INDICATORS
from tests.conftest import assert_same, duck


@pytest.fixture(scope="module")
def panel(sf001):
    df = pd.read_parquet(os.path.join(sf001, "fin_indicators.parquet"))
    df = df.dropna().drop_duplicates()
    return df


def _by_t(panel):
    out = {}
    for t, g in panel.groupby("t"):
        x = g[INDICATORS].to_numpy()
        r = np.corrcoef(x, rowvar=False)
        vals, vecs = np.linalg.eigh(r)
        order = np.argsort(vals)[::-1]
        out[t] = (g, x, r, vals[order], vecs[:, order])
    return out


def test_drop_incomplete_rows_matches_sql(spark, sf001):
    assert_same(jobs.drop_incomplete_rows(spark, sf001),
                duck(sf001, jobs.DROP_INCOMPLETE_ROWS_SQL))


def test_adequacy_matches_numpy(spark, sf001, panel):
    ref = _by_t(panel)
    got = {r.t: r for r in jobs.bartlett_by_offset(spark, sf001).collect()}
    kmo = {r.t: r.kmo for r in jobs.kmo_by_offset(spark, sf001).collect()}
    assert set(got) == set(ref)
    for t, (g, x, r, vals, vecs) in ref.items():
        n, p = x.shape
        c = np.linalg.inv(r)
        a = -c / np.sqrt(np.outer(np.diag(c), np.diag(c)))
        off = ~np.eye(p, dtype=bool)
        k = (r[off] ** 2).sum() / ((r[off] ** 2).sum() + (a[off] ** 2).sum())
        assert abs(kmo[t] - k) < 1e-9
        chi2 = -np.log(np.linalg.det(r)) * (n - 1 - (2 * p + 5) / 6)
        row = got[t]
        assert row.n == n and row.dof == 45
        assert abs(row.chi2 - chi2) < 1e-6 * max(1, chi2)
        assert 0 <= row.p_upper <= 1
        assert abs(row.p_value - 2 * row.p_upper) < 1e-15


def test_variance_and_composite_match_numpy(spark, sf001, panel):
    ref = _by_t(panel)
    var = jobs.pca_variance(spark, sf001).toPandas()
    comp = jobs.composite_score(spark, sf001).toPandas()
    for t, (g, x, r, vals, vecs) in ref.items():
        v = var[var.t == t].sort_values("component")
        assert np.allclose(v.eigenvalue.to_numpy(), vals, atol=1e-9)
        assert abs(v.cumulative.iloc[-1] - 1) < 1e-12
        k = int((vals > 1).sum())
        lo = vecs[:, :k] * np.sqrt(vals[:k])
        lo = lo * np.where(lo.sum(axis=0) < 0, -1, 1)
        w = np.linalg.inv(r) @ lo
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        expect = (z @ w) @ (vals[:k] / len(INDICATORS))
        got = comp[comp.t == t].set_index("event_id").composite
        exp = pd.Series(expect, index=g.event_id.to_numpy())
        assert len(got) == len(exp)
        assert np.allclose(got.loc[exp.index].to_numpy(), exp.to_numpy(),
                           atol=1e-8)
        assert abs(got.mean()) < 1e-9


def test_retain_and_year_means_match_numpy(spark, sf001, panel):
    ref = _by_t(panel)
    kept = {r.t: r for r in jobs.pca_retain(spark, sf001).collect()}
    assert set(kept) == set(ref)
    scores = []
    for t, (g, x, r, vals, vecs) in ref.items():
        k = int((vals > 1).sum())
        assert kept[t].k == k
        assert abs(kept[t].retained_share
                   - vals[:k].sum() / len(INDICATORS)) < 1e-9
        lo = vecs[:, :k] * np.sqrt(vals[:k])
        lo = lo * np.where(lo.sum(axis=0) < 0, -1, 1)
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        comp = z @ np.linalg.inv(r) @ lo @ (vals[:k] / len(INDICATORS))
        scores.append(pd.DataFrame({
            "year": pd.to_datetime(g.report_date).dt.year.to_numpy(),
            "c": comp}))
    want = pd.concat(scores).groupby("year").c.agg(["mean", "size"])
    got = jobs.year_mean_score(spark, sf001).toPandas().set_index("year")
    assert sorted(got.index) == sorted(want.index)
    assert (got.n.loc[want.index].to_numpy() == want["size"].to_numpy()).all()
    assert np.allclose(got.mean_composite.loc[want.index].to_numpy(),
                       want["mean"].to_numpy(), atol=1e-9)


def test_varimax_laws(spark, sf001):
    vm = jobs.pca_varimax(spark, sf001).toPandas()
    com = jobs.pca_communalities(spark, sf001).toPandas()
    coef = jobs.pca_score_coefficients(spark, sf001).toPandas()
    ss = vm.assign(sq=vm.loading ** 2).groupby(["t", "variable"]).sq.sum()
    ext = com.set_index(["t", "variable"]).extracted
    assert np.allclose(ss.loc[ext.index].to_numpy(), ext.to_numpy())
    for t, g in vm.groupby("t"):
        lo = coef[coef.t == t].pivot(index="variable", columns="component",
                                     values="loading")
        ro = g.pivot(index="variable", columns="component", values="loading")
        q = np.linalg.lstsq(lo.to_numpy(), ro.loc[lo.index].to_numpy(),
                            rcond=None)[0]
        assert np.allclose(q.T @ q, np.eye(q.shape[1]), atol=1e-8)
        assert (ro.sum(axis=0) > 0).all()


def test_rotated_scores_follow_the_rotated_loadings(spark, sf001, panel):
    ref = _by_t(panel)
    vm = jobs.pca_varimax(spark, sf001).toPandas()
    scores = jobs.pca_scores_rotated(spark, sf001).toPandas()
    comp = jobs.composite_score_rotated(spark, sf001).toPandas()
    for t, (g, x, r, vals, vecs) in ref.items():
        v = vm[vm.t == t]
        rot = v.pivot(index="variable", columns="component",
                      values="loading").loc[INDICATORS].to_numpy()
        shares = v.groupby("component").rotated_share.first().to_numpy()
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        expect = z @ np.linalg.inv(r) @ rot
        got = scores[scores.t == t].pivot(index="event_id",
                                          columns="component", values="score")
        got = got.loc[g.event_id.to_numpy()].to_numpy()
        assert got.shape == expect.shape
        assert np.allclose(got, expect, atol=1e-8)
        c = comp[comp.t == t].set_index("event_id").composite
        assert np.allclose(c.loc[g.event_id.to_numpy()].to_numpy(),
                           expect @ shares, atol=1e-8)


def test_varimax_hand_case():
    # Two clusters of indicators turned away from simple structure:
    # varimax must turn them back and never lower its criterion.
    base = np.array([[.9, .1], [.8, 0], [.85, .05], [.1, .9], [0, .7],
                     [.05, .8], [.7, 0]])

    def crit(lo):
        h = lo / np.sqrt((lo ** 2).sum(axis=1))[:, None]
        return ((h ** 4).sum(axis=0) - (h ** 2).sum(axis=0) ** 2
                / len(h)).sum()

    for deg in (10, 35):
        a = np.pi * deg / 180
        turn = np.array([[np.cos(a), -np.sin(a)], [np.sin(a), np.cos(a)]])
        got = pca.fix_signs(pca.varimax(base @ turn))
        assert np.allclose(got, base, atol=0.01)
        assert crit(got) >= crit(base @ turn)
    assert np.allclose(pca.varimax(base[:, :1]), base[:, :1])


def test_score_changes_and_paired_tests(spark, sf001):
    adj = jobs.year_demeaned_score(spark, sf001).toPandas()
    years = jobs.composite_score(spark, sf001).toPandas()
    years["year"] = pd.to_datetime(years.report_date).dt.year
    m = years.groupby("year").composite.transform("mean")
    assert np.allclose(adj.set_index(["event_id", "t"]).adjusted.loc[
        list(zip(years.event_id, years.t))].to_numpy(),
        (years.composite - m).to_numpy(), atol=1e-10)
    wide = adj.pivot(index="event_id", columns="t", values="adjusted")
    d = jobs.period_diff(spark, sf001).toPandas().set_index("event_id")
    c = jobs.baseline_diff(spark, sf001).toPandas().set_index("event_id")
    assert set(d.index) == set(wide.index)
    for i, (a, b) in enumerate([(-1, 0), (0, 1), (1, 2), (2, 3)]):
        exp = (wide[b] - wide[a]).loc[d.index]
        assert np.allclose(d[f"d{i}"].to_numpy(), exp.to_numpy(),
                           equal_nan=True)
        base = (wide[b] - wide[-1]).loc[c.index]
        assert np.allclose(c[f"c{i}"].to_numpy(), base.to_numpy(),
                           equal_nan=True)
    tests = {r.pair: r for r in jobs.paired_ttest(spark, sf001).collect()}
    assert list(tests) == ["t0-t-1", "t1-t0", "t2-t1", "t3-t2"]
    for i, pair in enumerate(tests):
        x = d[f"d{i}"].dropna().to_numpy()
        row = tests[pair]
        assert row.n == len(x)
        assert abs(row.t - x.mean() / (x.std(ddof=1) / np.sqrt(len(x)))) \
            < 1e-8
        assert 0 <= row.p_value <= 1


def test_retain_fails_without_components(spark):
    df = spark.createDataFrame(
        [(0, float(i), float(-i), float(i % 3)) for i in range(20)],
        "t int, a double, b double, c double")
    fits = pca.fit_by_group(df, ["a", "b", "c"], "t", threshold=5.0)
    with pytest.raises(ValueError, match="t = 0"):
        pca.retain_table(spark, fits)
