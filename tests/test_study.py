"""Assembly of the per-event regression sample: alignment laws,
and the reports that gather results."""

from __future__ import annotations

import numpy as np

from eventscope.jobs import ownership, performance, spells, study
from eventscope.sources.tables import read_table


def test_event_sample_aligns_its_parts(spark, sf001):
    sample = study.event_study_sample(spark, sf001).toPandas()
    assert sample.event_id.is_unique
    events = read_table(spark, sf001, "deal_events").select("event_id") \
        .toPandas()
    assert set(events.event_id) <= set(sample.event_id)
    s = sample.set_index("event_id")
    panel = ownership.ownership_panel(spark, sf001).toPandas() \
        .set_index("event_id")
    for c in panel.columns:
        a = s.loc[panel.index, c].to_numpy(dtype=float)
        b = panel[c].to_numpy(dtype=float)
        assert np.allclose(a, b, equal_nan=True), c
    tenure = spells.tenure_table(spark, sf001).toPandas().set_index("event_id")
    assert (s.loc[tenure.index, "hist_pe_num"].to_numpy()
            == tenure.hist_pe_num.to_numpy()).all()
    diffs = performance.baseline_diff(spark, sf001).toPandas() \
        .set_index("event_id")
    for i in range(4):
        a = s.loc[diffs.index, f"lr_t{i}"].to_numpy(dtype=float)
        assert np.allclose(a, diffs[f"c{i}"].to_numpy(dtype=float),
                           equal_nan=True)


def test_performance_study_holds_the_results_of_its_steps(spark, sf001):
    report = performance.performance_study(spark, sf001).toPandas()
    assert set(report.section) == {"describe", "adequacy", "variance",
                                   "coefficient", "paired_test"}

    def check(job, section, variant, key, stats):
        rows = report[(report.section == section) & (report.variant == variant)]
        found = {(None if np.isnan(r.t) else int(r.t), r.key, r.statistic):
                 r.value for r in rows.itertuples()}
        table = job(spark, sf001).toPandas()
        want = {(int(r["t"]) if section != "paired_test" else None, key(r),
                 s): r[s]
                for _, r in table.iterrows() for s in stats}
        assert found.keys() == want.keys()
        for at, value in want.items():
            assert np.isclose(found[at], value, equal_nan=True), at

    check(performance.describe_indicators, "describe", "unrotated",
          lambda r: r.variable,
          ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])
    check(performance.pca_variance, "variance", "unrotated",
          lambda r: str(int(r.component)), ["share"])
    for job, variant in (
            (performance.pca_score_coefficients, "unrotated"),
            (performance.rotated_score_coefficients, "rotated")):
        check(job, "coefficient", variant,
              lambda r: f"{int(r.component)}:{r.variable}", ["loading", "weight"])
    check(performance.paired_ttest, "paired_test", "unrotated",
          lambda r: r.pair, ["n", "mean_diff", "t", "p_value"])
