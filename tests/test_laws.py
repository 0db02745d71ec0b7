"""Laws the study's outputs obey on the real tables."""

from __future__ import annotations

import numpy as np

from eventscope.jobs import performance, spells


def test_component_scores_are_standardised(spark, sf001):
    scores = performance.pca_scores(spark, sf001).toPandas()
    for (_, _), g in scores.groupby(["t", "component"]):
        assert abs(g.score.mean()) < 1e-9
        assert abs(g.score.var(ddof=0) - 1) < 1e-8


def test_spells_from_listing_never_exceed_spells(spark, sf001):
    t = spells.tenure_table(spark, sf001).toPandas()
    assert t.event_id.is_unique
    assert (t.b_ipo_num <= t.hist_pe_num).all()
    assert (t.hist_pe_num >= 0).all()
