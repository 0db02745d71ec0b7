"""Properties that must hold for any input and any partitioning.

Hypothesis draws small tables (with ties, missing values and tiny groups);
each is split into a random number of partitions, so results can only pass
if the distributed merge of partial states is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from eventscope.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# values drawn from a small set so that ties are common
tied = st.sampled_from([-2.0, -0.5, 0.0, 0.0, 1.0, 3.25, 7.0])


@SETTINGS
@given(groups=st.lists(st.lists(tied, min_size=1, max_size=60), min_size=1,
                       max_size=3),
       parts=st.integers(1, 6),
       probs=st.lists(st.floats(0.0, 1.0), min_size=1, max_size=4))
def test_exact_quantiles_equal_numpy(spark, groups, parts, probs):
    rows = [(f"g{i}", v) for i, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {(r.g, r.qi): r.quantile for r in
           exact_quantiles(df, ["g"], "v", probs, accuracy=20).collect()}
    for i, vals in enumerate(groups):
        for qi, q in enumerate(probs):
            assert abs(got[(f"g{i}", qi)] - np.quantile(vals, q)) < 1e-9


cell = st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))
