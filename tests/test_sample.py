"""Sample description: hand cases, quantile brute force, DuckDB."""

from __future__ import annotations

import numpy as np
import pytest
from eventscope.operators import cleaning as cl
from eventscope.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy,few_groups",
                         [(50, True), (10000, True), (50, False)])
def test_exact_quantiles_match_numpy(spark, accuracy, few_groups):
    rng = np.random.default_rng(7)
    a = np.round(rng.standard_t(3, 4000), 3)  # heavy tails and ties
    b = rng.integers(0, 5, 300).astype(float)
    z = np.concatenate([np.zeros(3000), rng.normal(size=6000)])  # 1/3 tied
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [
        ("z", float(v)) for v in z] + [("c", 5.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.qi): r.quantile for r in
           exact_quantiles(df, ["g"], "v", probs, accuracy,
                           few_groups).collect()}
    for g, vals in [("a", a), ("b", b), ("z", z), ("c", np.array([5.0]))]:
        for i, q in enumerate(probs):
            assert abs(got[(g, i)] - np.quantile(vals, q)) < 1e-9, (g, q)


def test_collapse_rare_and_dummies(spark):
    df = spark.createDataFrame(
        [(1, "a", 2016), (2, "a", 2014), (3, "b", 2015), (4, "c", 2016),
         (5, None, 2014)], "event_id long, indu string, year int")
    got = {r.event_id: r.indu for r in cl.collapse_rare(df, "indu").collect()}
    assert got == {1: "a", 2: "a", 3: "其他", 4: "其他", 5: None}
    with pytest.raises(ValueError):
        cl.collapse_rare(df, "indu", 0)
    folded = cl.collapse_rare(df, "indu")
    specs = {"indu": cl.sorted_levels(folded, "indu"),
             "year": cl.sorted_levels(folded, "year")}
    assert specs == {"indu": ["a", "其他"], "year": [2014, 2015, 2016]}
    d = {(r.event_id, r.variable, r.level): r.value for r in
         cl.dummy_encode_long(folded, "event_id", specs).collect()}
    assert (d[(1, "year", "2014")], d[(1, "year", "2015")]) == (0.0, 0.0)
    assert (d[(2, "year", "2014")], d[(3, "year", "2015")]) == (1.0, 1.0)
    assert d[(5, "indu", "a")] == 0.0 and d[(1, "indu", "a")] == 1.0


def _abc(spark):
    a = [1, 2, 3, 4, 5, 6, 7, 8]
    b = [2, 1, 4, 3, 7, 5, 8, 6]
    c = [5, 3, 6, 2, 4, 8, 1, 7]
    y = [3, 2, 6, 5, 11, 8, 15, 9]
    g = [0, 0, 0, 0, 1, 1, 1, 1]
    rows = [tuple(float(v) for v in r[:4]) + (r[4],)
            for r in zip(a, b, c, y, g)]
    return spark.createDataFrame(rows, "a double, b double, c double, "
                                 "y double, pe_yes int")


def test_t_tail_values(spark):
    from pyspark.sql import functions as F
    from eventscope.functions.distributions import chi2_upper, t_two_sided_p
    r = spark.range(1).select(
        t_two_sided_p(F.lit(1.0), F.lit(1)).alias("a"),
        t_two_sided_p(F.lit(2.228138851986274), F.lit(10)).alias("b"),
        chi2_upper(F.lit(3.841458820694124), F.lit(1)).alias("c"),
        chi2_upper(F.lit(2.0), F.lit(2)).alias("d")).first()
    assert abs(r.a - 0.5) < 1e-9 and abs(r.b - 0.05) < 1e-9
    assert abs(r.c - 0.05) < 1e-9 and abs(r.d - 0.367879) < 1e-6
