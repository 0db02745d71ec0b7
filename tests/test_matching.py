"""Nearest matches against pairing all rows."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
import pytest

from eventscope.jobs import study
from eventscope.operators.matching import nearest_match


def _nearest(rows, candidates):
    found = {}
    for key, by, x in rows:
        options = [(abs(x - y), other) for other, same, y in candidates
                   if same == by and _number(y)] \
            if by is not None and _number(x) else []
        if options:
            gap, match = min(options)
            found[key] = (match, gap)
    return found


def _number(x) -> bool:
    return x is not None and not math.isnan(x)


@pytest.mark.parametrize("ranges", [None, 1, 7, 40])
def test_nearest_match_with_ties_and_one_large_group(spark, ranges):
    rng = random.Random(8)

    def points(start: int, n: int):
        # two thirds of the rows share a group, and many share a value
        return [(start + i, rng.choice(["a", "a", "a", "a", "b", "c", None]),
                 rng.choice([0.5, rng.uniform(0, 9), float(rng.randint(0, 9)),
                             None, math.nan])) for i in range(n)]

    rows, candidates = points(0, 300), points(1000, 200)
    rows += [(900, "only here", 1.0)]
    candidates += [(2000, "only there", 1.0)]
    schema = "id long, by string, x double"
    found = nearest_match(spark, spark.createDataFrame(rows, schema),
                          spark.createDataFrame(candidates, schema), ["by"],
                          "x", "id", ranges)
    assert {r.id: (r.match, r.gap) for r in found.collect()} == _nearest(
        rows, candidates)


def test_no_rows_and_no_candidates(spark):
    rows = spark.createDataFrame([(1, "a", 1.0)], "id long, by string, x double")
    for left, right in ((rows, rows.limit(0)), (rows.limit(0), rows)):
        assert nearest_match(spark, left, right, ["by"], "x", "id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_cohort_equals_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = pd.read_parquet(os.path.join(base, "study_sample.parquet"))
    points = {flag: [(r.event_id, (r.indu, r.year) if r.indu else None,
                      r.ln_asset) for r in pdf[pdf.pe_yes == flag].itertuples()]
              for flag in (0, 1)}
    want = _nearest(points[1], points[0])
    found = study.matched_cohort_effect(spark, base).collect()
    assert sorted(r.event_id for r in found) == sorted(p[0] for p in points[1])
    values = pdf.drop_duplicates("event_id").set_index("event_id")
    for r in found:
        assert (r.control_id, r.gap) == want.get(r.event_id, (None, None))
        for t in range(4):
            diff = getattr(r, f"diff_t{t}")
            ref = math.nan if r.control_id is None else (
                values[f"lr_t{t}"][r.event_id] - values[f"lr_t{t}"][r.control_id])
            assert (diff is None) == math.isnan(ref)
            assert diff is None or diff == pytest.approx(ref)
