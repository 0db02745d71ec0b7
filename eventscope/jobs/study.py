"""Study-level jobs: the assembled event sample and the sample report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.jobs import models as model_jobs
from eventscope.jobs import ownership as ownership_jobs
from eventscope.jobs import performance as performance_jobs
from eventscope.jobs import sample as sample_jobs
from eventscope.jobs import spells as spell_jobs
from eventscope.operators import cleaning as cl
from eventscope.operators import describe as ds
from eventscope.operators import governance_change as gc
from eventscope.operators.matching import nearest_match
from eventscope.operators.panel import treatment_effect
from eventscope.plans.presets import (CORR_VARIABLES, INDICATORS,
                                      LONG_RUN_OUTCOMES)
from eventscope.sources.sinks import rewrite_table, save_table
from eventscope.sources.tables import read_table


def align(frames: list[DataFrame], key: str = "event_id") -> DataFrame:
    """Outer alignment of tables describing the same events side by side.

    Columns already taken by an earlier table are not repeated.
    """
    out = frames[0]
    for f in frames[1:]:
        extra = [c for c in f.columns if c != key and c not in out.columns]
        out = out.join(f.select(key, *extra), key, "full")
    return out


def event_study_sample(spark: SparkSession, base: str) -> DataFrame:
    """Per deal event: ownership at offsets 0..3, holding spells and
    tenure, and the change of the year-adjusted performance score from the
    pre-event year to each later offset (lr_t0..lr_t3), written as a table.
    """
    events = read_table(spark, base, "deal_events",
                        ["event_id", "stock_code", "deal_kind",
                         "report_date"])
    panel = ownership_jobs.ownership_panel(spark, base)
    tenure = spell_jobs.tenure_table(spark, base)
    changes = performance_jobs.baseline_diff(spark, base).select(
        "event_id", *[F.col(f"c{i}").alias(f"lr_t{i}") for i in range(4)])
    sample = align([events, panel, tenure, changes])
    return save_table(spark, sample, "event_study_sample")


def matched_cohort_effect(spark: SparkSession, base: str) -> DataFrame:
    """Each PE-backed event beside the most similar event without PE.

    The control has the same industry and year and the nearest firm size.
    ``diff_t0`` to ``diff_t3`` are the event's long-run changes minus the
    control's.  Whether their means differ from zero is tested, and the tests
    are written as the table ``matched_cohort_tests``.
    """
    sample = read_table(spark, base, "study_sample",
                        ["event_id", "indu", "year", "pe_yes", "ln_asset",
                         *LONG_RUN_OUTCOMES])
    backed = cl.subsample(sample, "pe_yes", 1)
    others = cl.subsample(sample, "pe_yes", 0)
    matches = nearest_match(spark, backed, others, ["indu", "year"],
                            "ln_asset", "event_id")
    controls = others.select(F.col("event_id").alias("match"), *[
        F.col(c).alias(f"control_{c}") for c in LONG_RUN_OUTCOMES])
    diffs = {c: c.replace("lr_", "diff_") for c in LONG_RUN_OUTCOMES}
    effect = rewrite_table(spark, backed.join(matches, "event_id", "left").join(
        controls, "match", "left").select(
        "event_id", F.col("match").alias("control_id"), "gap", *[
            (F.col(c) - F.col(f"control_{c}")).alias(diff)
            for c, diff in diffs.items()]), "matched_cohort")
    rewrite_table(spark, ds.ttest_one_sample(effect, list(diffs.values())),
                  "matched_cohort_tests")
    return effect


def governance_change_study(spark: SparkSession, base: str) -> DataFrame:
    """Whether executive pay, audit opinions and related-party dealings change
    after a deal, and change differently in PE-backed firms.

    The measures around all deals are written as the new version of the table
    ``firm_period_measures``, and the comparison reads that version.
    """
    periods = gc.deal_periods(
        read_table(spark, base, "study_sample", ["event_id", "pe_yes"]),
        read_table(spark, base, "deal_events",
                   ["event_id", "stock_code", "report_date"]))
    measures = rewrite_table(spark, gc.firm_period_measures(
        periods, read_table(spark, base, "exec_pay",
                            ["row_ord", "stock_code", "report_date", "pay"]),
        read_table(spark, base, "audit_opinions"),
        read_table(spark, base, "related_party")), "firm_period_measures")
    return gc.compare_changes(periods, measures)


def pe_effect_panel(spark: SparkSession, base: str) -> DataFrame:
    """How PE backing changes each financial indicator after a deal, net of
    every firm's own level and of market-wide years."""
    return treatment_effect(
        read_table(spark, base, "fin_indicators",
                   ["event_id", "t", "report_date", *INDICATORS]),
        read_table(spark, base, "study_sample", ["event_id", "pe_yes"]),
        INDICATORS)


def _melt(df: DataFrame, section: str, item: str, group, stats: list[str]
          ) -> DataFrame:
    g = (F.col(group) if isinstance(group, str) else group).cast("string")
    base = df.select(F.lit(section).alias("section"),
                     F.col(item).cast("string").alias("item"),
                     g.alias("group"),
                     *[F.col(s).cast("double").alias(s) for s in stats])
    return base.unpivot(["section", "item", "group"], stats, "statistic",
                        "value")


def sample_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole sample description as one tidy table of (section, item,
    group, statistic, value): industry counts, cohort descriptives and
    t-tests, correlations with p-values, heteroskedasticity tests and
    variance inflation of both models."""
    clipped = sample_jobs.clipped_sample(spark, base)
    variables = cl.numeric_columns(clipped, exclude=("event_id", "year"))
    freq = sample_jobs.industry_frequency(spark, base)
    spreads = model_jobs.heteroskedasticity(spark, base)
    parts = [
        _melt(freq, "industry_frequency", "indu", F.lit("all"),
              ["n_all", "n_pe"]),
        _melt(ds.describe_by_cohort(clipped, variables), "describe",
              "variable", "cohort",
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _melt(ds.ttest_two_sample(clipped, variables), "cohort_ttest",
              "variable", F.lit("pe_minus_other"),
              ["n1", "mean1", "std1", "n0", "mean0", "std0", "t",
               "p_value"]),
        _melt(ds.corr_significance(ds.corr_matrix(clipped, CORR_VARIABLES)),
              "correlation", "x", "y", ["r", "p_value"]),
        *[_melt(spreads.filter(F.col("test") == test), test, "outcome",
                "model", ["lm", "lm_p", "f", "f_p"])
          for test in ("white", "breusch_pagan")],
        _melt(model_jobs.vif(spark, base), "vif", "variable", "model",
              ["vif"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
