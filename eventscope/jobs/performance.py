"""Performance study jobs: adequacy, principal components, score changes.

Every job reads the indicator panel, fits one principal-component model per
event-time offset from a single co-moment aggregate, and evaluates scores on
the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators import cleaning as cl
from eventscope.operators import pca
from eventscope.operators.describe import describe
from eventscope.operators.moments import grouped_moments
from eventscope.plans.presets import INDICATORS
from eventscope.sources.tables import read_table


def _panel(spark, base) -> DataFrame:
    return read_table(spark, base, "fin_indicators")


def _rows(spark, base) -> DataFrame:
    return pca.complete_rows(_panel(spark, base))


def _fits(spark, base, rows=None, threshold=pca.EIGEN_THRESHOLD):
    return pca.fit_by_group(rows if rows is not None else _rows(spark, base),
                            INDICATORS, "t", threshold)


def drop_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    return cl.drop_incomplete_rows(_panel(spark, base))


def _adequacy(spark, base) -> DataFrame:
    moments = {k[0]: m for k, m in grouped_moments(
        _rows(spark, base), INDICATORS, ["t"]).items() if m.n >= 2}
    return pca.adequacy_table(spark, moments)


def kmo_by_offset(spark: SparkSession, base: str) -> DataFrame:
    return _adequacy(spark, base).select("t", "n", "kmo")


def bartlett_by_offset(spark: SparkSession, base: str) -> DataFrame:
    return _adequacy(spark, base).select("t", "n", "chi2", "dof", "p_upper",
                                         "p_value")


def pca_variance(spark: SparkSession, base: str) -> DataFrame:
    return pca.variance_table(spark, _fits(spark, base))


def pca_retain(spark: SparkSession, base: str,
               threshold: float = pca.EIGEN_THRESHOLD) -> DataFrame:
    return pca.retain_table(spark, _fits(spark, base, threshold=threshold))


def pca_communalities(spark: SparkSession, base: str) -> DataFrame:
    return pca.communality_table(spark, _fits(spark, base))


def pca_score_coefficients(spark: SparkSession, base: str) -> DataFrame:
    return pca.coefficient_table(spark, _fits(spark, base))


def rotated_score_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Loading and score weight of each indicator on the rotated components."""
    return pca.coefficient_table(spark, _fits(spark, base), rotated=True)


def describe_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics per offset of the rows that are scored."""
    return describe(_rows(spark, base), INDICATORS, by=["t"]).select(
        "t", "variable", "count", "mean", "std", "min", "p25", "p50", "p75",
        "max")


def pca_varimax(spark: SparkSession, base: str) -> DataFrame:
    return pca.varimax_table(spark, _fits(spark, base))


def pca_scores(spark: SparkSession, base: str) -> DataFrame:
    rows = _rows(spark, base)
    return pca.component_scores(rows, _fits(spark, base, rows), ["event_id"])


def pca_scores_rotated(spark: SparkSession, base: str) -> DataFrame:
    """Per event and offset, its score on each varimax-rotated component
    (weights R^-1 L_rot over population-standardised indicators)."""
    rows = _rows(spark, base)
    return pca.component_scores(rows, _fits(spark, base, rows), ["event_id"],
                                rotated=True)


def composite_score_rotated(spark: SparkSession, base: str) -> DataFrame:
    """Per event and offset, the rotated-share weighted sum of its rotated
    component scores, the composite the rotated variant of the study uses."""
    return composite_score(spark, base, rotated=True).select(
        "event_id", "t", "composite")


def composite_score(spark: SparkSession, base: str,
                    rotated: bool = False) -> DataFrame:
    rows = _rows(spark, base)
    return pca.composite_scores(rows, _fits(spark, base, rows), ["event_id"],
                                rotated=rotated, keep=["report_date"])


def year_mean_score(spark: SparkSession, base: str) -> DataFrame:
    return pca.year_means(composite_score(spark, base)) \
        .select("year", "mean_composite", "n")


def year_demeaned_score(spark: SparkSession, base: str,
                        rotated: bool = False) -> DataFrame:
    return pca.demean_by_year(composite_score(spark, base, rotated)) \
        .select("event_id", "t", "composite", "adjusted")


def period_diff(spark: SparkSession, base: str) -> DataFrame:
    return pca.adjacent_diffs(year_demeaned_score(spark, base))


def baseline_diff(spark: SparkSession, base: str) -> DataFrame:
    return pca.baseline_diffs(year_demeaned_score(spark, base))


def paired_ttest(spark: SparkSession, base: str) -> DataFrame:
    return pca.paired_tests(period_diff(spark, base))


def _section(df: DataFrame, variant: str, section: str, key: str,
             statistics: list[str]) -> DataFrame:
    """Rows of one result table as (variant, section, t, key, ..., value)."""
    t = F.col("t") if key != "pair" else F.lit(None)
    names = df.select(F.lit(variant).alias("variant"),
                      F.lit(section).alias("section"),
                      t.cast("int").alias("offset"),
                      F.col(key).cast("string").alias("key"),
                      *[F.col(s).cast("double").alias(f"_{s}")
                        for s in statistics])
    long = names.unpivot(["variant", "section", "offset", "key"],
                         [f"_{s}" for s in statistics], "statistic", "value")
    return long.withColumn("statistic", F.substring("statistic", 2, 99)) \
        .withColumnRenamed("offset", "t")


def performance_study(spark: SparkSession, base: str) -> DataFrame:
    """The whole study as one tidy table of (variant, section, t, key,
    statistic, value).

    Per offset: descriptives of the indicators, adequacy tests, variance shares
    of the components and the weight of each indicator in them (``key`` is
    ``component:indicator``).  Then the paired tests of adjacent changes.
    Components and tests come unrotated and rotated.
    """
    rows = _rows(spark, base)
    fits = _fits(spark, base, rows)
    described = describe(rows, INDICATORS, by=["t"])
    adequacy = pca.adequacy_table(spark, fits).withColumn("all", F.lit("all"))
    parts = [
        _section(described, "unrotated", "describe", "variable",
                 ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _section(adequacy, "unrotated", "adequacy", "all",
                 ["n", "kmo", "chi2", "p_upper", "p_value"]),
        _section(pca.variance_table(spark, fits), "unrotated", "variance",
                 "component", ["share"]),
        _section(pca.varimax_table(spark, fits).select(
            "t", "component", F.col("rotated_share").alias("share")).distinct(),
            "rotated", "variance", "component", ["share"])]
    for variant, rotated in (("unrotated", False), ("rotated", True)):
        weights = pca.coefficient_table(spark, fits, rotated=rotated).withColumn(
            "key", F.concat_ws(":", "component", "variable"))
        scores = pca.composite_scores(rows, fits, ["event_id"], rotated=rotated,
                                      keep=["report_date"])
        tests = pca.paired_tests(pca.adjacent_diffs(pca.demean_by_year(scores)))
        parts += [_section(weights, variant, "coefficient", "key",
                           ["loading", "weight"]),
                  _section(tests, variant, "paired_test", "pair",
                           ["n", "mean_diff", "t", "p_value"])]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): indicator rows with no NULL or NaN in any column.
DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM fin_indicators WHERE " + \
    " AND ".join([f"{c} IS NOT NULL AND NOT isnan({c})" for c in INDICATORS]
                 + ["event_id IS NOT NULL", "t IS NOT NULL",
                    "report_date IS NOT NULL"])
