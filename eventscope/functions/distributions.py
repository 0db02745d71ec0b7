"""Distribution tails evaluated inside the JVM.

Spark ships Apache Commons Math; ``try_reflect`` calls its regularized beta
and gamma functions per row, so p-values are plain Column expressions with
no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _d(col) -> Column:
    return _c(col).cast("double")


def regularized_beta(x, a, b) -> Column:
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                         _d(x), _d(a), _d(b)).cast("double")


def regularized_gamma_q(a, x) -> Column:
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                         _d(a), _d(x)).cast("double")


def t_two_sided_p(t, dof) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None)
                  .cast("double")).otherwise(
        regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))


def chi2_upper(x, k) -> Column:
    """Upper tail P(X > x) of the chi-square distribution with k dof."""
    x, k = _d(x), _d(k)
    return F.when(x.isNull() | k.isNull() | (k <= 0), F.lit(None)
                  .cast("double")).otherwise(
        F.when(x <= 0, F.lit(1.0)).otherwise(
            regularized_gamma_q(k / 2.0, x / 2.0)))


def f_upper(f, d1, d2) -> Column:
    """Upper tail P(F > f) of the F distribution with (d1, d2) dof."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when(f.isNull() | d1.isNull() | d2.isNull() | (d1 <= 0)
                  | (d2 <= 0), F.lit(None).cast("double")).otherwise(
        F.when(f <= 0, F.lit(1.0)).otherwise(
            regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)))


# Reference SQL (DuckDB) for the two-sided t tail at whole-number degrees of
# freedom, by the exact finite series of the Student t distribution function
# (theta = atan(|t| / sqrt(dof))).  Placeholders: {t} and {dof}.
T_TWO_SIDED_P_SQL = """(CASE WHEN ({t}) IS NULL OR ({dof}) IS NULL OR ({dof}) < 1
 THEN NULL
 ELSE 1 - CASE WHEN ({dof})::BIGINT % 2 = 0
   THEN sin(atan(abs({t}) / sqrt({dof}))) * list_sum(list_transform(
        range(0, (({dof})::BIGINT - 2) // 2 + 1),
        lambda k: exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1))
                  * pow(cos(atan(abs({t}) / sqrt({dof}))), 2 * k)))
   ELSE 2 / pi() * (atan(abs({t}) / sqrt({dof}))
        + sin(atan(abs({t}) / sqrt({dof}))) * cos(atan(abs({t}) / sqrt({dof})))
        * coalesce(list_sum(list_transform(
            range(0, (({dof})::BIGINT - 3) // 2 + 1),
            lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5))
                      * pow(cos(atan(abs({t}) / sqrt({dof}))), 2 * k))), 0))
 END END)"""
