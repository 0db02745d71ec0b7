"""Sampling adequacy, principal components and composite scores.

The fit works on the correlation matrix R of p indicators, one fit per group
(event-time offset).  R comes from one grouped co-moment aggregate, so only
p x p matrices reach the driver; everything that grows with the rows (the
per-row component scores and the composite score) is a linear Column
expression evaluated on the executors.

Definitions (R = V diag(lambda) V', eigenvalues in descending order):

* loadings L = V_k sqrt(lambda_k) for the k components with eigenvalue
  strictly above the threshold; each column is flipped so that its sum is
  positive (or, when the sum is about zero, its first non-zero entry);
* variance share of component j = lambda_j / p;
* score weights W = R^-1 L; scores = Z W with Z standardised by the
  population standard deviation;
* composite = sum_j score_j * share_j, not renormalised;
* varimax rotation with Kaiser row normalisation, at most 500 iterations,
  relative tolerance 1e-5; a single component is left as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.distributions import chi2_upper
from eventscope.operators.cleaning import drop_incomplete_rows
from eventscope.operators.moments import Moments, grouped_moments

EIGEN_THRESHOLD = 1.0
VARIMAX_MAX_ITER = 500
VARIMAX_TOL = 1e-5


def complete_rows(panel: DataFrame) -> DataFrame:
    """Rows that enter the fit: exact copies once, no missing value at all."""
    return drop_incomplete_rows(panel).distinct()


def _inverse(r: np.ndarray) -> np.ndarray | None:
    if not np.all(np.isfinite(r)):
        return None
    if np.linalg.cond(r) > 1e12:
        return None
    return np.linalg.inv(r)


def kmo_statistic(r: np.ndarray) -> float | None:
    """Overall Kaiser-Meyer-Olkin measure; None when R is singular."""
    c = _inverse(r)
    if c is None:
        return None
    d = np.sqrt(np.outer(np.diag(c), np.diag(c)))
    a = -c / d
    off = ~np.eye(r.shape[0], dtype=bool)
    r2 = float(np.sum(r[off] ** 2))
    a2 = float(np.sum(a[off] ** 2))
    return r2 / (r2 + a2)


def bartlett_chi2(r: np.ndarray, n: int) -> float | None:
    """Bartlett's sphericity statistic -ln det(R) (n - 1 - (2p + 5) / 6)."""
    if not np.all(np.isfinite(r)):
        return None
    sign, logdet = np.linalg.slogdet(r)
    if sign <= 0:
        return None
    p = r.shape[0]
    return float(-logdet * (n - 1 - (2 * p + 5) / 6.0))


def fix_signs(loadings: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Flip each column so that its sum (or first non-zero entry) is > 0."""
    out = loadings.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        s = col.sum()
        if abs(s) <= tol * max(1.0, np.abs(col).sum()):
            nz = col[np.abs(col) > tol]
            flip = nz.size > 0 and nz[0] < 0
        else:
            flip = s < 0
        if flip:
            out[:, j] = -col
    return out


def varimax(loadings: np.ndarray, max_iter: int = VARIMAX_MAX_ITER,
            tol: float = VARIMAX_TOL) -> np.ndarray:
    """Kaiser-normalised varimax rotation of a p x k loading matrix.

    Each step takes the orthogonal matrix nearest (by SVD) to the gradient
    of the varimax criterion; iteration stops when the criterion grows by a
    relative amount below ``tol``.
    """
    p, k = loadings.shape
    if k < 2:
        return loadings.copy()
    h = np.sqrt(np.sum(loadings ** 2, axis=1))
    h[h == 0] = 1.0
    x = loadings / h[:, None]
    rot = np.eye(k)
    crit = 0.0
    for _ in range(max_iter):
        b = x @ rot
        grad = x.T @ (b ** 3 - b @ np.diag(np.sum(b ** 2, axis=0)) / p)
        u, s, vt = np.linalg.svd(grad)
        rot = u @ vt
        prev, crit = crit, float(np.sum(s))
        if crit < prev * (1 + tol):
            break
    return (x @ rot) * h[:, None]


@dataclass(frozen=True)
class PcaFit:
    """One principal-component fit of a group's correlation matrix."""

    moments: Moments
    eigenvalues: np.ndarray
    k: int
    loadings: np.ndarray
    weights: np.ndarray
    rotated: np.ndarray
    rotated_weights: np.ndarray

    @property
    def p(self) -> int:
        return len(self.moments.columns)

    @property
    def shares(self) -> np.ndarray:
        return self.eigenvalues / self.p

    @property
    def rotated_variance(self) -> np.ndarray:
        return np.sum(self.rotated ** 2, axis=0)

    @property
    def rotated_shares(self) -> np.ndarray:
        return self.rotated_variance / self.p


def fit_pca(m: Moments, threshold: float = EIGEN_THRESHOLD) -> PcaFit:
    r = m.corr
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = int(np.sum(vals > threshold))
    lk = fix_signs(vecs[:, :k] * np.sqrt(np.clip(vals[:k], 0, None)))
    rot = fix_signs(varimax(lk))
    # L / lambda solves R W = L without an inverse, also where R is singular
    weights = lk / vals[:k]
    return PcaFit(m, vals, k, lk, weights, rot, weights @ (weights.T @ rot))


def fit_by_group(rows: DataFrame, cols: list[str], by: str = "t",
                 threshold: float = EIGEN_THRESHOLD) -> dict:
    """One fit per value of ``by`` over already complete rows.

    A group with a single row or a constant column cannot be fitted; the error
    names all such groups, so none is left out unnoticed.
    """
    moments = {key[0]: m for key, m in
               grouped_moments(rows, cols, [by]).items()}
    unfit = sorted(g for g, m in moments.items()
                   if m.n < 2 or not np.all(m.std > 0))
    if unfit:
        raise ValueError("a single complete row or a constant column rules "
                         f"out a fit for {by} = {', '.join(map(str, unfit))}")
    return {g: fit_pca(m, threshold) for g, m in moments.items()}


def require_components(fits: dict, by: str = "t") -> None:
    empty = sorted(g for g, f in fits.items() if f.k == 0)
    if empty:
        raise ValueError(
            f"no principal component has an eigenvalue above the threshold "
            f"for {by} = {', '.join(map(str, empty))}")


def _spark(df_or_spark) -> SparkSession:
    return df_or_spark if isinstance(df_or_spark, SparkSession) \
        else df_or_spark.sparkSession


def adequacy_table(spark, fits_or_moments: dict, by: str = "t") -> DataFrame:
    """Per group: n, KMO, Bartlett chi-square, dof, upper tail, doubled p."""
    rows = []
    for g in sorted(fits_or_moments):
        m = fits_or_moments[g]
        m = m.moments if isinstance(m, PcaFit) else m
        r = m.corr
        p = r.shape[0]
        rows.append((g, m.n, kmo_statistic(r), bartlett_chi2(r, m.n),
                     p * (p - 1) // 2))
    schema = (f"{by} int, n bigint, kmo double, chi2 double, dof int")
    df = _spark(spark).createDataFrame(rows, schema)
    up = chi2_upper("chi2", "dof")
    return df.withColumn("p_upper", up).withColumn("p_value", up * 2.0)


def variance_table(spark, fits: dict, by: str = "t") -> DataFrame:
    rows = []
    for g in sorted(fits):
        f = fits[g]
        cum = np.cumsum(f.shares)
        for j, (ev, sh) in enumerate(zip(f.eigenvalues, f.shares)):
            rows.append((g, j + 1, float(ev), float(sh), float(cum[j])))
    return _spark(spark).createDataFrame(
        rows, f"{by} int, component int, eigenvalue double, share double, "
              "cumulative double")


def retain_table(spark, fits: dict, by: str = "t") -> DataFrame:
    require_components(fits, by)
    rows = [(g, fits[g].k, float(np.sum(fits[g].shares[:fits[g].k])))
            for g in sorted(fits)]
    return _spark(spark).createDataFrame(
        rows, f"{by} int, k int, retained_share double")


def communality_table(spark, fits: dict, by: str = "t") -> DataFrame:
    rows = []
    for g in sorted(fits):
        f = fits[g]
        ext = np.sum(f.loadings ** 2, axis=1)
        for i, c in enumerate(f.moments.columns):
            rows.append((g, c, 1.0, float(ext[i])))
    return _spark(spark).createDataFrame(
        rows, f"{by} int, variable string, initial double, extracted double")


def coefficient_table(spark, fits: dict, by: str = "t",
                      rotated: bool = False) -> DataFrame:
    """Loading and score weight per group, variable and component."""
    rows = []
    for g in sorted(fits):
        f = fits[g]
        lo = f.rotated if rotated else f.loadings
        w = f.rotated_weights if rotated else f.weights
        for i, c in enumerate(f.moments.columns):
            for j in range(f.k):
                rows.append((g, c, j + 1, float(lo[i, j]),
                             float(w[i, j])))
    return _spark(spark).createDataFrame(
        rows, f"{by} int, variable string, component int, loading double, "
              "weight double")


def varimax_table(spark, fits: dict, by: str = "t") -> DataFrame:
    rows = []
    for g in sorted(fits):
        f = fits[g]
        var, share = f.rotated_variance, f.rotated_shares
        for i, c in enumerate(f.moments.columns):
            for j in range(f.k):
                rows.append((g, c, j + 1, float(f.rotated[i, j]),
                             float(var[j]), float(share[j])))
    return _spark(spark).createDataFrame(
        rows, f"{by} int, variable string, component int, loading double, "
              "rotated_variance double, rotated_share double")


def _linear(cols: list[str], coef: np.ndarray, offset: float) -> Column:
    expr = F.lit(-float(offset))
    for c, a in zip(cols, coef):
        expr = expr + F.col(c) * F.lit(float(a))
    return expr


def _standardised_terms(f: PcaFit, w: np.ndarray):
    """Coefficients a (p x k) and offsets b (k) with Z W = X a - b."""
    m = f.moments
    a = w / m.std[:, None]
    b = m.mean @ a
    return a, b


def _by_group(by: str, exprs: dict) -> Column:
    out = None
    for g, e in exprs.items():
        out = (F.when(F.col(by) == F.lit(g), e) if out is None
               else out.when(F.col(by) == F.lit(g), e))
    return out if out is not None else F.lit(None)


def component_scores(rows: DataFrame, fits: dict, ids: list[str],
                     by: str = "t", rotated: bool = False) -> DataFrame:
    """Long table of per-row component scores, one row per component.

    Each group's standardisation and weights are folded into constants of a
    linear expression, so scoring is a narrow projection with no join.
    """
    require_components(fits, by)
    exprs = {}
    for g, f in fits.items():
        w = f.rotated_weights if rotated else f.weights
        a, b = _standardised_terms(f, w)
        cols = list(f.moments.columns)
        exprs[g] = F.array(*[F.struct(
            F.lit(j + 1).alias("component"),
            _linear(cols, a[:, j], b[j]).alias("score"))
            for j in range(f.k)])
    if not exprs:
        exprs = {None: F.array().cast("array<struct<component:int,"
                                      "score:double>>")}
    scored = rows.select(
        *ids, by, F.explode(_by_group(by, exprs)).alias("s"))
    return scored.select(*ids, by, F.col("s.component").cast("int")
                         .alias("component"), F.col("s.score"))


def composite_scores(rows: DataFrame, fits: dict, ids: list[str],
                     by: str = "t", rotated: bool = False,
                     keep: list[str] = ()) -> DataFrame:
    """sum_j score_j * share_j per row as one linear expression per group."""
    require_components(fits, by)
    exprs = {}
    for g, f in fits.items():
        w = f.rotated_weights if rotated else f.weights
        shares = (f.rotated_shares if rotated else f.shares)[:f.k]
        a, b = _standardised_terms(f, w)
        exprs[g] = _linear(list(f.moments.columns), a @ shares,
                           float(b @ shares))
    return rows.select(*ids, by, *keep, _by_group(by, exprs).cast("double")
                       .alias("composite"))


def year_means(scores: DataFrame, date: str = "report_date",
               value: str = "composite") -> DataFrame:
    """Mean score per calendar year of ``date``, pooled over all offsets."""
    return scores.groupBy(F.year(date).alias("year")).agg(
        F.avg(value).alias(f"mean_{value}"),
        F.count(value).alias("n"))


def demean_by_year(scores: DataFrame, date: str = "report_date",
                   value: str = "composite") -> DataFrame:
    """Score minus its report year's pooled mean.

    The year means form a table with one row per calendar year, so they are
    aggregated separately and broadcast back; a window partitioned by year
    would instead put each whole year into a single task.
    """
    # one row per calendar year of the report dates: bounded by the calendar
    means = F.broadcast(year_means(scores, date, value).select(
        "year", f"mean_{value}"))
    return scores.withColumn("year", F.year(date)).join(means, "year", "left") \
        .withColumn("adjusted", F.col(value) - F.col(f"mean_{value}")) \
        .drop("year", f"mean_{value}")


def offset_values(df: DataFrame, key: str, value: str, offsets: list[int],
                  by: str = "t") -> DataFrame:
    """One row per ``key`` with the value at each offset as a column."""
    return df.groupBy(key).agg(*[
        F.max(F.when(F.col(by) == F.lit(o), F.col(value))).alias(f"_v{i}")
        for i, o in enumerate(offsets)])


def adjacent_diffs(adjusted: DataFrame, key: str = "event_id",
                   value: str = "adjusted", offsets=(-1, 0, 1, 2, 3),
                   prefix: str = "d") -> DataFrame:
    """Changes between adjacent offsets, paired on ``key``."""
    w = offset_values(adjusted, key, value, list(offsets))
    return w.select(key, *[(F.col(f"_v{i + 1}") - F.col(f"_v{i}"))
                           .alias(f"{prefix}{i}")
                           for i in range(len(offsets) - 1)])


def baseline_diffs(adjusted: DataFrame, key: str = "event_id",
                   value: str = "adjusted", offsets=(-1, 0, 1, 2, 3),
                   prefix: str = "c") -> DataFrame:
    """Changes from the first (pre-event) offset to each later one."""
    w = offset_values(adjusted, key, value, list(offsets))
    return w.select(key, *[(F.col(f"_v{i + 1}") - F.col("_v0"))
                           .alias(f"{prefix}{i}")
                           for i in range(len(offsets) - 1)])


def _pair_labels(offsets) -> list[str]:
    def lab(o):
        return f"t{o}"
    return [f"{lab(b)}-{lab(a)}" for a, b in zip(offsets[:-1], offsets[1:])]


PAIR_LABELS = _pair_labels((-1, 0, 1, 2, 3))


def paired_tests(diffs: DataFrame, labels=PAIR_LABELS, prefix: str = "d"
                 ) -> DataFrame:
    """One-sample t-test against 0 of each difference column."""
    from eventscope.operators.describe import ttest_one_sample
    cols = [f"{prefix}{i}" for i in range(len(labels))]
    t = ttest_one_sample(diffs, cols)
    names = F.create_map(*[x for c, lab in zip(cols, labels)
                           for x in (F.lit(c), F.lit(lab))])
    return t.select(F.element_at(names, F.col("variable")).alias("pair"),
                    "n", F.col("mean").alias("mean_diff"), "t", "p_value")

