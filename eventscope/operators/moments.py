"""Grouped co-moment aggregates: the only statistics that reach the driver.

Correlation-based methods (adequacy tests, principal components, variance
inflation) need, per group, the mean vector and the covariance matrix of p
columns.  They are computed in one Spark aggregate with partial (map-side)
aggregation, so the driver receives p*(p+3)/2 numbers per group no matter
how many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Sample size, means and population covariance of ``columns``."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations (divisor n)."""
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def corr(self) -> np.ndarray:
        s = self.std
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(s, s)
        np.fill_diagonal(r, 1.0)
        return r


def grouped_moments(df: DataFrame, cols: list[str], by: list[str] = ()
                    ) -> dict[tuple, Moments]:
    """Means and population covariances of ``cols`` per ``by`` group.

    Rows are taken as given (filter incomplete rows first).  Spark's
    ``covar_pop`` merges partial results with a numerically stable update,
    so no raw sums of squares are formed.
    """
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        key = tuple(row[b] for b in by)
        mean = np.array([row[f"_m{i}"] for i in range(p)], dtype=float)
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                v = row[f"_c{i}_{j}"]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
        out[key] = Moments(tuple(cols), int(row["_n"]), mean, cov)
    return out


# Sums of squares below this share of the raw (shifted) sum are rounding.
RELATIVE_ZERO = 1e-12


def _add(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return a + b


def tree_sum(partials: DataFrame) -> np.ndarray | None:
    """Element-wise sum of one-column ``binary`` rows holding float64
    vectors, combined in a tree so no single task receives every partial."""
    nparts = max(1, partials.rdd.getNumPartitions())
    depth = 2 if nparts <= 64 else 3
    return partials.rdd.map(lambda r: np.frombuffer(r[0], dtype=np.float64)) \
        .treeAggregate(None, _add, _add, depth=depth)


@dataclass(frozen=True)
class PairwiseMoments:
    """Centred co-moments of every column pair over pairwise-complete rows:
    ``n[i, j]`` rows where both are present, ``sxy[i, j]`` the sum of
    (x_i - mean_i)(x_j - mean_j) over them, ``sxx[i, j]`` the sum of
    (x_i - mean_i)^2 over the same rows (and ``sxx.T`` gives x_j's)."""

    columns: tuple[str, ...]
    n: np.ndarray
    sxy: np.ndarray
    sxx: np.ndarray

    def corr(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.sxy / np.sqrt(self.sxx * self.sxx.T)
        r[(self.n < 2) | ~np.isfinite(r)] = np.nan
        return np.clip(r, -1.0, 1.0)


def pairwise_moments(df: DataFrame, cols: list[str]) -> PairwiseMoments:
    """Pairwise-complete co-moments of ``cols`` in two light passes.

    Pass one takes each column's mean; pass two folds, per task, the
    shifted values into matrix products (NumPy on Arrow batches) and sums
    the small partials in a tree.  Shifting by the mean keeps the raw sums
    well conditioned.
    """
    import pyarrow as pa
    p = len(cols)
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}")
                   for i, c in enumerate(cols)]).first()
    shift = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else 0.0
                      for i in range(p)])
    data = df.select(*[F.col(c).cast("double").alias(f"_v{i}")
                       for i, c in enumerate(cols)])

    def fold(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(i).to_numpy(
                zero_copy_only=False).astype(float) for i in range(p)])
            m = np.isfinite(x).astype(float)
            z = np.where(m > 0, x - shift, 0.0)
            part = np.concatenate([(m.T @ m).ravel(), (z.T @ m).ravel(),
                                   ((z * z).T @ m).ravel(),
                                   (z.T @ z).ravel()])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([acc.tobytes()], pa.binary())], ["partial"])

    total = tree_sum(data.mapInArrow(fold, "partial binary"))
    if total is None:
        total = np.zeros(4 * p * p)
    n, sz, szz, szw = (total[k * p * p:(k + 1) * p * p].reshape(p, p)
                       for k in range(4))
    # sz[i, j] = sum of z_i where both present; centre within each pair.
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_i = np.where(n > 0, sz / n, 0.0)
        sxy = szw - sz * sz.T / np.where(n > 0, n, 1.0)
        sxx = szz - n * mean_i * mean_i
    # A column that is constant on a pair's rows has an exact zero sum of
    # squares; what the shifted raw sums leave there is rounding only.
    sxx = np.where(sxx <= RELATIVE_ZERO * szz, 0.0, sxx)
    return PairwiseMoments(tuple(cols), n, sxy, sxx)
