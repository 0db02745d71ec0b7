"""Effect of a treatment on panel data, net of unit levels and of years.

The unit effects are removed by taking every column as its difference from the
unit's mean, so the fit only has as many terms as there are calendar years, no
matter how many units there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.distributions import t_two_sided_p
from eventscope.operators.describe import to_long
from eventscope.operators.moments import RELATIVE_ZERO, tree_sum
from eventscope.operators.regression import RANK_TOL


def observations(panel: DataFrame, treated: DataFrame, cols: list[str],
                 unit: str = "event_id", flag: str = "pe_yes") -> DataFrame:
    """``(unit, variable, year, post, x, value)`` per distinct observation.

    ``panel`` has an offset ``t`` and a ``report_date``; ``post`` is 1 from
    offset 0 on and ``x`` is ``post`` for treated units.  Units that
    ``treated`` lacks are left out.
    """
    # Every later step works within a unit, so the rows move only once.
    rows = panel.join(treated.select(unit, flag), unit).repartition(unit)
    post = (F.col("t") >= 0).cast("double")
    return to_long(rows, cols, [unit, flag, "t", "report_date"]).distinct() \
        .select(unit, "variable", F.year("report_date").alias("year"),
                post.alias("post"),
                F.when(F.col(flag) == 1, post).otherwise(0.0).alias("x"),
                "value")


def _within_products(obs: DataFrame, cols: list[str], years: list[int],
                     unit: str) -> np.ndarray:
    """Per variable, cross-products of [years, post, x, value] within units.

    The last row and column hold the number of observations and of units.
    """
    own = Window.partitionBy(unit, "variable")
    terms = [*[(F.col("year") == y).cast("double") for y in years],
             *map(F.col, ("post", "x", "value"))]
    size = len(terms) + 1
    order = F.array_position(F.array(*map(F.lit, cols)), F.col("variable"))
    centred = obs.select(
        (order - 1).cast("int").alias("variable"),
        (1 / F.count("*").over(own)).alias("share"),
        *[(term - F.avg(term).over(own)).alias(f"d{i}")
          for i, term in enumerate(terms)])

    def fold(batches):
        total = np.zeros((len(cols), size, size))
        for batch in batches:
            variable, share, *data = (c.to_numpy() for c in batch.columns)
            data = np.column_stack(data)
            for v in np.unique(variable):
                at = variable == v
                total[v, :-1, :-1] += data[at].T @ data[at]
                total[v, -1, -1] += share[at].sum()
                total[v, -1, 0] += at.sum()
        yield pa.RecordBatch.from_pydict({"partial": [total.tobytes()]})

    total = tree_sum(centred.mapInArrow(fold, "partial binary"))
    return (np.zeros(len(cols) * size * size) if total is None else total
            ).reshape(len(cols), size, size)


def _solve(products: np.ndarray) -> tuple[float, float, float, np.ndarray,
                                          np.ndarray] | None:
    """Effect of x, squared sums of both residuals, and the weights of the
    other terms in x and in the fit; None if the other terms determine x."""
    zz, zx, zy = products[:-2, :-2], products[:-2, -2], products[:-2, -1]
    xx, xy, yy = products[-2, -2], products[-2, -1], products[-1, -1]
    inverse = np.linalg.pinv(zz, rcond=RANK_TOL, hermitian=True)
    in_x = inverse @ zx
    free = xx - zx @ in_x
    if free <= RANK_TOL * xx:
        return None
    beta = (xy - in_x @ zy) / free
    in_fit = inverse @ (zy - beta * zx)
    left = yy - zy @ in_fit - beta * xy
    return beta, free, left if left > RELATIVE_ZERO * yy else 0.0, in_x, in_fit


def treatment_effect(panel: DataFrame, treated: DataFrame, cols: list[str],
                     unit: str = "event_id", flag: str = "pe_yes"
                     ) -> DataFrame:
    """How much more the treated units changed after offset 0, per variable.

    Least squares of each variable on unit effects, calendar years, ``post``
    and ``x`` (see ``observations``).  ``beta`` is the coefficient of ``x``;
    its error allows for any correlation within a unit.  One row per variable:
    without observations, or where the other terms determine ``x``, the
    estimates are null.
    """
    spark = panel.sparkSession
    obs = observations(panel, treated, cols, unit, flag)
    years = sorted(row[0] for row in panel.select(
        F.year("report_date")).distinct().collect())
    products = _within_products(obs, cols, years, unit)
    effects, weights = [], []
    for name, total in zip(cols, products):
        n, units = int(total[-1, 0]), round(total[-1, -1])
        found = _solve(total[:-1, :-1])
        beta, free, left = found[:3] if found else (None, None, None)
        effects.append((name, beta, free, left, n, units))
        if found:
            in_x, in_fit = (w.tolist() for w in found[3:])
            weights += [(name, year, in_x[i], in_x[-1], in_fit[i], in_fit[-1],
                         float(beta)) for i, year in enumerate(years)]
    effects = spark.createDataFrame(
        [tuple(v.item() if isinstance(v, np.generic) else v for v in row)
         for row in effects], "variable string, beta double, free double, "
        "left double, n long, events long")
    weights = spark.createDataFrame(
        weights, "variable string, year int, x_year double, x_post double, "
        "fit_year double, fit_post double, fit_x double")
    # Differences from a unit's mean multiply to its covariance.
    u = F.col("x") - F.col("x_year") - F.col("x_post") * F.col("post")
    e = (F.col("value") - F.col("fit_year") - F.col("fit_post") * F.col("post")
         - F.col("fit_x") * F.col("x"))
    spread = obs.join(F.broadcast(weights), ["variable", "year"]).groupBy(
        unit, "variable").agg((F.covar_pop(u, e) * F.count("*")).alias("s")
                              ).groupBy("variable").agg(
        F.sum(F.col("s") * F.col("s")).alias("spread"))
    zero = F.col("spread") <= RELATIVE_ZERO ** 2 * F.col("free") * F.col("left")
    error = F.when(zero, 0.0).otherwise(F.sqrt(
        F.col("spread") * F.col("events") / (F.col("events") - 1))
        / F.col("free"))
    error = F.when(F.col("left") == 0, 0.0).otherwise(error)
    return effects.join(spread, "variable", "left").withColumn(
        "std_error", error).select(
        "variable", "beta", "std_error", t_two_sided_p(
            F.when(F.col("std_error") > 0, F.col("beta") / F.col("std_error")),
            F.col("events") - 1).alias("p_value"), "n", "events")
