"""Exact percentiles with linear interpolation, computed without sorting a
whole group in one task.

The value at 0-based rank h = (n - 1) q, interpolated between the order
statistics floor(h) and floor(h) + 1, is found in three passes:

1. per group: n and approximate percentiles just below and just above q
   (``percentile_approx`` merges bounded sketches across tasks);
2. per group and q: how many values fall below the bracket and inside it;
   a bracket that misses a target rank (possible only for small groups) is
   widened to the whole range;
3. an order statistic that equals a bracket end is read from the counts
   at the ends; only the values strictly inside a bracket are ranked, which
   is a small fraction of the group (a few n / accuracy rows) however many
   values are tied, e.g. a third of the rows at zero.

Only per-group parameters (groups x probabilities rows) are ever broadcast,
and only when the caller states that the groups are few (``few_groups``:
keys such as variable names or cohorts, bounded by the request); otherwise
they are joined by a shuffle, which AQE may still turn into a broadcast
once it has measured them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000
# Half-width of the bracket in probability units; three times the sketch's
# rank error so the bracket contains the target ranks for large groups.
MARGIN = 3.0 / ACCURACY


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: list[float], accuracy: int = ACCURACY,
                    few_groups: bool = True) -> DataFrame:
    """Rows (keys..., qi, q, quantile) for every group with a value.

    ``df`` holds one value per row; NULL values are ignored.  Pass
    ``few_groups=False`` when ``keys`` may have many distinct values.
    """
    params = F.broadcast if few_groups else (lambda d: d)
    vals = df.select(*keys, F.col(value).cast("double").alias("v")) \
        .filter(F.col("v").isNotNull())
    margin = max(MARGIN, 3.0 / accuracy)
    lows = [max(0.0, q - margin) for q in probs]
    highs = [min(1.0, q + margin) for q in probs]
    first = vals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", lows, accuracy).alias("lo_arr"),
        F.percentile_approx("v", highs, accuracy).alias("hi_arr"))
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"))
                   for i, q in enumerate(probs)])
    brackets = first.select(*keys, "n", "lo_arr", "hi_arr",
                            F.explode(qs).alias("p")).select(
        *keys, "n", F.col("p.qi").alias("qi"), F.col("p.q").alias("q"),
        F.col("lo_arr")[F.col("p.qi")].alias("lo"),
        F.col("hi_arr")[F.col("p.qi")].alias("hi"))
    h = (F.col("n") - 1).cast("double") * F.col("q")
    brackets = brackets.withColumn("r_lo", F.floor(h).cast("long")) \
        .withColumn("frac", h - F.floor(h)) \
        .withColumn("r_hi", F.least(F.col("r_lo") + 1, F.col("n") - 1))
    # pass 2: counts below, at and inside each bracket
    joined = vals.join(params(brackets.select(*keys, "qi", "lo", "hi")),
                       keys, "inner")
    counts = joined.groupBy(*keys, "qi").agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"),
        F.count_if(F.col("v") <= F.col("hi")).alias("upto"),
        F.count_if(F.col("v") == F.col("lo")).alias("at_lo"),
        F.count_if(F.col("v") == F.col("hi")).alias("at_hi"))
    b = brackets.join(counts, keys + ["qi"], "inner")
    ok = (F.col("below") <= F.col("r_lo")) & (F.col("upto") > F.col("r_hi"))

    def direct(rank: str) -> Column:
        # an order statistic tied with a bracket end needs no ranking
        return (F.when(~F.col("ok"), F.lit(None).cast("double"))
                .when(F.col(rank) < F.col("below") + F.col("at_lo"),
                      F.col("lo"))
                .when(F.col(rank) >= F.col("upto") - F.col("at_hi"),
                      F.col("hi")))

    b = b.withColumn("ok", ok).select(
        *keys, "qi", "q", "r_lo", "r_hi", "frac", "ok", "lo", "hi",
        F.when(F.col("ok"), F.col("below") + F.col("at_lo"))
        .otherwise(F.lit(0)).alias("offset"),
        direct("r_lo").alias("a_dir"), direct("r_hi").alias("b_dir"))
    # pass 3: rank only the values strictly inside the bracket (or the whole
    # group when the bracket missed, which happens only for small groups)
    need = b.filter(F.col("a_dir").isNull() | F.col("b_dir").isNull()) \
        .select(*keys, "qi", "ok", "lo", "hi", "offset", "r_lo", "r_hi")
    cand = vals.join(params(need), keys, "inner").filter(
        ~F.col("ok") | ((F.col("v") > F.col("lo"))
                        & (F.col("v") < F.col("hi"))))
    w = Window.partitionBy(*keys, "qi").orderBy("v")
    ranked = cand.withColumn(
        "rank", F.col("offset") + F.row_number().over(w) - 1)
    picked = ranked.filter((F.col("rank") == F.col("r_lo"))
                           | (F.col("rank") == F.col("r_hi"))) \
        .groupBy(*keys, "qi").agg(
            F.max(F.when(F.col("rank") == F.col("r_lo"), F.col("v")))
            .alias("a_win"),
            F.max(F.when(F.col("rank") == F.col("r_hi"), F.col("v")))
            .alias("b_win"))
    out = b.join(picked, keys + ["qi"], "left").select(
        *keys, "qi", "q", "frac",
        F.coalesce("a_dir", "a_win").alias("a"),
        F.coalesce("b_dir", "b_win").alias("b"))
    return out.select(
        *keys, "qi", "q",
        F.when(F.col("frac") == 0, F.col("a"))
        .otherwise(F.col("a") + (F.col("b") - F.col("a")) * F.col("frac"))
        .alias("quantile"))


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]
                     ) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns, returned to the driver.

    The result has len(cols) x len(probs) numbers, bounded by the request,
    not by the data.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"),
                 F.col(c).cast("double").alias("value")) for c in cols]))
        .alias("s")).select("s.variable", "s.value")
    rows = exact_quantiles(long, ["variable"], "value", probs).collect()
    out = {c: [None] * len(probs) for c in cols}
    for r in rows:
        out[r["variable"]][r["qi"]] = r["quantile"]
    return out
