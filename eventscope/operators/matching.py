"""Nearest match on a number among rows with equal keys.

Pairing every row with every candidate of its group grows with the square of
the group.  Instead, rows and candidates are sorted together, cut into ranges
of about equal size wherever a group or a run of ties happens to end, and the
last candidate met on either side is carried along.  A range that starts
without one takes it from the ranges before it, of which only the outermost
candidates are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.sources.sinks import save_table


def _carried(points: DataFrame, ends: DataFrame, key: list[str], up: bool
             ) -> DataFrame:
    """Add the nearest candidate at or below (``up``) or above each point."""
    name = "below" if up else "above"
    # a candidate precedes the rows that equal it
    towards = [F.asc(c) if up else F.desc(c) for c in key] + [
        F.desc("is_candidate")]
    own = F.last(F.when(F.col("is_candidate"), F.col("point")),
                 ignorenulls=True)
    in_range = Window.partitionBy("part").orderBy(*towards).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # one row for each range of points, so a single task orders them all
    passed = Window.orderBy(F.asc("part") if up else F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1)
    outer = ends.select("part", F.last(
        "highest" if up else "lowest", ignorenulls=True).over(passed).alias(
        "carried"))
    return points.withColumn(name, own.over(in_range)).join(
        outer, "part").withColumn(name, F.coalesce(name, "carried")).drop(
        "carried")


def nearest_match(spark: SparkSession, rows: DataFrame, candidates: DataFrame,
                  by: list[str], on: str, key: str,
                  ranges: int | None = None) -> DataFrame:
    """The candidate nearest in ``on`` among those equal in ``by``.

    Returns one row for each row of ``rows`` that has a match: ``key``,
    ``match``, the key of its candidate, and ``gap``, their distance.  Of
    candidates equally near the smallest key wins, and one may match many rows.
    Rows and candidates with a null or NaN in ``by`` or ``on`` take no part.
    ``ranges`` fixes the number of ranges that points are cut into.
    """
    sort_key = [f"by{i}" for i in range(len(by))] + ["value"]

    def sides(df: DataFrame) -> DataFrame:
        named = df.select(*[F.col(c).alias(n) for c, n in zip(by, sort_key)],
                          F.col(on).cast("double").alias("value"),
                          F.col(key).alias("id"))
        return named.dropna(subset=sort_key).filter(~F.isnan("value"))

    unique = sides(candidates).groupBy(*sort_key).agg(F.min("id").alias("id"))
    points = unique.withColumn("is_candidate", F.lit(True)).unionByName(
        sides(rows).withColumn("is_candidate", F.lit(False)))
    cut = [*sort_key, "id"]
    dealt = points.repartitionByRange(ranges, *cut) if ranges else \
        points.repartitionByRange(*cut)
    # written once, so that every later step sees the same ranges
    points = save_table(spark, dealt.withColumn(
        "part", F.spark_partition_id()), "match_points").withColumn(
        "point", F.struct(*sort_key, "id"))
    candidate = F.when(F.col("is_candidate"), F.col("point"))
    ends = points.groupBy("part").agg(F.min(candidate).alias("lowest"),
                                      F.max(candidate).alias("highest"))
    found = _carried(_carried(points, ends, sort_key, True), ends, sort_key,
                     False).filter("NOT is_candidate")

    def option(side: str):
        same = F.lit(True)
        for name in sort_key[:-1]:
            same = same & (F.col(f"{side}.{name}") == F.col(name))
        return F.when(same, F.struct(
            F.abs(F.col("value") - F.col(f"{side}.value")).alias("gap"),
            F.col(f"{side}.id").alias("match")))

    best = F.array_min(F.array_compact(F.array(option("below"),
                                               option("above"))))
    return found.select(F.col("id").alias(key), best.alias("best")).filter(
        "best IS NOT NULL").select(key, "best.match", "best.gap")
