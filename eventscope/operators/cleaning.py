"""Cleaning steps for the per-event study sample and the indicator panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.operators.quantiles import column_quantiles

# Label given to folded rare categories ("other").
OTHER = "其他"

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL (and no NaN) in any column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        bad = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
        cond = cond & ~bad
    return df.filter(cond)


def fill_missing(df: DataFrame, value=0, text_value: str = "0") -> DataFrame:
    """Replace NULL / NaN numerics by ``value`` and NULL strings by text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(c.isNull() | F.isnan(c), F.lit(value)
                               .cast(f.dataType)).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, NUMERIC):
            cols.append(F.coalesce(c, F.lit(value).cast(f.dataType))
                        .alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit(text_value)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def winsorize(df: DataFrame, cols: list[str], lower: float = 0.01,
              upper: float = 0.99) -> DataFrame:
    """Clip each column to its own exact percentiles; keep every row.

    Bounds come from the column's non-NULL values (linear interpolation);
    NULLs stay NULL (a ``when`` chain, since ``least``/``greatest`` would
    turn a NULL into a bound).
    """
    bounds = column_quantiles(df, cols, [lower, upper])
    out = []
    for name in df.columns:
        if name in cols and bounds[name][0] is not None:
            lo, hi = bounds[name]
            c = F.col(name)
            out.append(F.when(c < F.lit(lo), F.lit(lo))
                       .when(c > F.lit(hi), F.lit(hi)).otherwise(c)
                       .alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def collapse_rare(df: DataFrame, col: str, max_count: int = 1,
                  other: str = OTHER, out: str | None = None) -> DataFrame:
    """Relabel categories occurring in at most ``max_count`` rows as other.

    Counts are taken once over the whole input; NULL is not a category.
    """
    if max_count < 1:
        raise ValueError("max_count must be a positive integer")
    target = out or col
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count("*").alias("_n")))
    rare = (counts.filter(F.col("_n") <= max_count)
                             .select(col, F.lit(True).alias("_rare")))
    j = df.join(rare, col, "left")
    lab = F.when(F.col("_rare"), F.lit(other)).otherwise(F.col(col))
    cols = [lab.alias(target) if c == target else F.col(c)
            for c in df.columns]
    if target not in df.columns:
        cols.append(lab.alias(target))
    return j.select(*cols)


def subsample(df: DataFrame, flag: str, value) -> DataFrame:
    return df.filter(F.col(flag) == value)


def sorted_levels(df: DataFrame, col: str) -> list:
    """Distinct non-NULL levels in sorted order (bounded by the level count).

    Strings sort by code point (Spark compares UTF-8 bytes, which orders
    the same way); numbers numerically.
    """
    return sorted_levels_of(df, [col])[col]


def sorted_levels_of(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Sorted distinct non-NULL levels of several columns in one job.

    Each task keeps a set per column and the sets are merged, so the work
    and the result are bounded by the level counts, not by the rows.
    """
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"_l{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: list(row[i]) for i, c in enumerate(cols)}


def dummy_encode_long(df: DataFrame, key: str, specs: dict[str, list]
                      ) -> DataFrame:
    """Long indicator table: (key, variable, level, value) per non-baseline
    level; a NULL category gives 0.0 for every level."""
    items = []
    for var, levels in specs.items():
        for lv in levels[:-1]:
            items.append(F.struct(
                F.lit(var).alias("variable"), F.lit(str(lv)).alias("level"),
                F.coalesce((F.col(var) == F.lit(lv)).cast("double"),
                           F.lit(0.0)).alias("value")))
    if not items:
        schema = f"{key} long, variable string, level string, value double"
        return df.sparkSession.createDataFrame([], schema)
    return df.select(key, F.explode(F.array(*items)).alias("d")).select(
        key, "d.variable", "d.level", "d.value")
