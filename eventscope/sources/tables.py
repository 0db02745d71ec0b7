"""Loading the study's Parquet tables.

Each raw table is a Parquet dataset named after the table inside one folder.
Doubles are read with NaN turned into SQL NULL at the boundary, so every
operator downstream sees a single notion of "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of the study and the columns each job relies on.
STUDY_TABLES = (
    "listings", "investor_registry", "holder_snapshots", "deal_events",
    "top_holders", "fin_indicators", "study_sample", "exec_pay",
    "audit_opinions", "governance_base", "related_party", "doc_manifest",
    "web_fetches",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double or float column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally projecting columns so the scan prunes."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    df = nan_to_null(df)
    ntz = [f.name for f in df.schema.fields
           if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz
                         else F.col(c) for c in df.columns])
    return df


def scan_period_panel(spark: SparkSession, paths: dict[int, str],
                      offset_col: str = "t") -> DataFrame:
    """Read one dataset per event-time offset as a single long panel.

    ``paths`` maps each offset (e.g. -1..3 years from the report date) to a
    Parquet dataset holding that offset's rows.  The offset becomes a column
    and the datasets are stacked by column name, columns missing from one of
    them being NULL there.  Nothing is read on the driver: the result is one
    plan over all the scans, so filters on the offset prune whole datasets.
    """
    if not paths:
        raise ValueError("paths must name at least one offset")
    parts = [nan_to_null(spark.read.parquet(path)).withColumn(
        offset_col, F.lit(int(k)).cast("int"))
        for k, path in sorted(paths.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
