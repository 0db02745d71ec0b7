"""Writing result tables.

Every write goes to a folder of its own (``.../<name>/v=<version>``), so a job
never overwrites or deletes a path that someone may be reading.

Stage tables (``save_table``) are read back by the job that wrote them.  Tables
that later jobs read by name are published: once all files of a version are
there, its name is added to the table's log, and readers take the newest name in
the log.  A write that breaks off leaves no name, so the last complete version
stays the current one.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.session import output_dir, run_id


def _new_version() -> str:
    """A name that sorts after those of all earlier versions."""
    return f"{time.time_ns():020d}_{run_id()}"


def write_version(df: DataFrame, root: str, name: str,
                  fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``."""
    path = f"{root.rstrip('/')}/{name}/v={_new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def _log(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/versions"


def publish(spark: SparkSession, path: str, root: str, name: str) -> None:
    """Make the completely written version at ``path`` the current one."""
    version = path.rsplit("/v=", 1)[-1]
    spark.createDataFrame([(version,)], "version string").coalesce(1) \
        .write.mode("append").json(_log(root, name))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest published version of ``name``; None when absent."""
    try:
        versions = spark.read.schema("version string").json(_log(root, name))
    except AnalysisException:      # nothing was published yet
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return newest and f"{root.rstrip('/')}/{name}/v={newest}"


def read_current(spark: SparkSession, name: str, root: str | None = None
                 ) -> DataFrame:
    """The newest published version of table ``name``."""
    root = root or output_dir(spark)
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no version of table {name} under {root}")
    return spark.read.parquet(path)


def save_table(spark: SparkSession, df: DataFrame, name: str,
               root: str | None = None) -> DataFrame:
    """Persist ``df`` as a new version and return the table read back.

    Reading the written files back cuts the lineage, so later stages restart
    from shared storage rather than recomputing after a lost executor.
    """
    path = write_version(df, root or output_dir(spark), name)
    return spark.read.parquet(path)


def rewrite_table(spark: SparkSession, df: DataFrame, name: str,
                  root: str | None = None) -> DataFrame:
    """Replace table ``name`` by ``df`` and return the table just written.

    ``df`` may read the current version.  Readers see that one until the new
    version is complete, and keep it if the write breaks off.
    """
    root = root or output_dir(spark)
    path = write_version(df, root, name)
    publish(spark, path, root, name)
    return spark.read.parquet(path)


def write_tables(spark: SparkSession, results: Mapping[str, DataFrame],
                 root: str | None = None) -> dict[str, DataFrame]:
    """Publish several named result tables and return them read back."""
    return {name: rewrite_table(spark, df, name, root)
            for name, df in results.items()}
