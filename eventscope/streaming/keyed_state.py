"""State per key, kept up to date from a table that is read as a stream.

A streaming aggregate holds one row for each key in Spark's state store.  Each
micro-batch appends the rows that it changed to a change table, tagged with the
batch's number.  The checkpoint holds the source offsets and the state, so a
stopped stream resumes where it was and counts nothing twice; a batch that is
repeated after a failure writes the same rows again.

After each run the newest row of every key is published as a table of its own.
Later reads take that table and only the changes since, so they don't grow with
the number of past batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.session import output_dir
from eventscope.sources.sinks import (
    current_version, read_current, rewrite_table)


def stream_folder(spark: SparkSession, source: str, name: str) -> str:
    """Checkpoint and table folder of one source, stable across runs so that a
    restart resumes the same stream."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{output_dir(spark)}/streams/{name}-{tag}"


def read_stream(spark: SparkSession, source: str, file_glob: str = "*.parquet",
                files_per_batch: int = 100) -> DataFrame:
    """The files of a table, a folder of parts or a single file, as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(
        source).schema
    # a file stream takes a single file only where the path is a pattern
    return spark.readStream.schema(schema) \
        .option("pathGlobFilter", file_glob) \
        .option("maxFilesPerTrigger", files_per_batch) \
        .parquet(f"{source[:-1]}[{source[-1]}]")


def update_state(spark: SparkSession, states: DataFrame, key: str, folder: str
                 ) -> None:
    """Process all files that are there now, then stop.

    ``states`` is a streaming aggregate with one row for each ``key``.
    """
    changes = f"{folder}/changes"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append") \
            .partitionBy("batch_id").parquet(changes)

    query = states.writeStream.outputMode("update") \
        .option("checkpointLocation", f"{folder}/checkpoint") \
        .foreachBatch(append).trigger(availableNow=True).start()
    query.awaitTermination()
    rewrite_table(spark, _newest(spark, key, folder), "state", folder)


def _newest(spark: SparkSession, key: str, folder: str) -> DataFrame:
    rows = spark.read.parquet(f"{folder}/changes")
    if current_version(spark, folder, "state"):
        known = read_current(spark, "state", folder)
        last = known.agg(F.max("batch_id")).first()[0]
        if last is not None:
            # batches are folders, so earlier ones are not read
            rows = rows.filter(F.col("batch_id") > last).unionByName(known)
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(
        F.struct(*others), "batch_id").alias("s")).select(
        key, *[f"s.{c}" for c in others])


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each key, as of the last run."""
    return read_current(spark, "state", folder).drop("batch_id")
