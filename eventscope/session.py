"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions of about 256 MB: large inputs
    # get enough tasks to spread, and AQE merges small shuffle outputs
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state (one row per fetched URL) lives in RocksDB on local
    # disk with bounded memory, and is checkpointed with the stream
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state."
        "RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "eventscope.output.dir"


def build_session(master: str | None = None, app: str = "eventscope",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Executors can be lost at any time, so lineage is cut by writing to this
    shared folder (or by ``DataFrame.checkpoint``), never to a machine-local
    temporary folder.  The setting is read from the session; it is an error
    to run a job that persists data without it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    ``eventscope.output.dir`` when set, else ``<spark.checkpoint.dir>/tables``,
    else the session's warehouse folder (where Spark itself keeps managed
    tables).
    """
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    if spark.conf.get("spark.checkpoint.dir", None):
        return shared_dir(spark) + "/tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + \
        "/eventscope_tables"


def run_id() -> str:
    """A fresh identifier so every run writes to folders of its own."""
    return uuid.uuid4().hex[:12]
