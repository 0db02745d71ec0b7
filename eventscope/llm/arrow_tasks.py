"""Running a per-batch Python function over the partitions of a DataFrame."""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# A worker turns the column lists of one slice into output column lists.
Worker = Callable[..., Iterable[dict]]

# Rows handed to a worker at once: a slice ends when its rows hold this many
# bytes, so a run of very long texts does not fill a task's memory.
SLICE_BYTES = 2 << 20
# Spark's bound on the bytes that it hands to a Python process at once.  Each task
# holds such a batch several times over, on both sides.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Functions whose latest model this process keeps.
_MODELS: list = []


def kept_model(build: Callable) -> Callable:
    """Let a process keep the latest result of ``build`` for its next tasks."""
    _MODELS.append(lru_cache(maxsize=1)(build))
    return _MODELS[-1]


def free_models(but: Callable | None = None) -> None:
    """Free what earlier tasks of this process kept, except for one model.

    Spark runs the tasks of later jobs in the same processes, where the models
    of jobs that have ended would still fill an executor's memory.
    """
    for model in _MODELS:
        if model is not but and model.cache_info().currsize:
            model.cache_clear()
            gc.collect()


def _slices(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``SLICE_BYTES`` bytes."""
    pieces = max(1, -(-batch.nbytes // SLICE_BYTES))
    step = max(1, -(-batch.num_rows // pieces))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def _bound_batches(spark: SparkSession) -> None:
    """Have Spark pass rows on in slices, unless the session's are smaller.

    Spark reads the setting when a job starts, so it stays for the session.
    """
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(
        BATCH_SETTING).lower()).groups()
    size = int(number) << 10 * " kmgtp".index(unit or " ")
    if not 0 < size <= SLICE_BYTES:
        spark.conf.set(BATCH_SETTING, str(SLICE_BYTES))


def map_slices(df: DataFrame, start: Callable[[], Worker], schema: str,
               model: Callable | None = None) -> DataFrame:
    """Apply a worker to every slice of rows of ``df``.

    ``start`` runs once per task and returns the worker, so models and caches
    are built once per task.  The worker takes one Python list per column of
    ``df`` and yields dicts of output columns.  ``model`` names the
    ``kept_model`` that ``start`` asks for; all others are freed.
    """
    _bound_batches(df.sparkSession)
    out_type = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_type)

    def run(batches):
        free_models(but=model)
        worker = start()
        for batch in batches:
            for piece in _slices(batch):
                columns = [column.to_pylist() for column in piece.columns]
                for out in worker(*columns):
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.mapInArrow(run, out_type)
