"""Round trips of the table readers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventscope.sources.sinks import (
    current_version, read_current, rewrite_table, write_tables)
from eventscope.sources.tables import read_table, scan_period_panel


def test_period_panel_round_trip(spark, sf001):
    panel = read_table(spark, sf001, "fin_indicators")
    folder = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    offsets = [r.t for r in panel.select("t").distinct().collect()]
    paths = {}
    for k in offsets:
        paths[k] = os.path.join(folder, f"t{k}.parquet")
        part = panel.filter(F.col("t") == k).drop("t")
        if k == max(offsets):
            part = part.drop("roe")     # a column one period lacks
        part.write.parquet(paths[k])
    got = scan_period_panel(spark, paths)
    assert sorted(got.columns) == sorted(panel.columns)
    want = panel.withColumn("roe", F.when(F.col("t") != max(offsets),
                                          F.col("roe")))
    cols = sorted(panel.columns)
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_period_panel_needs_an_offset(spark):
    with pytest.raises(ValueError):
        scan_period_panel(spark, {})


def test_a_broken_write_leaves_the_last_version(spark, tmp_path):
    root = str(tmp_path)
    assert current_version(spark, root, "t") is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, "t", root)
    rewrite_table(spark, spark.range(3), "t", root)
    old = read_current(spark, "t", root)
    breaks = spark.range(100, numPartitions=4).withColumn("bad", F.when(
        F.col("id") == 99, F.raise_error(F.lit("out of disk"))))
    with pytest.raises(Exception, match="out of disk"):
        rewrite_table(spark, breaks, "t", root)
    assert read_current(spark, "t", root).count() == 3
    # a new version may be made from the one that it replaces
    rewrite_table(spark, old.union(old), "t", root)
    assert read_current(spark, "t", root).count() == 6 and old.count() == 3


def test_result_tables_are_found_by_name(spark, tmp_path):
    written = write_tables(spark, {"a": spark.range(2), "b": spark.range(5)},
                           str(tmp_path))
    assert {n: df.count() for n, df in written.items()} == {"a": 2, "b": 5}
    assert read_current(spark, "b", str(tmp_path)).count() == 5
