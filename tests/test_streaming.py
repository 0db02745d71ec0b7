"""Streams over the fetch log and the holder lists: each equals the batch aggregate under any batching, keeps
newer states against late rows, and resumes without double counting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from eventscope.jobs.streams import fetch_log_stream, pe_position_stream
from eventscope.sources.tables import read_table
from eventscope.streaming.fetch_log import fetch_state, run_fetch_state
from eventscope.streaming.keyed_state import current_state
from eventscope.streaming.positions import run_positions
from tests.conftest import assert_same, duck


def _write(folder, name, rows):
    table = pa.table({
        "url": pa.array([r[0] for r in rows], pa.string()),
        "kind": pa.array(["landing"] * len(rows), pa.string()),
        "status": pa.array([r[1] for r in rows], pa.int32()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
        "html": pa.array([None] * len(rows), pa.string()),
        "content": pa.array([r[3] for r in rows], pa.binary()),
        "saved_path": pa.array([None] * len(rows), pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_stream_late_rows_ties_and_restart(spark):
    src = tempfile.mkdtemp(prefix="fetchlog-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="fetchstate-", dir="/tmp")
    t = [dt.datetime(2021, 1, d) for d in range(1, 6)]
    _write(src, "web_fetches-1.parquet",
           [("u1", 503, t[2], None), ("u2", 200, t[0], b"x")])
    run_fetch_state(spark, src, folder=state)
    # later file: an older (late) row for u1, a tie for u2, a new url
    _write(src, "web_fetches-2.parquet",
           [("u1", 200, t[0], b"late"), ("u2", 404, t[0], None),
            ("u3", 200, t[4], None)])
    run_fetch_state(spark, src, folder=state)
    run_fetch_state(spark, src, folder=state)   # nothing new: no recount
    got = {r.url: r for r in current_state(spark, state).collect()}
    assert got["u1"].n_fetches == 2 and got["u1"].last_status == 503
    assert got["u1"].last_fetched_at == t[2]
    assert got["u1"].ever_ok and got["u1"].has_content
    assert got["u2"].last_status == 404 and got["u2"].n_fetches == 2
    assert got["u3"].ever_ok and not got["u3"].has_content
    batch = fetch_state(spark.read.parquet(src))
    assert_same(current_state(spark, state), batch.toPandas())


def test_stream_equals_batch_on_tables(spark, sf001):
    state = tempfile.mkdtemp(prefix="fetchstate-", dir="/tmp")
    run_fetch_state(spark, os.path.join(sf001, "web_fetches.parquet"),
                    folder=state)
    batch = fetch_state(spark.read.parquet(
        os.path.join(sf001, "web_fetches.parquet"))).toPandas()
    got = current_state(spark, state)
    assert dict(got.dtypes)["last_fetched_at"] == "timestamp"
    assert_same(got, pd.DataFrame(batch))


def test_stream_job_reads_a_table_of_part_files(spark, sf001):
    tables = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    log = spark.read.parquet(os.path.join(sf001, "web_fetches.parquet"))
    path = os.path.join(tables, "web_fetches.parquet")
    log.repartition(3).write.parquet(path)
    assert_same(fetch_log_stream(spark, tables), fetch_state(log).toPandas())
    log.limit(5).write.mode("append").parquet(path)  # a new part arrives
    assert_same(fetch_log_stream(spark, tables),
                fetch_state(spark.read.parquet(path)).toPandas())


POSITIONS_SQL = """
WITH pe AS (SELECT DISTINCT holder FROM investor_registry
            WHERE investor_type IN ('PE', 'VC', '战略投资者')),
lists AS (SELECT DISTINCT stock_code, snapshot_date,
                 unnest(string_split(holder_names, ';')) AS holder
          FROM holder_snapshots WHERE holder_names IS NOT NULL)
SELECT stock_code, holder, min(snapshot_date) AS entered,
       max(snapshot_date) AS last_seen, count(*) AS n_quarters,
       max(snapshot_date) = max(latest) AS still_held
FROM lists JOIN pe USING (holder) JOIN (
    SELECT stock_code, max(snapshot_date) AS latest FROM lists GROUP BY ALL)
    USING (stock_code)
GROUP BY stock_code, holder
"""


def test_positions_in_any_order_and_over_restarts(spark, odd_dir, sf001):
    for base in (odd_dir, sf001):
        registry = read_table(spark, base, "investor_registry")
        lists = spark.read.parquet(os.path.join(
            base, "holder_snapshots.parquet")).toPandas().sample(
            frac=1, random_state=1)
        src = tempfile.mkdtemp(prefix="lists-", dir="/tmp")
        state = tempfile.mkdtemp(prefix="positions-", dir="/tmp")
        third = len(lists) // 3
        for i, files in enumerate(((0, 1), (2, 3))):
            for k in files:   # the last file repeats rows of the first
                part = lists.iloc[k * third:(k + 1) * third] if k < 3 else \
                    pd.concat([lists.iloc[3 * third:], lists.iloc[:50]])
                part.to_parquet(os.path.join(src, f"{k}.parquet"))
            found = run_positions(spark, src, registry, 1, state)
            if i == 0:
                early = found.toPandas()
        assert_same(found, duck(base, POSITIONS_SQL))
        assert len(early) <= found.count()


def test_newer_list_closes_a_position_and_late_one_moves_the_entry(spark):
    registry = spark.createDataFrame(
        [(1, "A", "PE", None)], "row_ord long, holder string, "
        "investor_type string, nature string")
    src = tempfile.mkdtemp(prefix="lists-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="positions-", dir="/tmp")
    q = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30)]
    steps = [((q[1], "X;A"), (q[1], q[1], 1, True)),
             ((q[2], "X"), (q[1], q[1], 1, False)),
             ((q[0], "A"), (q[0], q[1], 2, False)),
             ((q[2], None), (q[0], q[1], 2, False))]
    for i, ((day, names), want) in enumerate(steps):
        pd.DataFrame({"stock_code": ["1"], "snapshot_date": [day],
                      "holder_names": pd.Series([names], dtype="string")}
                     ).to_parquet(os.path.join(src, f"{i}.parquet"))
        row, = run_positions(spark, src, registry, folder=state).collect()
        assert tuple(row)[2:] == want


def test_position_job_resumes(spark, sf001):
    first = pe_position_stream(spark, sf001).toPandas()
    assert_same(pe_position_stream(spark, sf001), first)
