"""Exact and near copies against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb

from eventscope.llm import exact_dedup, near_dedup
from eventscope.llm.key_filter import keep_likely
from tests.conftest import assert_same


def test_exact_copies_equal_the_window_query(spark, sf001):
    path = Path(sf001) / "documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    assert_same(exact_dedup.exact_copies(spark, sf001),
                con.execute(exact_dedup.EXACT_COPIES_SQL).fetchdf())


def test_exact_copies_of_odd_rows(spark, odd_docs, no_docs):
    found = exact_dedup.find_copies(spark, odd_docs, bucket_entries=2)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert by_id[1].keep_id == by_id[2].keep_id == 9
    assert by_id[1].group_size == 5 and by_id[9].kept and not by_id[1].kept
    assert by_id[5].keep_id == 5 and by_id[4].keep_id == 5
    left = exact_dedup.drop_copies(spark, odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 7, 8, 9, 10,
                                                        11]
    assert exact_dedup.find_copies(spark, no_docs).count() == 0


def test_directory_splits_until_buckets_fit(spark):
    entries = spark.range(4000).selectExpr("xxhash64(id) AS address")
    directory = exact_dedup.split_directory(entries, 300, 12)
    sizes = entries.withColumn(
        "address_range", exact_dedup.address_range()).join(
        directory, "address_range").groupBy("bucket", "depth").count()
    rows = sizes.collect()
    assert sum(r["count"] for r in rows) == 4000
    assert all(r["count"] <= 300 for r in rows) and len(rows) >= 14


def _brute_components(texts: dict[int, str], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} \
            if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def _drifting_texts(babble) -> dict[int, str]:
    rng = random.Random(5)
    texts = {}
    for group in range(6):
        words = babble(group, 80).split()
        for _ in range(12):  # drifting edits, so links form chains
            words[rng.randrange(80)] = f"edit{len(texts)}"
            texts[len(texts)] = " ".join(words)
    return texts


def test_near_copies_equal_all_pairs(spark, babble):
    texts = _drifting_texts(babble)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (2, 5):
        got = {r.doc_id: r.component_id for r in
               near_dedup.find_groups(spark, docs, size).collect()}
        assert got == _brute_components(texts, size)


def test_blocks_of_lists_and_groups_lose_no_link(spark, babble, monkeypatch):
    for name, value in (("CENTRE_PASSES", 0), ("BLOCK_MEMBERS", 3),
                        ("BLOCK_BYTES", 2000)):
        monkeypatch.setattr(near_dedup, name, value)
    texts = _drifting_texts(babble)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in
           near_dedup.find_groups(spark, docs, 2).collect()}
    assert got == _brute_components(texts, 2)


def test_near_copies_of_odd_rows(spark, odd_docs, no_docs):
    found = near_dedup.find_groups(spark, odd_docs, 2)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert {by_id[i].component_id for i in (1, 2, 3, 9)} == {1}
    assert by_id[4].component_id == 4 and by_id[4].n_shingles == 0
    assert by_id[7].n_shingles == 1 and by_id[None].kept
    left = near_dedup.drop_near_copies(spark, odd_docs)
    assert left.columns == odd_docs.columns
    assert not {2, 3, 9} & {r.doc_id for r in left.collect()}
    assert near_dedup.find_groups(spark, no_docs, 2).count() == 0


def test_key_filter_loses_no_wanted_row(spark):
    rows = spark.range(50_000).selectExpr("id", "id * 2 AS part")
    keys = rows.filter("id % 97 = 0").select("id")
    kept = keep_likely(rows, keys, "id")
    assert kept.columns == rows.columns
    assert kept.join(keys, "id").count() == keys.count()
    assert kept.count() < 1.02 * keys.count()
    assert keep_likely(rows, keys.limit(0), "id").count() == 0


def test_texts_are_not_shuffled_for_their_shingle_sets(spark, babble):
    docs = spark.createDataFrame([(i, babble(i)) for i in range(20)],
                                 "doc_id long, text string")
    wanted = docs.filter("doc_id < 5").select("doc_id")
    with_hint = near_dedup.wanted_sets(docs, wanted.hint("merge"), 5)
    plan = with_hint._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert {row.doc_id for row in with_hint.collect()} >= set(range(5))
