"""Finds benchmark passages in documents by the word runs they share.

Every benchmark item is compared with the windows of a document that are as
long as the item, and with the whole of a document that is a little shorter.
The measure is the similarity of the two sequences' five-word shingles,
weighted by how often each occurs.

Pairs are found without comparing all, and without missing any: two sequences
of similarity ``MIN_SIMILARITY`` differ in so few shingles that the lowest few
hashes of one and of the other have a value in common.  Items and windows are
filed under those hashes, and what meets there is compared exactly.

Windows that cannot pass are not filed: one needs enough shingles that occur
in items of its size, which a fixed-size bitmap tells.
"""

from __future__ import annotations

import math
import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.llm.arrow_tasks import map_slices
from eventscope.llm.shingles import STEP, shingle_hashes, word_hashes
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BITMAP_BITS = 1 << 24
# Windows leave a task in batches of so many, since each holds its shingles.
WINDOWS_AT_ONCE = 256

_WORD = re.compile(r"\w+")


def _words(text: str) -> np.ndarray:
    return word_hashes(_WORD.findall((text or "").lower()))


def _needed(runs: int) -> int:
    """Shingles that a sequence of ``runs`` shares with any similar one."""
    return math.ceil(MIN_SIMILARITY * runs - 1e-9)


def item_table(benchmark: DataFrame) -> DataFrame:
    """``(item_id, n_words, shingles)`` of items with words."""
    def start():
        def work(item_ids, texts):
            found = [(i, words) for i, words in
                     zip(item_ids, map(_words, texts)) if len(words)]
            yield {"item_id": [i for i, _ in found],
                   "n_words": [len(words) for _, words in found],
                   "shingles": [shingle_hashes(words, SHINGLE_WORDS).tobytes()
                                for _, words in found]}
        return work

    return map_slices(
        benchmark.select(F.col("item_id").cast("string"), "text"), start,
        "item_id string, n_words int, shingles binary")


def _slots(shingles: np.ndarray, size: int = 0) -> np.ndarray:
    """Bitmap slots of shingles, as those of items of ``size`` words or any."""
    return ((shingles + np.uint64(size) * STEP) >> np.uint64(40)).astype(
        np.int64) % BITMAP_BITS


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which slots hold a shingle of some item, as packed bits."""
    def start():
        def work(sizes, packed):
            slots = [_slots(np.frombuffer(p, np.uint64), key)
                     for size, p in zip(sizes, packed) for key in (0, size)]
            yield {"slot": np.unique(np.concatenate(slots)).tolist()}
        return work

    slots = map_slices(items.select("n_words", "shingles"), start,
                       "slot int").distinct()
    used = np.zeros(BITMAP_BITS, bool)
    used[slots.toArrow()["slot"].to_numpy()] = True
    return np.packbits(used)


def _known(slots: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1


def _windows(words: np.ndarray, sizes: list[int], bitmap: np.ndarray):
    """Windows of the given sizes that hold enough shingles of such items.

    A text shorter than an item is one window if it holds enough of the item.
    """
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    places = np.flatnonzero(_known(_slots(shingles), bitmap))
    whole = False
    for size in sizes:
        runs = size - SHINGLE_WORDS + 1
        if runs > 0:
            if len(places) < _needed(runs):
                continue
            own = places[_known(_slots(shingles[places], size), bitmap) > 0]
            if len(own) < _needed(runs):
                continue
            if size > len(words):
                whole = True
                continue
            seen = np.zeros(len(shingles) + 1, np.int64)
            seen[own + 1] = 1
            seen = np.cumsum(seen)
            starts = np.flatnonzero(
                seen[runs:] - seen[:-runs] >= _needed(runs))
        elif size > len(words):
            continue
        else:  # an item shorter than a shingle must match whole
            starts = np.flatnonzero(_known(_slots(
                shingle_hashes(words, size), size), bitmap))
        for at in starts.tolist():
            yield at, size, shingle_hashes(
                words[at:at + size], SHINGLE_WORDS).tobytes()
    if whole:
        yield 0, len(words), shingles.tobytes()


def window_table(spark: SparkSession, docs: DataFrame,
                 items: DataFrame) -> DataFrame:
    """Windows of all documents that may match an item.

    ``(doc_id, first_word, n_words, shingles)``
    """
    sizes = sorted(row.n_words for row in
                   items.select("n_words").distinct().collect())
    shared = spark.sparkContext.broadcast((sizes, _bitmap(items)))

    def start():
        names = ("doc_id", "first_word", "n_words", "shingles")

        def work(doc_ids, texts):
            for doc_id, text in zip(doc_ids, texts):
                windows = _windows(_words(text), *shared.value)
                while rows := list(islice(windows, WINDOWS_AT_ONCE)):
                    yield dict(zip(names, ([doc_id] * len(rows),
                                           *map(list, zip(*rows)))))
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, first_word int, n_words int, "
                      "shingles binary")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _lowest(packed: pd.Series) -> pd.Series:
    """The lowest hashes of packed shingles, one of which similar ones share."""
    def one(shingles):
        values = np.sort(np.frombuffer(shingles, np.int64))
        return np.unique(values[:len(values) - _needed(len(values)) + 1])
    return pd.Series([one(shingles) for shingles in packed], dtype=object)


@F.pandas_udf(T.DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two packed shingle sequences."""
    def one(a, b):
        values, where = np.unique(np.frombuffer(a + b, np.uint64),
                                  return_inverse=True)
        first = np.bincount(where[:len(a) // 8], minlength=len(values))
        second = np.bincount(where[len(a) // 8:], minlength=len(values))
        return np.minimum(first, second).sum() / np.maximum(first, second).sum()
    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=float)


def find_passages(spark: SparkSession, docs: DataFrame,
                  benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain.

    Returns the best window per document and item: ``doc_id``, ``item_id``,
    ``similarity``, ``first_word`` and ``n_words``.  Words are compared without
    case and punctuation.  Null and empty texts contain nothing; items without
    words match nothing; items that repeat an id count as one.  Other columns
    are not read.
    """
    items = save_table(spark, item_table(benchmark), "benchmark_items")
    windows = save_table(spark, window_table(spark, docs, items),
                         "benchmark_windows")
    # equal windows of many documents are compared once
    distinct = windows.select("shingles").distinct()
    filed = items.select("item_id", F.col("shingles").alias("item_shingles"),
                         F.explode(_lowest("shingles")).alias("lowest"))
    met = distinct.select("shingles", F.explode(_lowest("shingles")).alias(
        "lowest")).join(filed, "lowest").drop("lowest").distinct()
    alike = met.withColumn("similarity", _similarity(
        "shingles", "item_shingles")).filter(
        F.col("similarity") >= MIN_SIMILARITY).select(
        "shingles", "item_id", "similarity")
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct(
        "similarity", -F.col("first_word"), -F.col("n_words"))).alias("best")
    return windows.join(alike, "shingles").groupBy(
        "doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame,
                      benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns."""
    found = find_passages(spark, docs, benchmark).select("doc_id").distinct()
    found = save_table(spark, found, "contaminated").alias("f")
    return docs.alias("d").join(found, F.col("d.doc_id").eqNullSafe(
        F.col("f.doc_id")), "left_anti")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in the whole ``documents`` table."""
    return find_passages(
        spark, spark.read.parquet(table_path(tables_dir, "documents")),
        spark.read.parquet(table_path(tables_dir, "benchmark")))
