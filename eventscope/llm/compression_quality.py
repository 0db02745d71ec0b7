"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary is built from text labelled good and one from text
labelled bad.  A text is compressed block by block with each; the difference
of the two sizes, as a share of their sum, says which kind it resembles.  The
compression ratio joins it, since repetitive text shrinks under any dictionary.
A logistic curve turns both into a probability; it is fitted on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.arrow_tasks import map_slices
from eventscope.llm.labelled import (fit_logistic, in_fold, labelled_sample,
                                     probability)
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1024
THRESHOLD = 0.3
# The model is fitted on so many labelled texts per class.
PER_CLASS = 3000


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + BLOCK_BYTES]
            for at in range(0, len(data), BLOCK_BYTES)]


class SizeFeatures:
    """Compressed-size features of texts under a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.packers = [zstandard.ZstdCompressor(
            level=1, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(data) if data else None)
            for data in (good, bad)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        return np.array([self.of(text) for text in texts]).reshape(-1, 6)

    def of(self, text: str) -> list[float]:
        blocks = _blocks(text)
        good, bad = (sum(len(pack.compress(block)) for block in blocks)
                     for pack in self.packers)
        total, size = good + bad, sum(map(len, blocks))
        lean = (bad - good) / total if total else 0.0
        ratio = np.log(total / (2 * size)) if size else 0.0
        length = 1 / (1 + size / 100)
        return [10 * lean, ratio, ratio * ratio, 10 * lean * ratio, length,
                10 * lean * length]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A zstandard dictionary; empty when there is too little text for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b""


def _all_blocks(texts: DataFrame) -> list[bytes]:
    """Every block of the texts, in an order that depends on nothing else."""
    def start():
        def work(texts):
            yield {"block": [block for text in texts for block in _blocks(text)]}
        return work

    rows = map_slices(texts.select("text"), start, "block binary").orderBy(
        F.xxhash64("block"), "block").collect()
    return [bytes(row.block) for row in rows]


def learn(sample: DataFrame) -> tuple[bytes, bytes, np.ndarray]:
    """Fit dictionaries and curve on a sample from ``labelled_sample``.

    One half of the texts makes the dictionaries, the other fits the curve.
    Whole texts of one half and features of the other reach the driver, so the
    caller bounds the number of rows.  With labels of one kind only, every text scores that label's share.
    """
    builds = F.xxhash64(F.lit("half"), "text") % 2 == 0
    good, bad = (_dictionary(_all_blocks(
        sample.filter(builds & (F.col("label") == label))))
        for label in (1, 0))
    shared = sample.sparkSession.sparkContext.broadcast((good, bad))

    def start():
        features = SizeFeatures(*shared.value)

        def work(labels, stands_for, texts):
            yield {"label": labels, "stands_for": stands_for,
                   "features": features(texts).tolist()}
        return work

    rows = map_slices(
        sample.filter(~builds).select("label", "stands_for", "text"), start,
        "label int, stands_for double, features array<double>").toPandas()
    return good, bad, fit_logistic(
        np.array(rows["features"].tolist()).reshape(-1, 6),
        rows["label"].to_numpy(float), rows["stands_for"].to_numpy(float))


def score(spark: SparkSession, docs: DataFrame,
          model: tuple[bytes, bytes, np.ndarray]) -> DataFrame:
    """``(doc_id, score)`` of every whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def start():
        good, bad, weights = shared.value
        features = SizeFeatures(good, bad)

        def work(doc_ids, texts):
            yield {"doc_id": doc_ids, "score": probability(
                features([text or "" for text in texts]), weights).tolist()}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, score double")


def held_out() -> Column:
    """Every fifth document by checksum is never learnt from."""
    return in_fold(5, 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels of the other folds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn(save_table(spark, labelled_sample(
        docs, labels, "quality", held_out(), PER_CLASS), "quality_sample"))
    return score(spark, docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
