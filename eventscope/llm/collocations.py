"""Phrases whose words stand together more often than their parts would explain.

Frequent phrases are found in two passes over the texts, by partitioning:

1. The tasks form a few shards.  Every shard is mined completely, at the
   support lowered by the number of shards: a phrase that reaches the full
   support somewhere in the corpus must reach the lowered one in a shard.  Tasks
   send the hashes of their phrases, combined and dealt out by hash range, so
   that no task ever holds a shard.  The union of what is frequent in any shard
   is kept as a bitmap of fixed size.
2. The texts are read again, and every phrase in the bitmap is counted exactly,
   by its words.  Phrases that are only there because hashes or bits coincide
   fall short of the full support now.

The parts of a frequent phrase are frequent themselves, so their counts are in
the same table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.llm.shingles import STEP, mixed, word_hashes
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

MAX_WORDS = 4
SUPPORT = 30
TOP_PHRASES = 2000
SHARDS = 5

# Bytes of text that a task splits into words at once.
CHUNK_BYTES = 4 << 20
# Hashes that a task combines before it sends them on.
TASK_HASHES = 4_000_000
# The union of the shards' frequent phrases is a bitmap of 2 ** this many bits.
FILTER_BITS = 27

UPPER = bytes(range(65, 91))
# Upper-case letters, the other blank, and what ends a piece of text.
PLAIN = bytes.maketrans(UPPER + b"\t.,;:!?\n\v\f\r",
                        UPPER.lower() + b" " + b"\n" * 10)


def _chunks(data: bytes) -> Iterator[bytes]:
    """Cut text between pieces into chunks of about ``CHUNK_BYTES``."""
    start = 0
    while start < len(data):
        end = data.rfind(b"\n", start, start + CHUNK_BYTES)
        if end < start or len(data) - start <= CHUNK_BYTES:
            end = data.find(b"\n", start + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end + 1


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language, distinct words and the text as their numbers, by chunk.

    The first distinct word is the line break, which ends a piece.
    """
    for lang in pc.unique(batch.column("lang")).to_pylist():
        texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
        data = b"\n".join(texts.cast(pa.binary()).to_pylist()).translate(PLAIN)
        for chunk in _chunks(data):
            parts = (b"\n " + chunk.replace(b"\n", b" \n ")).split(b" ")
            codes, words = pd.factorize(np.array(parts, dtype=object))
            blank = np.flatnonzero(words == b"")
            yield lang, words, codes[codes != blank[0]] if len(blank) else codes


def _phrase_hashes(lang: str, words: np.ndarray, codes: np.ndarray,
                   max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the phrases of one word, two words, and so on."""
    hashes = word_hashes(list(words))[codes]
    places = np.flatnonzero(codes)
    running = np.full(len(places), word_hashes([lang])[0])
    for size in range(max_words):
        if size:
            inside = places + size < len(codes)
            inside[inside] = codes[places[inside] + size] > 0
            places, running = places[inside], running[inside]
        running = running * STEP + hashes[places + size]
        yield places, mixed(running + np.uint64(size))


def _packets(hashes: list[np.ndarray], bits: int, support: int
             ) -> pa.RecordBatch:
    """Distinct hashes with their counts, one row for each hash range.

    Within a range the next 32 bits stand for the hash, and counts beyond the
    support add nothing.
    """
    found, counts = np.unique(np.concatenate(hashes), return_counts=True)
    counts = np.minimum(counts, support).astype(np.min_scalar_type(support))
    ranges = found >> np.uint64(64 - bits)
    names, starts = np.unique(ranges, return_index=True)
    keys = (found >> np.uint64(32 - bits)).astype(np.uint32)
    cuts = list(zip(starts, np.r_[starts[1:], len(found)]))
    return pa.RecordBatch.from_pydict({
        "hash_range": names.astype(np.int32),
        "shard": np.full(len(names), TaskContext.get().partitionId(), np.int32),
        "keys": [keys[a:b].tobytes() for a, b in cuts],
        "counts": [counts[a:b].tobytes() for a, b in cuts]})


def _mine_range(packets: pa.Table, bits: int, shards: int, support: int
                ) -> pa.Table:
    """Bitmap of the phrases of one hash range that are frequent in a shard."""
    size = FILTER_BITS - bits
    frequent = np.zeros(1 << size, bool)
    shard = packets.column("shard").to_numpy() % shards
    kind = np.min_scalar_type(support)
    for one in np.unique(shard):
        rows = packets.filter(pa.array(shard == one))
        keys = np.concatenate([np.frombuffer(k, np.uint32)
                               for k in rows.column("keys").to_pylist()])
        counts = np.concatenate([np.frombuffer(c, kind)
                                 for c in rows.column("counts").to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        total = np.add.reduceat(counts[order].astype(np.int64), first)
        frequent[keys[first[total >= support]] >> np.uint32(32 - size)] = True
    return pa.table({"hash_range": packets.column("hash_range")[:1],
                     "frequent": [np.packbits(frequent).tobytes()]})


def candidate_filter(docs: DataFrame, support: int, max_words: int,
                     shards: int) -> np.ndarray:
    """Bitmap over the leading hash bits of phrases frequent in any shard."""
    tasks = docs.rdd.getNumPartitions()
    # ranges grow with the input, so that one fits a task at any size
    bits = min(16, max(4, (2 * tasks).bit_length()))
    lowered = -(-support // shards)

    def collect_hashes(batches):
        held, n = [], 0
        for batch in batches:
            for lang, words, codes in _words(batch):
                for _, hashes in _phrase_hashes(lang, words, codes, max_words):
                    held.append(hashes)
                    n += len(hashes)
                if n > TASK_HASHES:
                    yield _packets(held, bits, lowered)
                    held, n = [], 0
        if n:
            yield _packets(held, bits, lowered)

    def mine(packets):
        return _mine_range(packets, bits, shards, lowered)

    ranges = docs.mapInArrow(
        collect_hashes, "hash_range int, shard int, keys binary, counts binary"
    ).groupBy("hash_range").applyInArrow(mine, "hash_range int, frequent binary")
    found = np.zeros((1 << bits, 1 << FILTER_BITS - bits - 3), np.uint8)
    for row in ranges.collect():      # 2 ** FILTER_BITS bits in all
        found[row.hash_range] = np.frombuffer(row.frequent, np.uint8)
    return found.ravel()


def _count_phrases(lang: str, words: np.ndarray, codes: np.ndarray,
                   max_words: int, found: np.ndarray
                   ) -> Iterator[pa.RecordBatch]:
    text = pa.array(words, pa.binary())
    for size, (places, hashes) in enumerate(
            _phrase_hashes(lang, words, codes, max_words), 1):
        slot = hashes >> np.uint64(64 - FILTER_BITS)
        bit = np.uint8(128) >> (slot & np.uint64(7)).astype(np.uint8)
        hit = found[slot >> np.uint64(3)] & bit > 0
        order = np.argsort(hashes[hit], kind="stable")
        places, hashes = places[hit][order], hashes[hit][order]
        if not len(places):
            continue
        spelt = [codes[places + i] for i in range(size)]
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        for word in spelt:            # equal hashes of other words stay apart
            new[1:] |= word[1:] != word[:-1]
        first = np.flatnonzero(new)
        phrase = pc.binary_join_element_wise(
            *[text.take(pa.array(word[first])) for word in spelt], b" ")
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang]).take(pa.array(np.zeros(len(first), int))),
            "phrase": phrase.cast(pa.string()),
            "n_words": np.full(len(first), size, np.int32),
            "n": np.diff(np.r_[first, len(places)])})


def frequent_phrases(docs: DataFrame, support: int = SUPPORT,
                     max_words: int = MAX_WORDS, shards: int = SHARDS
                     ) -> DataFrame:
    """Phrases that occur at least ``support`` times in their language.

    Takes ``lang`` and ``text`` without nulls.  Returns ``lang``, ``phrase``,
    ``n_words`` and ``n``.  One more row for each language, with an empty phrase
    of no words, has the number of all its words.
    """
    docs = docs.select("lang", "text")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        candidate_filter(docs, support, max_words, shards))

    def count(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for lang, words, codes in _words(batch):
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "phrase": [""],
                    "n_words": np.zeros(1, np.int32),
                    "n": [int(np.count_nonzero(codes))]})
                yield from _count_phrases(lang, words, codes, max_words,
                                          shared.value)

    return docs.mapInArrow(
        count, "lang string, phrase string, n_words int, n long").groupBy(
        "lang", "phrase", "n_words").agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= support) | (F.col("n_words") == 0))


def _cut_scores(phrases: DataFrame) -> DataFrame:
    """The cut of each phrase that explains it best: ``l``, ``r``, ``score``."""
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = phrases.filter("n_words > 1").select(
        "lang", "phrase", F.col("n").alias("a"),
        F.explode(F.expr("sequence(1, n_words - 1)")).alias("k")).withColumn(
        "part", F.expr("substring_index(phrase, ' ', k)"))
    left = cuts.join(parts, ["lang", "part"]).select(
        "lang", "phrase", "a", "k", F.col("n").alias("l"),
        F.expr("substring(phrase, char_length(part) + 2)").alias("part"))
    both = left.join(parts, ["lang", "part"]).withColumnRenamed("n", "r")
    score = F.expr("CAST(2000000 AS DECIMAL(10, 0)) * a div (l + r)")
    return both.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """Count of the most frequent longer phrase around each phrase."""
    spots = F.expr("""
        flatten(transform(sequence(2, n_words - 1), size ->
            transform(sequence(1, n_words - size + 1), first ->
                array_join(slice(split(phrase, ' '), first, size), ' '))))""")
    return phrases.filter("n_words > 2").select(
        "lang", F.explode(spots).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(spark: SparkSession, docs: DataFrame, support: int = SUPPORT,
                 max_words: int = MAX_WORDS, top: int = TOP_PHRASES,
                 shards: int = SHARDS) -> DataFrame:
    """Best phrases of two to ``max_words`` words of each language.

    A phrase that occurs ``a`` times is cut where its score, ``2000000 * a /
    (l + r)`` with the counts ``l`` and ``r`` of its parts, is lowest.  A phrase
    that mostly occurs inside a longer one is left out.  Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.

    A null language counts as ``und``, a null text as empty.  Repeated rows
    count as often as they occur, ties go to the more frequent and then to the
    first phrase, other columns are not read, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    phrases = save_table(spark, frequent_phrases(docs, support, max_words,
                                                 shards), "frequent_phrases")
    words = phrases.filter("n_words = 0").select("lang", "n")
    scored = _cut_scores(phrases.filter("n_words > 0")).join(
        _inside_longer(phrases), ["lang", "phrase"], "left").filter(
        "longer IS NULL OR 5 * longer < 4 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"),
                                               "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long"))
    return best.filter(F.col("rank") <= top).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best phrases of the whole ``documents`` table."""
    return collocations(spark, spark.read.parquet(
        table_path(tables_dir, "documents")))
