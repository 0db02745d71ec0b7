"""Exact deduplication through an extendible-hash index on shared files.

Every document gets a 64-bit address, the hash of its normalised text.  The
index holds one entry per address.  A directory splits the address space by
leading bits: a range that holds more entries than a bucket may is split by
one more bit, until every bucket fits.  Buckets are written to shared storage
in the order of their addresses.

An address that several documents share is a chain.  Chains are resolved by
comparing the texts themselves, so two texts that merely collide stay apart.
Only texts on chains move in that step, and copies are combined before they
do, so one text that makes up a third of the table costs one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.key_filter import keep_likely
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

# The directory never grows beyond 2 ** MAX_DEPTH address ranges.
MAX_DEPTH = 12
BUCKET_ENTRIES = 1_000_000


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and every other character left alone."""
    text = F.coalesce(text, F.lit(""))
    # texts of single-byte characters take the faster built-in
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase,
                               string.ascii_lowercase))


def split_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                    max_depth: int = MAX_DEPTH) -> DataFrame:
    """Bucket of every address range: ``(address_range, depth, bucket)``.

    A bucket is named by its depth and its leading address bits.  Its depth is
    the smallest at which it holds at most ``bucket_entries`` entries, or
    ``max_depth``.  The result has at most ``2 ** max_depth`` rows.
    """
    fine = entries.groupBy(address_range(max_depth)).agg(
        F.count("*").alias("n"))
    levels = fine.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
    prefix = F.expr(
        f"shiftright(address_range, {max_depth} - depth)").alias("prefix")
    fits = levels.groupBy("depth", prefix).agg(F.sum("n").alias("n")).filter(
        (F.col("n") <= bucket_entries) | (F.col("depth") == max_depth))
    # fewer than 2 ** (max_depth + 1) buckets are left, so they fit a broadcast
    return levels.select("address_range", "depth", prefix).join(
        F.broadcast(fits), ["depth", "prefix"]).groupBy("address_range").agg(
        F.min(F.struct("depth", "prefix")).alias("b")).select(
        "address_range", F.col("b.depth").alias("depth"),
        F.format_string("%02d-%04d", "b.depth", "b.prefix").alias("bucket"))


def address_range(max_depth: int = MAX_DEPTH) -> Column:
    return F.shiftrightunsigned("address", 64 - max_depth).cast("int").alias(
        "address_range")


def build_index(spark: SparkSession, addresses: DataFrame,
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write one entry per address to shared files, by bucket, and read it."""
    entries = addresses.groupBy("address").agg(F.count("*").alias("n_rows"))
    entries = save_table(spark, entries, "dedup_entries")
    directory = split_directory(entries, bucket_entries)
    # at most 2 ** MAX_DEPTH rows, so the directory always fits a broadcast
    index = entries.withColumn("address_range", address_range()).join(
        F.broadcast(directory), "address_range").select(
        "bucket", "address", "n_rows")
    return save_table(spark, index.repartitionByRange("bucket", "address"),
                      "dedup_index")


def find_copies(spark: SparkSession, docs: DataFrame,
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (largest
    doc_id of the group), ``group_size``, ``kept`` and ``text_sha256``.  Other
    columns of ``docs`` are not read.  A null text counts as empty.  A row
    without doc_id takes part in its group and is kept only where no row of
    the group has a doc_id.  Rows that repeat a doc_id with the same text all
    count, and share one decision.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("address"))
    rows = save_table(spark, texts.select(
        "doc_id", "address", F.sha2("text", 256).alias("text_sha256")),
        "dedup_rows")
    index = build_index(spark, rows, bucket_entries)
    chains = index.filter("n_rows > 1").select("address")
    # equal bytes, not just equal addresses, make a group
    groups = keep_likely(texts, chains, "address").join(
        chains, "address").groupBy(
        "address", "text").agg(F.max("doc_id").alias("keep_id"),
                               F.count("*").alias("group_size"))
    groups = save_table(spark, groups.select(
        "address", F.sha2("text", 256).alias("text_sha256"), "keep_id",
        "group_size"), "dedup_groups")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["address", "text_sha256"], "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one row of every group of equal texts, with all its columns.

    Rows that repeat both doc_id and text leave one row behind.
    """
    found = save_table(spark, find_copies(spark, docs).filter(
        "group_size > 1"), "dedup_result")
    row = ["doc_id", "text_sha256"]
    dropped = found.filter("NOT kept").select(row).distinct()
    repeated = found.filter("kept").groupBy(row).count().filter("count > 1")
    texts = docs.withColumn("text_sha256_", F.sha2(
        normalised(F.col("text")), 256)).alias("d")

    def same(other):
        return F.col("d.doc_id").eqNullSafe(other["doc_id"]) & (
            F.col("d.text_sha256_") == other["text_sha256"])

    stay = texts.join(dropped, same(dropped), "left_anti").alias("d")
    once = stay.join(repeated, same(repeated), "left_semi").dropDuplicates(
        ["doc_id", "text_sha256_"])
    return stay.join(repeated, same(repeated), "left_anti").unionByName(
        once).select(docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return find_copies(spark, spark.read.parquet(
        table_path(tables_dir, "documents")).select("doc_id", "text"))


# The same groups stated as one window query, for tests at small scale.
EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
