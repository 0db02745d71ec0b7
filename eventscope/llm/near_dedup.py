"""Near-duplicate groups by a signature-coordinate inverted join.

Every distinct shingle set gets a signature of ``COORDINATES`` minimum hashes.
Two sets of similarity s agree on a coordinate with probability s, so sets that
should link agree on at least ``MATCHES`` coordinates (the chance that a pair
at similarity 0.8 agrees on fewer is below one in ten thousand).

Documents are posted under coordinate-value pairs.  Coordinates are taken from
rare to frequent values, by one order that all documents share.  Two documents
that agree on ``MATCHES`` of ``COORDINATES`` then meet under one of their first
``COORDINATES - MATCHES + 1``, so only this prefix is posted and the lists of
frequent values are skipped.  Documents that meet have their agreeing
coordinates counted; those that pass are compared on their full sets.

What is wanted are connected groups, not pairs.  Each list therefore first links
its members to one of them, in ``CENTRE_PASSES`` passes with other centres each
time, which joins most copies for a few comparisons per member.  Then the
members of a list that still lie in different groups are counted against each
other inside the task that holds them, and what leaves it is which document may
belong to which larger group, never the pairs.  A longer sketch rules out the
many copies there that only come near the threshold.  A document that remains is
compared with all members of the group, in blocks of bounded size.  Agreeing
coordinates are counted on the lowest byte of each, which can only let more
through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.llm.arrow_tasks import map_slices
from eventscope.llm.key_filter import keep_likely
from eventscope.llm.shingles import mixed, shingle_hashes, word_hashes
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

COORDINATES = 64
MATCHES = 38
PERCENT = 80
# Parts of the hash range that a sketch samples, and the share of them on which
# two documents must agree.  At similarity 0.8 that is four deviations below the
# mean.
SKETCH_PARTS = 256
SKETCH_SHARE = 0.7
# Counters that estimate how frequent a coordinate-value pair is.
COUNTERS = 1 << 19
# Passes with one centre per list before the rest of each list is compared.
CENTRE_PASSES = 2
# Members of a list, and bytes of shingle sets, that one block holds.
BLOCK_MEMBERS = 1024
BLOCK_BYTES = 1 << 20

_MULTIPLIERS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | \
    np.uint64(1)
_BLOCK = 4096


def _shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = [(text or "").encode().lower().split() for text in texts]
    hashes = word_hashes([word for text in words for word in text])
    ends = np.cumsum([len(text) for text in words])
    return [np.unique(shingle_hashes(part, size))
            for part in np.split(hashes, ends[:-1])]


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), _BLOCK):
        part = shingles[at:at + _BLOCK, None] * _MULTIPLIERS
        low = np.minimum(low, (part >> np.uint64(32)).astype(np.uint32)
                         .min(axis=0))
    return low


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Four bits of the smallest hash in each part of the range; 0 for none.

    Sketches travel with every posting of a list, so two parts share a byte.
    """
    parts, first = np.unique(shingles // np.uint64((1 << 64) // SKETCH_PARTS),
                             return_index=True)
    sketch = np.zeros(SKETCH_PARTS, np.uint8)
    sketch[parts.astype(np.int64)] = shingles[first] % np.uint64(15) + \
        np.uint64(1)
    return sketch[::2] << 4 | sketch[1::2]


def _sketch_parts(packed: list) -> np.ndarray:
    """The values of several packed sketches, one row each."""
    both = np.frombuffer(b"".join(packed), np.uint8).reshape(
        -1, SKETCH_PARTS // 2)
    return np.concatenate([both >> 4, both & 15], axis=1)


def _postings(packed: bytes) -> np.ndarray:
    """Key of each coordinate-value pair of a packed signature."""
    values = np.frombuffer(packed, np.uint32).astype(np.uint64)
    return mixed(values + (np.arange(COORDINATES, dtype=np.uint64)
                           << np.uint64(32)))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature, low_bytes, sketch)`` per row.

    ``set_key`` is a 128-bit digest of the shingle set, ``low_bytes`` holds the
    lowest byte of every coordinate of the signature.
    """
    def start():
        def work(doc_ids, texts):
            sets = _shingle_sets(texts, shingle_words)
            found = [_signature(s) for s in sets]
            yield {"doc_id": doc_ids, "n_shingles": [len(s) for s in sets],
                   "set_key": [np.array([s.sum(), mixed(s).sum()], np.uint64)
                               .tobytes() for s in sets],
                   "signature": [s.tobytes() for s in found],
                   "low_bytes": [s.astype(np.uint8).tobytes()
                                 for s in found],
                   "sketch": [_sketch(s).tobytes() for s in sets]}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, n_shingles long, set_key binary, "
                      "signature binary, low_bytes binary, sketch binary")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, shingles)``: each document's set as packed sorted hashes."""
    def start():
        def work(doc_ids, texts):
            yield {"doc_id": doc_ids, "shingles": [
                s.tobytes() for s in _shingle_sets(texts, shingle_words)]}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, shingles binary")


def _frequencies(classes: DataFrame) -> np.ndarray:
    """Estimated list length of each coordinate-value pair, by counter."""
    def start():
        def work(packed):
            counts = np.bincount(np.concatenate(
                [_postings(p) % np.uint64(COUNTERS) for p in packed])
                .astype(np.int64))
            used = np.flatnonzero(counts)
            yield {"counter": used.tolist(), "n": counts[used].tolist()}
        return work

    rows = map_slices(classes.select("signature"), start,
                      "counter int, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()  # at most COUNTERS rows
    frequencies = np.zeros(COUNTERS, np.int64)
    frequencies[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return frequencies


def inverted_lists(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Post each class under its rarest coordinate-value pairs.

    Returns ``(key, doc_id)`` for the keys that hold more than one class.
    """
    frequencies = spark.sparkContext.broadcast(_frequencies(classes))

    def start():
        frequency = frequencies.value

        def work(doc_ids, packed):
            keys = np.stack([_postings(p) for p in packed])
            order = np.lexsort(
                (keys, frequency[keys % np.uint64(COUNTERS)]), axis=1)
            prefix = np.take_along_axis(
                keys, order[:, :COORDINATES - MATCHES + 1], axis=1)
            yield {"key": prefix.view(np.int64).ravel().tolist(),
                   "doc_id": np.repeat(doc_ids, prefix.shape[1]).tolist()}
        return work

    # sets of fewer than four shingles only reach 0.8 when they are equal
    posted = save_table(spark, map_slices(
        classes.filter("n_shingles >= 4").select("doc_id", "signature"),
        start, "key long, doc_id long"), "near_postings")
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).filter(
        "n > 1").select("key")
    return save_table(spark, posted.join(shared, "key"), "near_lists")


@F.pandas_udf(T.IntegerType())
def _agreeing(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of coordinates whose lowest bytes agree."""
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, COORDINATES)
            for side in (left, right))
    return pd.Series((a == b).sum(axis=1))


@F.pandas_udf(T.LongType())
def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    """Size of the intersection of two packed shingle sets."""
    return pd.Series([len(np.intersect1d(
        np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64),
        assume_unique=True)) for a, b in zip(left, right)], dtype="int64")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both members of each pair as ``<column>_a/_b``."""
    for side in "ab":
        pairs = pairs.join(table.select(
            F.col("doc_id").alias(side),
            F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def wanted_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int
                ) -> DataFrame:
    """Full shingle sets of the documents in ``wanted``, and of a few others.

    Texts stay where they are read: joins on the sets leave out the others.
    """
    return shingle_sets(keep_likely(docs.select("doc_id", "text"), wanted,
                                    "doc_id"), shingle_words)


def centre_links(spark: SparkSession, pairs: DataFrame, classes: DataFrame,
                 docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough.

    Each ``a`` is compared with the ``b`` that agrees with it on most
    coordinates.
    """
    met = _with_both(pairs.distinct(), classes, "low_bytes").select(
        "a", "b", _agreeing("low_bytes_a", "low_bytes_b").alias("n")).filter(
        F.col("n") >= MATCHES).groupBy("a").agg(
        F.max_by("b", F.struct("n", "b")).alias("b"))
    met = save_table(spark, met, "near_candidates")
    wanted = met.select(F.col("a").alias("doc_id")).union(met.select("b"))
    sets = save_table(spark, wanted_sets(docs, wanted, shingle_words), "near_sets")
    both = _with_both(met, sets, "shingles").withColumn(
        "common", _common("shingles_a", "shingles_b"))
    union = (F.octet_length("shingles_a") + F.octet_length("shingles_b")) / 8 \
        - F.col("common")
    return both.filter(100 * F.col("common") >= PERCENT * union).select(
        "a", "b")


def _likely_groups(ids: list, components: list, sizes: list, low_bytes: list,
                   sketches: list) -> set[tuple[int, int, int]]:
    """Documents of one list and the larger groups they may belong to."""
    ids, components = np.array(ids), np.array(components)
    order = np.lexsort((components, sizes))
    ids, components = ids[order], components[order]
    rows = np.frombuffer(b"".join(low_bytes), np.uint8).reshape(
        -1, COORDINATES)[order]
    sketches = _sketch_parts(sketches)[order]
    found = set()
    # the largest group comes last and has no larger one to join
    smaller = np.count_nonzero(components != components[-1])
    for at in range(0, smaller, 64):
        agree = (rows[at:at + 64, None] == rows[None, at:]).sum(axis=2)
        left, right = np.nonzero((agree >= MATCHES) & (
            components[at:at + 64, None] != components[None, at:]))
        later = right > left
        left, right = left[later] + at, right[later] + at
        a, b = sketches[left], sketches[right]
        used = ((a | b) > 0).sum(axis=1)
        same = ((a == b) & (a > 0)).sum(axis=1)
        left, right = (side[same >= SKETCH_SHARE * used]
                       for side in (left, right))
        found.update(zip(ids[left].tolist(), components[left].tolist(),
                         components[right].tolist()))
    return found


def likely_groups(members: DataFrame) -> DataFrame:
    """``(doc_id, component, other)``: larger groups a document may belong to.

    ``members`` are the rows ``(key, doc_id, component, size, low_bytes,
    sketch)`` of lists.  A long list is cut into blocks, and every two blocks meet once.
    """
    def start():
        def work(*lists):
            found = set().union(*map(_likely_groups, *lists))
            yield dict(zip(("doc_id", "component", "other"),
                           map(list, zip(*found)))) if found else {
                "doc_id": [], "component": [], "other": []}
        return work

    lengths = members.groupBy("key").agg(F.ceil(
        F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    blocks = members.join(lengths, "key").withColumn("own", own).withColumn(
        "met", F.explode(F.sequence(F.lit(0).cast("long"),
                                    F.col("blocks") - 1)))
    lists = blocks.groupBy("key", F.least("own", "met").alias("low"),
                           F.greatest("own", "met").alias("high")).agg(*[
        F.collect_list(name).alias(name)
        for name in ("doc_id", "component", "size", "low_bytes", "sketch")])
    return map_slices(lists.drop("key", "low", "high"), start,
                      "doc_id long, component long, other long").distinct()


def _any_similar(queries: list, targets: list) -> list[bool]:
    """Whether each packed set is similar enough to one of the targets."""
    values, at = np.unique(np.frombuffer(b"".join(targets), np.uint64),
                           return_inverse=True)
    sizes = np.array([len(target) // 8 for target in targets])
    starts = np.cumsum(sizes) - sizes
    out = []
    for query in queries:
        query = np.frombuffer(query, np.uint64)
        place = np.searchsorted(values, query).clip(max=len(values) - 1)
        shared = np.zeros(len(values), bool)
        shared[place[values[place] == query]] = True
        common = np.add.reduceat(shared[at], starts, dtype=np.int64)
        out.append(bool((100 * common >= PERCENT * (
            len(query) + sizes - common)).any()))
    return out


def group_links(spark: SparkSession, likely: DataFrame, groups: DataFrame,
                docs: DataFrame, shingle_words: int) -> DataFrame:
    """The groups ``(a, b)`` that a link between two documents connects.

    Every document of ``likely`` is compared with all members of the other
    group.  Both sides are cut into blocks of about ``BLOCK_BYTES``.
    """
    def start():
        def work(others, components, queries, targets):
            found = {(component, other) for other, names, sets, members
                     in zip(others, components, queries, targets)
                     for component, similar in zip(
                         names, _any_similar(sets, members)) if similar}
            yield {"a": [a for a, _ in found], "b": [b for _, b in found]}
        return work

    targets = groups.join(likely.select(F.col("other").alias("component")),
                          "component", "left_semi").select(
        "doc_id", F.lit(None).cast("long").alias("component"),
        F.col("component").alias("other"))
    sides = save_table(spark, likely.union(targets), "near_sides")
    sets = save_table(spark, wanted_sets(docs, sides, shingle_words).withColumn(
        "bytes", F.octet_length("shingles")), "near_sets")
    is_query = F.col("component").isNotNull()
    blocks = sides.join(sets.select("doc_id", "bytes"), "doc_id").groupBy(
        "other").agg(*[F.ceil(F.sum(F.when(side, F.col("bytes"))) / BLOCK_BYTES)
                       .alias(name) for side, name in (
                           (is_query, "n_query"), (~is_query, "n_target"))])
    every = [F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
             for name in ("n_query", "n_target")]
    own = [F.array(F.pmod(F.xxhash64("doc_id"), name))
           for name in ("n_query", "n_target")]
    met = sides.join(blocks, "other").withColumn(
        "query_block", F.explode(F.when(is_query, own[0]).otherwise(every[0]))
    ).withColumn("target_block", F.explode(
        F.when(is_query, every[1]).otherwise(own[1])))
    met = met.join(sets, "doc_id").groupBy(
        "other", "query_block", "target_block").agg(
        F.collect_list("component").alias("components"),
        F.collect_list(F.when(is_query, F.col("shingles"))).alias("queries"),
        F.collect_list(F.when(~is_query, F.col("shingles"))).alias("targets"))
    return map_slices(met.filter("size(queries) > 0 AND size(targets) > 0")
                      .select("other", "components", "queries", "targets"),
                      start, "a long, b long").distinct()


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges(a, b)``.

    Labels spread to neighbours and jump to the label of their own label, so
    the number of rounds grows with the logarithm of a group's diameter.
    """
    edges = save_table(spark, edges.union(edges.select("b", "a")), "near_edges")
    labels = save_table(spark, edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("root")), "near_labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(
            F.min("root").alias("near"))
        closer = labels.join(near, labels.node == near.a).select(
            "node", F.col("root").alias("old"),
            F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"),
                             F.col("root").alias("next"))
        closer = save_table(spark, closer.join(jump, "root").select(
            "node", "old", F.least("root", "next").alias("root")),
            "near_labels")
        labels = closer.select("node", "root")
        if closer.filter("root < old").isEmpty():
            return labels


def merge_groups(spark: SparkSession, groups: DataFrame,
                 edges: DataFrame) -> DataFrame:
    """Give groups that ``edges(a, b)`` connect one common component."""
    roots = connected(spark, edges)
    return save_table(spark, groups.join(
        roots, groups.component == roots.node, "left").select(
        "doc_id", F.coalesce("root", "component").alias("component")),
        "near_groups")


def link_lists(spark: SparkSession, lists: DataFrame, classes: DataFrame,
               docs: DataFrame, shingle_words: int) -> DataFrame:
    """Connect the classes that meet in a list: ``(doc_id, component)``."""
    groups = save_table(spark, lists.select(
        "doc_id", F.col("doc_id").alias("component")).distinct(),
        "near_groups")
    for seed in range(CENTRE_PASSES):
        members = lists.join(groups, "doc_id")
        centres = members.groupBy("key").agg(F.min_by(
            F.struct("doc_id", "component"),
            F.xxhash64(F.lit(seed), "key", "doc_id")).alias("centre"))
        pairs = members.join(centres, "key").filter(
            "component != centre.component").select(
            F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"))
        found = centre_links(spark, pairs, classes, docs, shingle_words)
        for side in "ab":
            found = found.join(groups.select(
                F.col("doc_id").alias(side),
                F.col("component").alias(f"group_{side}")), side)
        groups = merge_groups(spark, groups, found.select(
            F.col("group_a").alias("a"), F.col("group_b").alias("b")
        ).filter("a != b").distinct())
    members = lists.join(groups, "doc_id")
    mixed_lists = members.groupBy("key").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    ).filter("first != last").select("key")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    described = groups.join(sizes, "component").join(
        classes.select("doc_id", "low_bytes", "sketch"), "doc_id")
    likely = save_table(spark, likely_groups(lists.join(
        mixed_lists, "key").join(described, "doc_id")), "near_likely")
    return merge_groups(spark, groups, group_links(
        spark, likely, groups, docs, shingle_words))


def find_groups(spark: SparkSession, docs: DataFrame,
                shingle_words: int = 5) -> DataFrame:
    """Group documents of similar texts.

    Words are runs of non-space characters with A-Z lower-cased.  Documents
    link when their sets of ``shingle_words``-word shingles have a similarity
    (intersection over union) of at least ``PERCENT`` percent.  A text of
    fewer words has its whole sequence as one shingle; one without words, or a
    null text, has an empty set and links with nothing.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links) and ``kept`` (whether that is the
    row's own).  Other columns are not read.  Rows without doc_id link with
    nothing and are kept; rows that repeat a doc_id share its group.
    """
    rows = save_table(spark, signatures(docs, shingle_words), "near_signatures")
    usable = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # equal sets form one class, which its smallest doc_id stands for
    equal = save_table(spark, usable.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")),
        "near_classes")
    classes = save_table(spark, usable.join(
        equal.select("doc_id", "set_key"), ["doc_id", "set_key"])
        .dropDuplicates(["doc_id", "set_key"]), "near_class_signatures")
    lists = inverted_lists(spark, classes)
    groups = link_lists(spark, lists, classes, docs, shingle_words)
    linked = equal.join(groups, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component"),
        (F.coalesce("component", "doc_id") != F.col("doc_id")).alias("moved"),
        "n_rows").filter("moved OR n_rows > 1").select("set_key", "component")
    component = F.when(F.col("n_shingles") > 0, F.coalesce(
        "component", "doc_id")).otherwise(F.col("doc_id"))
    return rows.join(linked, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame,
                     shingle_words: int = 5) -> DataFrame:
    """Keep the document with the smallest doc_id of every group."""
    dropped = save_table(spark, find_groups(spark, docs, shingle_words).filter(
        "NOT kept").select("doc_id").distinct(), "near_dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts in ``documents``, on pairs of words."""
    return find_groups(spark, spark.read.parquet(
        table_path(tables_dir, "documents")), shingle_words=2)
