"""Document fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint is a sorted array of at most ``k`` distinct 64-bit hashes of
runs of five words.  Since a hash is a random place on a line, the smallest
ones are a uniform sample of the shingles: two fingerprints tell how much the
texts have in common, how much of one is inside the other, and how many
shingles there are.  The fingerprint of several texts together follows from
theirs alone (``merge``), so parts of a corpus can be summarised apart.

Everything is built from column functions, so a fingerprint can be taken in
any query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
HASHES = 128


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def smallest(hashes: Column, k: int = HASHES) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = HASHES,
                size: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest hashes of the runs of ``size`` lower-cased words.

    Words end at white space.  A text of fewer words is one shingle; a text
    without words, or null, has an empty fingerprint.
    """
    def shingles(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        hashes = F.transform(
            F.sequence(F.lit(0), last), lambda first: F.xxhash64(
                *[F.get(words, first + i) for i in range(size)]))
        return F.when(F.size(words) > 0, smallest(hashes, k)).otherwise(
            F.array().cast("array<bigint>"))

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return bound(F.array_remove(words, ""), shingles)


def _shared(a: Column, b: Column, k: int,
            share: Callable[[Column, Column], Column]) -> Column:
    """``share`` of the hashes in both and the ``k`` smallest of either."""
    return bound(smallest(F.concat(a, b), k), lambda either: share(
        F.array_intersect(F.array_intersect(a, b), either), either))


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the shingles of two texts that both contain.

    Exact where both have at most ``k`` shingles together; 1 for two empty
    fingerprints.
    """
    return _shared(a, b, k, lambda both, either: F.when(
        F.size(either) == 0, F.lit(1.0)).otherwise(
        F.size(both) / F.size(either)))


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the first text's shingles that the second contains.

    1 for an empty first fingerprint; null where none of its hashes is among
    the ``k`` smallest, which takes a second text that is far longer.
    """
    def share(both: Column, either: Column) -> Column:
        own = F.size(F.array_intersect(a, either))
        return F.when(F.size(a) == 0, F.lit(1.0)).when(
            own > 0, F.size(both) / own)

    return _shared(a, b, k, share)


def distinct_shingles(sketch: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.get(sketch, F.lit(k - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        (k - 1) / share)


def as_text(sketch: Column) -> Column:
    """The hashes as one base64 string of eight bytes each."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def merge(parts: DataFrame, by: list[str], sketch: str,
          k: int = HASHES) -> DataFrame:
    """Fingerprint of all texts of a group, from their own fingerprints.

    Returns the columns ``by`` and ``sketch``.  Equal hashes of a group are
    combined first and each task passes on the ``k`` smallest that it has, so
    one group may hold any share of the rows.  A group whose fingerprints are
    all null or empty gets an empty one; a null in ``by`` is a group.
    """
    hashes = parts.select(*by, F.explode_outer(sketch).alias("hash_")).distinct()
    order = Window.partitionBy(*by).orderBy(F.col("hash_").asc_nulls_last())
    least = hashes.withColumn("place_", F.row_number().over(order)).filter(
        F.col("place_") <= k)
    return least.groupBy(*by).agg(
        F.sort_array(F.collect_list("hash_")).alias(sketch))
