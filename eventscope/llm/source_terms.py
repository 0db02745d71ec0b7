"""How much the sources of each language differ in the words that they use.

A term is a run of letters; only A-Z are lower-cased, and every character
beyond ASCII counts as a letter.  Tasks never cut a text into strings: they
collect a pointer to the start of every term in the Arrow buffer of a slice of
documents and sort the pointers by what they point at, eight bytes at a time
(multikey quicksort with wide characters).  Equal neighbours form a run, whose
length and number of documents are the counts of its term.

Spark adds the counts up.  A source is then compared with each other source of
its language over all terms, and with the language as a whole term by term.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

# A term counts where at least so many documents of its language have it.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are whole parts of this number, so that every result is exact.
SCALE = 1_000_000_000

SLICE_BYTES = 16 << 20

# Letters of a term as they are compared; 0 for every byte between terms.
FOLDED = np.zeros(256, np.uint8)
FOLDED[128:] = np.arange(128, 256)
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)
# Masks that keep the first 0 to 8 bytes of a big-endian word.
LEADING = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)],
                   dtype=np.uint64)


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Folded bytes of all texts; start, length and text number of each term."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    begin = bounds[0]
    bounds = bounds - begin
    size = int(bounds[-1])
    folded = np.zeros(size + 8, np.uint8)
    if size:
        folded[:size] = FOLDED[np.frombuffer(data, np.uint8)[
            begin:begin + size]]
    letter = folded[:size + 1] > 0
    apart = np.zeros(size + 1, bool)
    apart[bounds] = True              # a term never runs on into the next text
    after = np.r_[False, letter[:-1]]
    starts = np.flatnonzero(letter & (apart | ~after))
    ends = np.flatnonzero(after & (apart | ~letter))
    rows = np.searchsorted(bounds, starts, "right") - 1
    return folded, starts, ends - starts, rows


def sort_terms(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by their terms, and where a new term begins.

    Equal terms keep the order of their pointers.  After each eight bytes only
    runs of several equal pointers with longer terms are sorted on.
    """
    ahead = np.ndarray(len(folded) - 7, ">u8", folded.data, strides=(1,))
    order = np.arange(len(starts))
    first = np.zeros(len(starts), bool)
    spots, run, depth = order.copy(), np.zeros(len(starts), np.int64), 0
    while len(spots):
        at = order[spots]
        left = np.clip(lengths[at] - depth, 0, 8)
        key = ahead[np.minimum(starts[at] + depth, len(ahead) - 1)].astype(
            np.uint64) & LEADING[left]
        place = np.lexsort((key, run)) if depth else np.argsort(
            key, kind="stable")
        at, key = at[place], key[place]
        order[spots] = at
        new = np.r_[True, (run[1:] != run[:-1]) | (key[1:] != key[:-1])]
        first[spots[new]] = True
        run = np.cumsum(new) - 1
        depth += 8
        longer = np.bincount(run, lengths[at] > depth) > 0
        tied = (longer & (np.bincount(run) > 1))[run]
        spots, run = spots[tied], run[tied]
    return order, first


def _cut(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
         ) -> pa.Array:
    """The terms at the given places as one string array."""
    offsets = np.r_[0, np.cumsum(lengths)]
    places = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(folded[places])]).cast(pa.string())


def count_slice(docs: pa.RecordBatch) -> pa.RecordBatch | None:
    """Occurrences and documents of each term by language and source."""
    groups = pa.StructArray.from_arrays(
        [docs.column("lang"), docs.column("source")], ["lang", "source"])
    names = pa.table({"lang": groups.field(0), "source": groups.field(1),
                      "row": np.arange(len(docs))}).sort_by(
        [("lang", "ascending"), ("source", "ascending")])
    lang, source = (names.column(c).combine_chunks() for c in ("lang", "source"))
    texts = docs.column("text").take(names.column("row").combine_chunks())
    change = pc.or_(pc.not_equal(lang[1:], lang[:-1]),
                    pc.not_equal(source[1:], source[:-1]))
    group = np.r_[0, np.cumsum(change.to_numpy(zero_copy_only=False))]

    folded, starts, lengths, rows = term_pointers(texts)
    if not len(starts):
        return None
    order, new_term = sort_terms(folded, starts, lengths)
    rows = rows[order]
    # rows are in the order of their groups, so a run holds group after group
    new_item = new_term | np.r_[True, np.diff(group[rows]) != 0]
    new_doc = new_item | np.r_[True, np.diff(rows) != 0]
    items = np.flatnonzero(new_item)
    at = order[items]
    where = pa.array(rows[items])
    return pa.RecordBatch.from_arrays([
        lang.take(where), source.take(where),
        _cut(folded, starts[at], lengths[at]),
        pa.array(np.diff(np.r_[items, len(rows)])),
        pa.array(np.add.reduceat(new_doc.astype(np.int64), items))],
        ["lang", "source", "term", "n", "n_docs"])


def _count_task(batches: Iterable[pa.RecordBatch]):
    for batch in batches:
        pieces = max(1, -(-batch.nbytes // SLICE_BYTES))
        step = max(1, -(-batch.num_rows // pieces))
        for start in range(0, batch.num_rows, step):
            counted = count_slice(batch.slice(start, step))
            if counted is not None:
                yield counted


def count_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS
                ) -> DataFrame:
    """Terms of at least ``min_documents`` documents of their language.

    Takes the columns ``lang``, ``source`` and ``text`` without nulls.  Returns
    ``lang``, ``term``, ``total`` and ``counts``, the occurrences by source.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_task, "lang string, source string, term string, n long, "
                     "n_docs long")
    # dealt by term once, which serves both aggregates
    by_source = counted.repartition("lang", "term").groupBy(
        "lang", "term", "source").agg(F.sum("n").alias("n"),
                                      F.sum("n_docs").alias("n_docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("total"),
        F.collect_list(F.struct("source", "n")).alias("counts")).filter(
        F.col("n_docs") >= min_documents).drop("n_docs")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * count / total)`` without leaving 64 bits."""
    whole, rest = np.divmod(count * 31_250, total)
    return 1 + whole * 32_000 + rest * 32_000 // total


def pair_values(terms: DataFrame, groups: dict[str, tuple]) -> DataFrame:
    """Distance of every two sources of a language, summed over all terms.

    ``groups`` has, per language, its sources and their total counts plus the
    number of terms.  Each task adds its terms up to one row for each pair.
    """
    def run(batches):
        sums = {}
        for batch in batches:
            for name in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), name))
                sources, totals = groups[name]
                counts = rows.column("counts")
                flat = counts.flatten()
                n = np.zeros((len(rows), len(sources)), np.int64)
                n[pc.list_parent_indices(counts).to_numpy(),
                  pc.index_in(flat.field("source"), pa.array(
                      sources, pa.string())).to_numpy()] = \
                    flat.field("n").to_numpy()
                p = share(n + 1, np.array(totals))
                for i in range(len(sources)):
                    apart = p[:, [i]] - p
                    sums.setdefault((name, i), np.zeros(len(sources), np.int64))
                    sums[name, i] += (apart * apart // p).sum(axis=0)
        for (name, i), values in sums.items():
            sources = groups[name][0]
            yield pa.RecordBatch.from_pydict({
                "lang": [name] * len(sources), "source": [sources[i]]
                * len(sources), "item": sources, "value": values})

    return terms.select("lang", "counts").mapInArrow(
        run, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def _exact_share(count: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + 1)) "
                  f"div ({total})")


def source_divergence(spark: SparkSession, docs: DataFrame,
                      min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others, and in which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` compares the source with each other one of its language
    (``item``); part ``term`` lists the terms that it uses more often than its
    language does, the most telling ``top_terms`` of them.  A null language,
    source or text counts as empty.  Sources without terms are compared too;
    a language without kept terms has distance 0 everywhere.  Repeated rows
    are documents of their own, other columns are not read, and an empty table
    gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    terms = save_table(spark, count_terms(docs, min_documents), "source_terms")
    counts = terms.select("lang", "term", "total", F.explode("counts").alias(
        "c")).select("lang", "term", "total", "c.source", "c.n")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"),
                                      F.sum("total").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("source_total")),
        ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = save_table(spark, groups, "source_groups")

    # one row for each source; the result has a row for every two of them
    by_lang: dict[str, tuple] = {}
    for row in groups.filter("n_terms > 0").collect():
        sources, totals = by_lang.setdefault(row.lang, ([], []))
        sources.append(row.source)
        totals.append(row.source_total + row.n_terms)
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").filter(
        "source <> item").join(pair_values(terms, by_lang),
                               ["lang", "source", "item"], "left").fillna(0)

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        _exact_share("n", "source_total + n_terms").alias("p"),
        _exact_share("total", "lang_total + n_terms").alias("q"))
    telling = shares.filter("p > q").select(
        "lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias(
            "value"))

    order = Window.partitionBy("lang", "source").orderBy(
        F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item",
                           "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(
        ranked(telling, "term").filter(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the whole ``documents`` table differ."""
    return source_divergence(spark, spark.read.parquet(
        table_path(tables_dir, "documents")))
