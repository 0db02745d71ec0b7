"""Token ids on disk as compressed byte planes.

Ids are 32-bit integers whose high bytes hardly vary.  A block of ids is
transposed into four planes, the first holding the lowest byte of every id and
the last the highest, and each plane is compressed with zstandard on its own.

A store is a Parquet dataset, so Spark commits its files whole and any store
that Spark reaches can hold it.  Documents lie in ascending doc_id order.  Each
row is one chunk: an index of its documents (id, number of tokens) and its
blocks of ``BLOCK_IDS`` ids.  A document never spans two chunks, so a chunk can
be read alone; a second, small dataset lists where each chunk begins.
"""

from __future__ import annotations

import os
import re
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from eventscope.llm.arrow_tasks import kept_model, map_slices
from eventscope.session import output_dir, run_id
from eventscope.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WORD_END = "</w>"
# Words that the normalizer only lower-cases, letter by letter, and that are never
# split: Latin letters but for the dotted capital I, whose dot comes off.
LATIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
BLOCK_IDS = 65_536
# A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1_048_576
# So many distinct words, the first to occur, keep their ids in a process.
MAX_WORDS = 500_000

CHUNK_SCHEMA = ("part int, chunk int, n_ids long, doc_ids array<long>, "
                "n_tokens array<long>, planes array<array<binary>>")


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """Compress a block of unsigned 32-bit ids, lowest byte plane first."""
    planes = np.ascontiguousarray(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in planes]


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None):
    """Broadcast the tokenizer file; its size is that of the vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordTokens:
    """Packed ids per distinct word, each encoded once by the tokenizer.

    The vocabulary drops white space and marks word ends, so a text's ids are
    those of its words in turn.
    """

    def __init__(self, model_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(model_json)
        self.model.encode_special_tokens = True
        # The same vocabulary for Latin words, without the search for places to
        # split, which takes longer than the merges.
        self.latin = Tokenizer(self.model.model)
        self.latin.pre_tokenizer = Sequence([
            WhitespaceSplit(), ByteLevel(add_prefix_space=False,
                                         use_regex=False)])
        self.ends = np.zeros(self.model.get_vocab_size(), bool)
        self.ends[[i for token, i in self.model.get_vocab().items()
                   if token.endswith(WORD_END)]] = True
        self.known = {"": b""}
        self.plain: dict[str, bool] = {}

    def pack(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in
                self.model.encode_batch_fast(words, add_special_tokens=False)]

    def pack_plain(self, words: list[str], latin: bool) -> list[bytes]:
        """Encode words of letters only, each of which closes one word end."""
        out = []
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            text = " ".join(part)
            packed = np.array(self.latin.encode_batch_fast(
                [text.lower()], add_special_tokens=False)[0].ids,
                "<u4").tobytes() if latin else self.pack([text])[0]
            ends = 4 * (np.flatnonzero(
                self.ends[np.frombuffer(packed, "<u4")]) + 1)
            out += [packed[a:b] for a, b in zip([0, *ends], ends)] \
                if len(ends) == len(part) else self.pack(part)
        return out

    def ends_in_letter(self, word: str) -> bool:
        """Whether a word of letters still ends in one when it is normalised.

        Some letters fall apart into a letter and a mark, which a sign joins.
        """
        if not word.isalpha():
            return False
        plain = self.plain.get(word[-1])
        if plain is None:
            plain = self.plain[word[-1]] = \
                self.model.normalizer.normalize_str(word[-1]).isalpha()
        return plain

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        found = self.find(set().union(*split).difference(known))
        full = len(known) + len(found) > MAX_WORDS
        known.update(found)
        packed = [b"".join(map(known.__getitem__, words)) for words in split]
        if full:
            for word in found:
                del known[word]
        return packed

    def find(self, unseen: set[str]) -> dict[str, bytes]:
        """Encode words that are not yet known."""
        # signs after a letter are split off together
        bare = {word: stem for word in unseen
                if (stem := word.rstrip(punctuation)) != word
                and self.ends_in_letter(stem)}
        signs = list({word[len(stem):] for word, stem in bare.items()})
        tails = dict(zip(signs, self.pack(signs)))
        latin, plain, other = [], [], []
        for word in unseen.difference(bare).union(bare.values()).difference(
                self.known):
            (latin if LATIN_WORD.fullmatch(word) else
             plain if word.isalpha() else other).append(word)
        found = dict(zip(latin + plain + other, self.pack_plain(latin, True)
                         + self.pack_plain(plain, False) + self.pack(other)))
        for word, stem in bare.items():
            ids = found.get(stem)
            found[word] = (self.known[stem] if ids is None else ids) \
                + tails[word[len(stem):]]
        return found


@kept_model
def word_tokens(model_json: str) -> WordTokens:
    """The encoder of a tokenizer file, shared by the tasks of one process."""
    return WordTokens(model_json)


def tokenize(docs: DataFrame, tokenizer, end_id: int = END_ID) -> DataFrame:
    """Ids of every text as packed 32-bit integers, closed by ``end_id``.

    A null text counts as empty and gives the end id alone.
    """
    def start():
        encode = word_tokens(tokenizer.value).encode
        end = np.array([end_id], "<u4").tobytes()

        def work(doc_ids, texts):
            yield {"doc_id": doc_ids, "ids": [
                ids + end for ids in encode([text or "" for text in texts])]}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, ids binary", word_tokens)


def _chunks(batches):
    """Gather the sorted documents of a partition into chunks."""
    part, chunk = TaskContext.get().partitionId(), 0
    doc_ids, parts, held = [], [], 0

    def close():
        ids = np.frombuffer(b"".join(parts), "<u4")
        return pa.RecordBatch.from_pydict({
            "part": [part], "chunk": [chunk], "n_ids": [len(ids)],
            "doc_ids": [list(doc_ids)],
            "n_tokens": [[len(p) // 4 for p in parts]],
            "planes": [[pack_planes(ids[at:at + BLOCK_IDS])
                        for at in range(0, len(ids), BLOCK_IDS)]]},
            schema=pa.schema([
                ("part", pa.int32()), ("chunk", pa.int32()),
                ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())),
                ("planes", pa.list_(pa.list_(pa.binary())))]))

    for batch in batches:
        for doc_id, ids in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            parts.append(ids.as_py())
            held += len(parts[-1]) // 4
            if held >= CHUNK_IDS:
                yield close()
                doc_ids, parts, held, chunk = [], [], 0, chunk + 1
    if parts:
        yield close()


def write_store(spark: SparkSession, docs: DataFrame, tokenizer,
                path: str) -> str:
    """Tokenize ``docs(doc_id, text)`` into a store at the new ``path``.

    Texts are put in order before they are tokenized, since finding the ranges
    reads the rows once more.  Rows without doc_id come first; rows that repeat
    a doc_id follow each other.  An empty table gives an empty store.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    tokenize(ordered, tokenizer).mapInArrow(_chunks, CHUNK_SCHEMA).write \
        .parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks").select(
        "part", "chunk", "n_ids")
    # ids before each partition: one number per partition reaches the driver
    totals = chunks.groupBy("part").agg(F.sum("n_ids")).collect()
    before, firsts = 0, []
    for part, n_ids in sorted(map(tuple, totals)):
        firsts.append((part, before))
        before += n_ids
    firsts = spark.createDataFrame(firsts, "part int, first long")
    earlier = chunks.alias("c").join(
        chunks.alias("e"), (F.col("c.part") == F.col("e.part"))
        & (F.col("e.chunk") < F.col("c.chunk")), "left").groupBy(
        "c.part", "c.chunk").agg(F.coalesce(
            F.sum("e.n_ids"), F.lit(0)).alias("within"))
    earlier.join(firsts, "part").select(
        "part", "chunk", (F.col("first") + F.col("within")).alias("start")
    ).write.parquet(f"{path}/index")
    return path


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``ids`` (packed)."""
    def start():
        def work(starts, doc_ids, n_tokens, planes):
            for first, docs, sizes, blocks in zip(starts, doc_ids, n_tokens,
                                                  planes):
                ids = np.concatenate([unpack_planes(b) for b in blocks])
                ends = np.cumsum(sizes)
                begins = ends - sizes
                yield {"doc_id": docs, "start": (first + begins).tolist(),
                       "ids": [ids[a:b].tobytes()
                               for a, b in zip(begins, ends)]}
        return work

    chunks = spark.read.parquet(f"{path}/chunks").join(
        spark.read.parquet(f"{path}/index"), ["part", "chunk"])
    return map_slices(chunks.select("start", "doc_ids", "n_tokens", "planes"),
                      start, "doc_id long, start long, ids binary")


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize ``documents`` into a store and describe what it holds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = write_store(spark, docs, load_tokenizer(spark),
                       f"{output_dir(spark)}/token_planes/{run_id()}")
    return read_store(spark, path).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
