"""Toxicity scores that see through disguised spelling.

Insults hide behind digits and signs ("1d10t"), spaced letters ("i d i o t")
and drawn-out letters ("idiooot").  A disguised word is read as the output of
a noisy channel: every character is a lattice column of letters it may stand
for, or of nothing.  A Viterbi search finds the spelling that a character
language model, counted over the whole corpus, and the channel make likeliest.  Spaced
letters do not tell where words end, so they are searched for insults instead.

Restored and plain words are then looked up in a lexicon learnt from labelled
documents.  A word's weight is the share of toxic documents among those that
use it.  Documents that use it after the same word count once, so the
vocabulary of one much-copied document gains no weight.  A logistic curve turns
the weights found in a document, in all and per word, into its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.llm.arrow_tasks import free_models, map_slices
from eventscope.llm.labelled import (fit_logistic, in_fold,
                                     labelled_sample)
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

THRESHOLD = 0.3
# The lexicon is learnt from so many labelled documents per class.
PER_CLASS = 5000
# Uses a word needs before its share of toxic documents is believed.
CAUTION = 4.0
MIN_WEIGHT = 0.5

# Letters that a sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
    "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
    "(": "c",
}
# Channel costs in log units: a sign for a letter, a letter dropped from a run
# of two, one dropped from a longer run, a dropped separator.
SIGN_COST, DOUBLE_COST, RUN_COST, SEPARATOR_COST = 1.0, 2.5, 0.5, 0.1

# Characters of the language model: word end, a-z, and all other letters.
SYMBOLS = 28
MAX_WORDS = 300_000

_LETTER = r"(?:[^\W_]|[@$!|+(])"  # or a sign that may stand for one
_SPACED = re.compile(rf"(?<!\S){_LETTER}(?:[ ._*-]{_LETTER}){{2,}}(?=\W|$)")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
_INNER_SIGN = re.compile(r"[0-9@$!|+(](?=.*[^\W\d_])|(?<=[^\W\d_])[0-9@$]")
_INNER_BREAK = re.compile(r"[^\W\d_][._*-]+[^\W\d_]")
_EDGES = " .,;:!?\"'#%&*~-_()[]{}<>"


def _symbols(text: str) -> np.ndarray:
    """Language-model symbols of a text's characters."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letters = np.where(points < 128, 0, SYMBOLS - 1)
    small = points | 32
    plain = (small >= 97) & (small <= 122) & (points < 128)
    return np.where(plain, small - 96, letters).astype(np.int64)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a symbol after two others, over all texts.

    Tasks count trigrams; ``SYMBOLS ** 3`` numbers at most reach the driver.
    """
    def start():
        def work(texts):
            seen = _symbols("  ".join(["", *filter(None, texts), ""]))
            cells = (seen[:-2] * SYMBOLS + seen[1:-1]) * SYMBOLS + seen[2:]
            counts = np.bincount(cells)
            used = np.flatnonzero(counts)
            yield {"cell": used.tolist(), "n": counts[used].tolist()}
        return work

    rows = map_slices(docs.select("text"), start, "cell int, n long").groupBy(
        "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(SYMBOLS ** 3, 0.1)
    counts[rows["cell"].to_numpy(np.int64)] += rows["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """Likeliest plain spelling of a disguised word."""
    # best spelling and its cost, by the last two symbols
    paths = {(0, 0): (0.0, "")}
    for sign, run in groupby(word.lower()):
        length = len(list(run))
        drop_cost = DOUBLE_COST if length == 2 else RUN_COST
        for nth in range(length):
            options = [(letter, SIGN_COST) for letter in
                       DISGUISES.get(sign, "")] or [(sign, 0.0)] \
                if sign.isalpha() or sign in DISGUISES else []
            longer: dict = {}
            for (first, second), (cost, spelling) in paths.items():
                steps = []
                if not options:
                    steps.append(((first, second), cost + SEPARATOR_COST,
                                  spelling))
                elif nth:
                    steps.append(((first, second), cost + drop_cost,
                                  spelling))
                for letter, price in options:
                    symbol = int(_symbols(letter)[0])
                    steps.append(((second, symbol), cost + price
                                  - model[first, second, symbol],
                                  spelling + letter))
                for state, total, text in steps:
                    if state not in longer or total < longer[state][0]:
                        longer[state] = total, text
            paths = longer
    return min((cost - model[first, second, 0], spelling)
               for (first, second), (cost, spelling) in paths.items())[1]


class WordWeights(dict):
    """Toxic weight per distinct word as written, found on first use."""

    def __init__(self, lexicon: dict[str, float], model: np.ndarray):
        super().__init__()
        self.lexicon, self.model = lexicon, model
        self.beginnings = {word[:end] for word in lexicon if len(word) > 2
                           for end in range(1, len(word) + 1)}

    def weigh(self, word: str) -> float:
        plain = word.lower().strip(_EDGES)
        weight = self.lexicon.get(plain, 0.0)
        if weight or len(plain) < 3 or plain.isalpha() \
                and not _DRAWN_OUT.search(plain):
            return weight
        if _INNER_SIGN.search(plain) or _DRAWN_OUT.search(plain) \
                or _INNER_BREAK.search(plain):
            return self.lexicon.get(restore(plain, self.model), 0.0)
        return weight

    def __missing__(self, word: str) -> float:
        weight = self.weigh(word)
        if len(self) < MAX_WORDS:
            self[word] = weight
        return weight

    def words_in(self, letters: str) -> list[str]:
        """Words of the lexicon that letters without word ends can spell.

        Signs may stand for letters and letters may be drawn out.  Where words
        overlap, the first counts, and the longest of those that start there.
        """
        letters, words, start = letters.lower(), [], 0
        while start < len(letters):
            spelled, after, longest = {""}, start + 1, ""
            for end in range(start, len(letters)):
                options = DISGUISES.get(letters[end], letters[end])
                spelled = {word + letter for word in spelled
                           for letter in options
                           if word + letter in self.beginnings} | {
                    word for word in spelled if word and word[-1] in options}
                if not spelled:
                    break
                known = [word for word in spelled
                         if len(word) > 2 and word in self.lexicon]
                if known:
                    after, longest = end + 1, max(
                        known, key=lambda word: (len(word), word))
            words += [longest] * bool(longest)
            start = after
        return words

    def evidence(self, text: str) -> tuple[float, float]:
        """Weight of a text's toxic words in all, and per word of the text."""
        words = text.split()
        found = sum(map(self.__getitem__, words))
        for spaced in _SPACED.findall(text):
            found += sum(map(self.lexicon.get, self.words_in(spaced[::2])))
        return (float(np.log1p(found)),
                float(np.log1p(1000 * found / (len(words) + 20))))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Weights of the words that mark toxic documents of a labelled sample.

    ``sample`` comes from ``labelled_sample``.  A clean row counts as often as
    it stands for more labelled rows than a toxic one does, so weights follow
    from how common a word is among all toxic and all clean documents, however
    many there are.  ``CAUTION`` is in toxic rows that were really read.
    Words of weight ``MIN_WEIGHT`` or more make up the lexicon.
    """
    stands_for = {row.label: row.rows for row in sample.groupBy("label").agg(
        F.max("stands_for").alias("rows")).collect()}
    clean_rows = stands_for.get(0, 1.0) / stands_for.get(1, 1.0)
    words = sample.select("doc_id", "label", F.array_remove(F.split(
        F.lower("text"), r"[\s\p{Punct}]+"), "").alias("word"))
    before = F.slice(F.concat(F.array(F.lit("")), "word"), F.lit(1),
                     F.size("word")).alias("before")
    uses = words.select("doc_id", "label", "word", before).select(
        "doc_id", "label", F.inline(F.arrays_zip("word", "before")))
    # copies of a document use a word after the same words: they count once
    uses = uses.groupBy("label", "word", "doc_id").agg(
        F.min(F.xxhash64("before")).alias("before"))
    toxic = uses.filter("label = 1").groupBy("word").agg(
        F.countDistinct("before").alias("toxic"))
    clean = uses.filter("label = 0").groupBy("word").agg(
        (clean_rows * F.count("*")).alias("clean"))
    weight = F.col("toxic") / (
        F.col("toxic") + F.coalesce("clean", F.lit(0.0)) + CAUTION)
    rows = toxic.join(clean, "word", "left").select(
        "word", weight.alias("weight")).filter(F.col("weight") >= MIN_WEIGHT)
    return {row.word: row.weight for row in rows.collect()}


def held_out() -> Column:
    """Every fourth document by checksum is never learnt from."""
    return in_fold(4, 2)


def evidence(spark: SparkSession, docs: DataFrame, lexicon: dict[str, float],
             characters: np.ndarray, into: str = "evidence") -> DataFrame:
    """``docs`` with the evidence of every whole text in column ``into``."""
    shared = spark.sparkContext.broadcast((lexicon, characters))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_models()
        weights = WordWeights(*shared.value)
        for texts in batches:
            yield pd.Series([weights.evidence(text or "") for text in texts],
                            dtype=object)

    return docs.withColumn(into, found("text"))


Model = tuple[dict[str, float], np.ndarray, np.ndarray]


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Model:
    """Lexicon, character model and the curve that turns evidence into a score.

    The curve is fitted with a lexicon from one half of the labelled sample on
    the other half; the final lexicon comes from the whole sample.
    """
    characters = character_model(docs)
    sample = save_table(spark, labelled_sample(
        docs, labels, "toxic", held_out(), PER_CLASS), "toxicity_sample")
    half = F.xxhash64(F.lit("half"), "doc_id") % 2 == 0
    rows = evidence(spark, sample.filter(~half), learn_lexicon(
        sample.filter(half)), characters).select(
        "evidence", "label", "stands_for").toPandas()  # at most 2 * PER_CLASS rows
    curve = fit_logistic(np.array(rows["evidence"].tolist()).reshape(-1, 2),
                         rows["label"].to_numpy(float),
                         rows["stands_for"].to_numpy(float))
    return learn_lexicon(sample), characters, curve


def score(spark: SparkSession, docs: DataFrame, model: Model,
          into: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity (0 to 1) of every whole text in ``into``.

    A column of that name is replaced.  A null text counts as empty, which is
    as toxic as a text without toxic words.
    """
    lexicon, characters, curve = model
    found = evidence(spark, docs, lexicon, characters, into)
    level = sum((F.col(into)[i] * float(weight)
                 for i, weight in enumerate(curve[:-1])),
                F.lit(float(curve[-1])))
    return found.withColumn(into, 1 / (1 + F.exp(-level)))


def drop_toxic(spark: SparkSession, docs: DataFrame,
               labels: DataFrame) -> DataFrame:
    """Documents that score below ``THRESHOLD``, with all their columns."""
    into = "toxicity" + "_" * max(map(len, docs.columns))  # clashes with none
    scored = score(spark, docs, fit(spark, docs, labels), into)
    return scored.filter(F.col(into) < THRESHOLD).select(docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of the other folds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score(spark, docs.select("doc_id", "text"), fit(
        spark, docs, labels)).select(
        "doc_id", held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
