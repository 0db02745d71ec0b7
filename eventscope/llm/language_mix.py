"""Language identification as a mixture of languages per document.

Each language has a distribution over letter trigrams, counted from labelled
text.  A document is modelled as a mixture: expectation-maximisation estimates
what share of its trigrams each language of a set produced.  The set grows from
the best single language by the one that raises the likelihood most, for as
long as the gain exceeds a penalty per language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.arrow_tasks import map_slices
from eventscope.llm.labelled import in_fold
from eventscope.llm.shingles import mixed
from eventscope.sources.tables import table_path

UNKNOWN = "und"
# Trigrams are hashed to so many cells per language.
CELLS = 1 << 16
SMOOTHING = 0.5
# Log-likelihood a further language must gain, per log of the trigram count.
PENALTY = 3.0
MAX_STEPS = 30
TOLERANCE = 1e-3

# Signs and digits of the ASCII range count as word ends.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)],
                  np.uint64)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a text's trigrams that centre on a letter, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4") \
        .astype(np.uint64)
    points = np.where(points < 128, _ASCII[np.minimum(points, 127)], points)
    keys = points[:-2] | points[1:-1] << np.uint64(21) \
        | points[2:] << np.uint64(42)
    cells = mixed(keys[points[1:-1] != 32]) >> np.uint64(48)
    counts = np.bincount(cells.astype(np.int64), minlength=CELLS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def fit_mixture(likelihood: np.ndarray, counts: np.ndarray,
                shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows) and the log-likelihood they reach."""
    total, before = counts.sum(), -np.inf
    for _ in range(MAX_STEPS):
        mixture = shares @ likelihood
        reached = float(counts @ np.log(mixture))
        if reached - before < TOLERANCE * total / 100:
            break
        before = reached
        shares = shares * (likelihood @ (counts / mixture)) / total
    return shares, reached


def choose_languages(likelihood: np.ndarray, counts: np.ndarray
                     ) -> tuple[list[int], np.ndarray]:
    """Languages whose presence pays its penalty, and their shares."""
    total = counts.sum()
    chosen = [int(np.argmax(np.log(likelihood) @ counts))]
    shares = np.ones(1)
    reached = float(counts @ np.log(likelihood[chosen[0]]))
    while len(chosen) < len(likelihood):
        # growth of the likelihood as a language enters with a small share
        growth = likelihood @ (counts / (shares @ likelihood[chosen])) - total
        growth[chosen] = -np.inf
        best = int(np.argmax(growth))
        if growth[best] <= 0:
            break
        wider, gained = fit_mixture(
            likelihood[chosen + [best]], counts,
            np.append(shares * 0.8, 0.2))
        if gained - reached <= PENALTY * np.log(total + 1):
            break
        chosen, shares, reached = chosen + [best], wider, gained
    return chosen, shares


def learn_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Trigram distribution of every language of ``docs(text, lang)``.

    All rows are counted in tasks; one number per language and cell returns.
    """
    def start():
        def work(texts, langs):
            for lang in set(langs):
                counts = np.zeros(CELLS, np.int64)
                for text, own in zip(texts, langs):
                    if own == lang:
                        cells, n = trigram_counts(text)
                        counts[cells] += n
                used = np.flatnonzero(counts)
                yield {"lang": [lang] * len(used), "cell": used.tolist(),
                       "n": counts[used].tolist()}
        return work

    rows = map_slices(docs.filter("text IS NOT NULL AND lang IS NOT NULL")
                      .select("text", "lang"), start,
                      "lang string, cell int, n long").groupBy(
        "lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    profiles = np.full((len(langs), CELLS), SMOOTHING)
    profiles[[langs.index(lang) for lang in rows["lang"]], rows["cell"]] += \
        rows["n"]
    return langs, profiles / profiles.sum(axis=1, keepdims=True)


def identify(spark: SparkSession, docs: DataFrame, langs: list[str],
             profiles: np.ndarray) -> DataFrame:
    """Languages of every text: ``doc_id``, ``languages``, ``shares``.

    The largest share comes first.  A null text, one without letters, or a
    model without languages gives ``UNKNOWN`` with share 0.
    """
    model = spark.sparkContext.broadcast((langs, profiles))

    def start():
        names, table = model.value

        def mix(text):
            if not names or not any(map(str.isalpha, text or "")):
                return [UNKNOWN], [0.0]
            cells, counts = trigram_counts(text)
            if not len(cells):
                return [UNKNOWN], [0.0]
            chosen, shares = choose_languages(table[:, cells], counts)
            order = np.argsort(-shares, kind="stable")
            return ([names[chosen[i]] for i in order],
                    [float(min(shares[i], 1.0)) for i in order])

        def work(doc_ids, texts):
            found = [mix(text) for text in texts]
            yield {"doc_id": doc_ids, "languages": [f[0] for f in found],
                   "shares": [f[1] for f in found]}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, languages array<string>, "
                      "shares array<double>")


def held_out() -> Column:
    """Every fifth document by checksum is never learnt from."""
    return in_fold(5, 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from the other four folds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    langs, profiles = learn_profiles(docs.filter(~held_out()))
    return identify(spark, docs, langs, profiles).select(
        "doc_id", held_out().alias("held_out"),
        F.col("languages")[0].alias("lang_pred"),
        F.col("shares")[0].alias("score"), "languages", "shares")
