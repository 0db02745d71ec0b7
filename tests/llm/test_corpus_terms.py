"""Fingerprints, source differences and phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventscope.llm import collocations, fingerprints, source_terms

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in three languages, with odd rows among them."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "delta", "Éa", "漢字", "x y",
             "internationalisation", "internationalisations", "a" * 70,
             "a" * 71, "of", "the"]
    rows = []
    for i in range(240):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ",
                                                       "  ", ".\n", "1", "\0"])
                       for _ in range(rng.randint(1, 60)))
        rows.append((i, text, rng.choice(["en", "de", None]),
                     rng.choice(["web", "books", "", None]), "x"))
    rows += [(900, None, "en", "web", "x"), (901, "", "fr", "web", "x"),
             (902, "12 34", "fr", "books", "x"), (None, "of the beta", None,
                                                  None, None)]
    rows += [rows[5], rows[5], (903, "the beta of " * 20_000, "en", "web", "x")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, term string")


def _shingles(text: str | None, size: int = 5) -> set:
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size])
            for i in range(len(words) - size + 1)} if words else set()


def test_fingerprints_estimate_sets(spark, babble):
    base = babble(1, 4000)
    texts = [base, base[:len(base) // 2] + babble(2, 2000), babble(3, 30),
             babble(3, 30) + " more", "one", "", None, "  \t", base.upper()]
    pairs = [(i, j, a, b) for i, a in enumerate(texts)
             for j, b in enumerate(texts)]
    df = spark.createDataFrame(pairs, "i int, j int, a string, b string")
    df = df.select("i", "j", fingerprints.fingerprint(F.col("a")).alias("a"),
                   fingerprints.fingerprint(F.col("b")).alias("b"))
    for row in df.select(
            "i", "j", "a", "b",
            fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
            fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
            fingerprints.distinct_shingles(F.col("a")).alias("n")).collect():
        a, b = _shingles(texts[row.i]), _shingles(texts[row.j])
        exact = len(a | b) <= fingerprints.HASHES
        near = len(a & b) / len(a | b) if a | b else 1.0
        assert row.near == pytest.approx(near, abs=1e-9 if exact else 0.15)
        if row.inside is not None:
            inside = len(a & b) / len(a) if a else 1.0
            assert row.inside == pytest.approx(inside, abs=1e-9 if exact
                                               else 0.25)
        assert row.n == pytest.approx(len(a), rel=0.3)
        if a == b:
            assert row.a == row.b


def test_merged_fingerprints_equal_those_of_all_shingles(spark, babble):
    rows = [("a", babble(i, 200)) for i in range(30)] + [
        ("b", None), ("b", ""), (None, "one two"), (None, "one two")]
    docs = spark.createDataFrame(rows, "part string, text string").select(
        "part", "text", fingerprints.fingerprint(F.col("text")).alias("sketch"))
    merged = {r.part: r.sketch for r in
              fingerprints.merge(docs, ["part"], "sketch").collect()}
    hashes = defaultdict(set)
    for row in docs.collect():
        hashes[row.part].update(row.sketch)
    assert merged == {part: sorted(found)[:fingerprints.HASHES]
                      for part, found in hashes.items()}
    assert fingerprints.merge(docs.limit(0), ["part"], "sketch").count() == 0


def _differences(rows, top: int) -> list[tuple]:
    n_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in n_docs[lang].items() if n >= 3]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (count[t] + 1) // total for t in kept]

        all_shares = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(s, sum((p - q) ** 2 // q for p, q in zip(own, shares(c))))
                     for s, c in sources.items() if s != source]
            terms = [(t, (p - q) ** 2 // q) for t, p, q in
                     zip(kept, own, all_shares) if count[t] and p > q]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out += [(lang, source, part, *f, i + 1) for i, f in
                        enumerate(found) if part == "pair" or i < top]
    return sorted(out)


def test_source_differences(spark, corpus):
    found = source_terms.source_divergence(spark, corpus, top_terms=4)
    rows = corpus.select("lang", "source", "text").collect()
    assert sorted(map(tuple, found.collect())) == _differences(rows, 4)
    assert source_terms.source_divergence(spark, corpus.limit(0)).count() == 0


def test_slices_count_like_whole_batches(corpus, monkeypatch):
    batch = corpus.select("lang", "source", "text").fillna("").toArrow() \
        .combine_chunks().to_batches()[0]

    def counted():
        total = Counter()
        for part in source_terms._count_task([batch]):
            for row in part.to_pylist():
                key = row["lang"], row["source"], row["term"]
                total[key, "n"] += row["n"]
                total[key, "n_docs"] += row["n_docs"]
        return total

    whole = counted()
    monkeypatch.setattr(source_terms, "SLICE_BYTES", 500)
    assert counted() == whole


def test_shares_beyond_64_bits():
    count, total = 3 * 10 ** 13 + 7, 9 * 10 ** 13 + 1
    assert source_terms.share(count, total) == 1 + 10 ** 9 * count // total


def _phrases(rows, support: int, top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in
                                    range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * often[p[i:j]]}
        found = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * often[p] // (count[p[:k]] + count[p[k:]]),
                            k) for k in range(1, len(p)))
            found.append((-score, -often[p], " ".join(p).encode(),
                          count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(
                    sorted(found)[:top])]
    return sorted(out)


def test_collocations(spark, corpus):
    docs = corpus.repartition(7)
    found = collocations.collocations(spark, docs, support=12, top=50)
    rows = corpus.select("lang", "text").collect()
    assert sorted(map(tuple, found.collect())) == _phrases(rows, 12, 50)
    assert collocations.collocations(spark, corpus.limit(0)).count() == 0


def test_chunks_end_between_pieces(monkeypatch):
    text = b"one two\nthree\n" + b"four " * 30 + b"\nfive\n\nsix"
    for size in (1, 3, 8, 20, 200, 1000):
        monkeypatch.setattr(collocations, "CHUNK_BYTES", size)
        assert b"\n".join(collocations._chunks(text)) == text
