"""Extraction, matching and scoring of texts."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventscope.llm import (compression_quality, decontamination, language_mix,
                            personal_data, toxicity)
from eventscope.llm.main_text import extract, main_text


def _accuracy(result, spark, tables, label, predicted):
    truth = spark.read.parquet(str(Path(tables) / label[0]))
    row = result.filter("held_out").join(truth.select(
        "doc_id", F.col(label[1]).alias("truth")), "doc_id").agg(
        F.avg((F.col(predicted) == F.col("truth")).cast("int"))).first()
    return row[0]


def test_held_out_accuracy(spark, sf001):
    langs = language_mix.document_languages(spark, sf001)
    assert _accuracy(langs, spark, sf001, ("documents.parquet", "lang"),
                     "lang_pred") > 0.98
    quality = compression_quality.document_quality(spark, sf001)
    assert _accuracy(quality, spark, sf001, ("labels.parquet", "quality"),
                     "predicted") > 0.9
    toxic = toxicity.document_toxicity(spark, sf001)
    assert _accuracy(toxic, spark, sf001, ("labels.parquet", "toxic"),
                     "predicted") > 0.9


def test_models_take_odd_rows(spark, sf001, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (11, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    learnt = odd_docs.withColumn("lang", F.lit("xx"))
    model = language_mix.learn_profiles(learnt)
    rows = language_mix.identify(spark, odd_docs, *model).collect()
    assert {r.languages[0] for r in rows if r.doc_id in (4, 5, 6)} == {"und"}
    assert len(rows) == odd_docs.count()
    kept = toxicity.drop_toxic(spark, odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() > 0
    assert toxicity.drop_toxic(spark, no_docs, labels.limit(0)).count() == 0


def test_disguised_words_are_restored(spark, babble):
    plain = " ".join(["idiot", "clown", "stupid"] * 20)  # made-up insults
    model = toxicity.character_model(spark.createDataFrame(
        [(plain,), (babble(1),), (None,)], "text string"))
    for word, meant in (("1d10t", "idiot"), ("i d i o t", "idiot"),
                        ("cl0wwwn", "clown"), ("$tup1d", "stupid")):
        assert toxicity.restore(word, model) == meant


def test_spaced_insults_are_found_among_other_letters():
    # made-up lexicon and texts; all letters are equally likely
    level = np.zeros([toxicity.SYMBOLS] * 3)
    weights = toxicity.WordWeights({"stupid": 0.9, "idiot": 0.8}, level)
    for text, found in (("you are a s t u p i d man", 0.9),
                        ("$ t u p 1 d", 0.9), ("an i d ! o o o t !", 0.8),
                        ("y o u s t u p i d i d i o t", 1.7),
                        ("a b c d 1 2 3", 0.0), ("s t u p o r", 0.0)):
        assert weights.evidence(text)[0] == pytest.approx(np.log1p(found)), text


def test_main_text_rules(spark):
    long = "It was the best of the days that we had in the town. " * 4
    page = (f"<title>x</title><nav><a href='/'>Home</a></nav><article><h1>A &amp; B"
            f"</h1><p>{long}<p>Yes.<script>var a='</p>'</script>"
            "<div class='comments'><p>First!</p></div></article>"
            "<footer>&copy; us</footer>")
    assert main_text(page) == f"A & B {long.strip()} Yes."
    assert main_text("<p>unclosed <b>text") == "unclosed text"
    pages = spark.createDataFrame(
        [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<", "x")],
        "page_id long, url string, html string, text string")
    assert [r.text for r in extract(pages).collect()] == ["", "", "<"]


def test_layout_names_do_not_hide_articles():
    long = ("It was the best of the days that we had in the town. " * 4).strip()
    for page in (
            f"<div class='content has-sidebar'><p>{long}</div>",
            f"<div class='page no-sidebar'><p>{long}</div>",
            f"<div class='layout with_left_sidebar'><p>{long}</div>",
            f"<div class='sidebar-page'><article><p>{long}</article></div>",
            f"<div id='related'><article><p>{long}</article></div>",
            f"<main class='widget'><p>{long}</main>",
            f"<article class='post social'><p>{long}</article>",
            f"<svg width='1' /><p>{long}",
            f"<svg><path d='M0'/></svg><p>{long}"):
        assert main_text(page) == long, page
    for other in (f"<div class='sidebar no-print'><p>{long}</div>",
                  f"<ol class='comments'><li><article><p>{long}</article></ol>",
                  f"<nav class='menu'><article><p>{long}</article></nav>"):
        assert main_text(f"<article><p>{long}</article>{other}") == long, other
        assert main_text(f"<main><p>{long}{other}</main>") == long, other


def test_main_text_keeps_links_and_whole_tags_of_articles():
    long = "It was the best of the days that we had in the town. " * 4
    link = "<a href='/r'>the report of the year</a>"
    text = long.strip()
    assert main_text(f"<article><p>{long}<h2>More</h2><p>{link}</article>") == \
        f"{text} More the report of the year"
    assert main_text(f"<p>{long}<p>See {link}<p>Short end.") == \
        f"{text} See the report of the year Short end."
    assert main_text(f"<p title=\"a > b\" lang='x>'>{long}<p id=it's>End.") == \
        f"{text} End."
    assert main_text(f"<p>{long}<ol class=commentlist><li>{long}</ol>") == text
    assert main_text(f"<div class=commentary><p>{long}</div>") == text
    assert main_text(f"<p>{long}<ul><li><a href=/>Home</a><li><a href=/b>News"
                     "</a></ul>") == text


SEEDS = [
    ("a@b.c_d@e.f x..y@z.io", "email"), ("1.2.3.4.5.6.7.8 999.1.1.1", "ip"),
    ("4111 1111-1111 1111, 4111111111111112", "card"),
    ("+1 (555) 010-9999. +12", "phone"), (None, "ip"), ("", "card"),
    ("é👍 me@x.org 0001.02.3.255", "email"), ("1 2 3 " * 8000, "card"),
]  # made-up identifiers


@pytest.mark.parametrize("kind", personal_data.KINDS)
def test_seed_positions(spark, kind):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}[kind]

    def valid(value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            twice = [int(d) * (1 + i % 2) for i, d in
                     enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and \
                sum(d - 9 * (d > 9) for d in twice) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(SEEDS)],
        "doc_id long, text string")
    for row in personal_data.find_seeds(docs).collect():
        text = SEEDS[row.doc_id][0] or ""
        assert [(s.start, s.end) for s in row[kind]] == [
            m.span() for m in re.finditer(plain, text) if valid(m.group())]


def test_contexts_reveal_unseen_identifiers(spark, babble):
    rows = [(i, f"{babble(i, 9)} write to m{i}@mail.example or") for i in
            range(30)]  # made-up addresses
    rows += [(30, "please write to joe(at)mail7 soon"), (31, None)]
    found = personal_data.find_personal_data(spark, spark.createDataFrame(
        rows, "doc_id long, text string")).collect()
    new = {r.doc_id: [(s.kind, s.value) for s in r.discovered]
           for r in found if r.discovered}
    assert new == {30: [("email", "joe(at)mail7")]}


def test_personal_data_of_long_texts_and_repeated_ids(spark, babble):
    # made-up addresses, numbers and identifiers
    rows = [(i, f"{babble(i, 9)} write to m{i}@mail.example or") for i in
            range(30)]
    name = "joe(at)mail7" * 30
    gap = babble(1, 5000)
    rows += [(7, f"write to {name} {gap}"), (7, f"{gap} write to {name}"),
             (None, f"please write {'-' * 100} to {name}")]
    rows.append((40, " ".join(f"n{i}0000 c@d{i}.io" for i in range(50_000))))
    found = personal_data.find_personal_data(spark, spark.createDataFrame(
        rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    new = [(r.doc_id, s.start, s.end) for r in found for s in r.discovered]
    starts = [(7, 9), (7, len(gap) + 10), (None, 117)]
    assert sorted(new, key=str) == sorted(
        [(i, at, at + len(name)) for i, at in starts], key=str)
    text = rows[-1][1]
    mails, = (r.email for r in found if r.doc_id == 40)
    assert [(s.start, s.end) for s in mails] == [
        m.span() for m in re.finditer(r"c@\S+", text)]


def test_personal_data_of_no_rows(spark, no_docs):
    assert personal_data.find_personal_data(spark, no_docs).count() == 0


def test_benchmark_passages(spark, odd_docs, no_docs, babble):
    items = [(i, babble(100 + i, 20 + i)) for i in range(10)] + [
        (10, None), (11, "!"), (12, "tiny item here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, f"{babble(i, 40)} {text or ''} {babble(50 + i, 40)}")
            for i, text in items]
    edited = items[9][1].split()
    edited[0] = "edited"
    docs += [(20, " ".join(edited).upper()), (21, None), (22, babble(7, 300))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_passages(spark, frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (i, str(i)) for i in [*range(10), 12]} | {(20, "9")}
    left = decontamination.drop_contaminated(spark, odd_docs, benchmark)
    assert left.count() == odd_docs.count()
    assert decontamination.find_passages(spark, no_docs, benchmark).count() == 0


def test_passages_without_some_of_their_words(spark, babble):
    items = [(i, babble(500 + i, 45)) for i in range(150)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # of 41 shingles, a window shares 37 and a text cut at its end 33 or more
    docs = [(i, f"{babble(900 + i, 30)} {text.split(' ', 4)[4]} "
                f"{babble(1200 + i, 30)}") for i, text in items]
    docs += [(1000 + i, text.rsplit(" ", 1 + i % 8)[0]) for i, text in items]
    docs += [(2000 + i, text.rsplit(" ", 9)[0]) for i, text in items]
    found = decontamination.find_passages(spark, spark.createDataFrame(
        docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (i + more, str(i)) for i, _ in items for more in (0, 1000)}
