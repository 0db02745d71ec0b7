"""Models learnt from a sample of the labels judge as those learnt from all."""

from __future__ import annotations

import pytest

from eventscope.llm import compression_quality, toxicity


@pytest.fixture(scope="module")
def insulted(spark):
    """Made-up texts: "clown" is in 30% of toxic and 2% of clean ones."""
    rows = [(i, f"w{i} clown" if i // 5 % 100 < (30 if i % 5 == 0 else 2)
             else f"w{i} friend", int(i % 5 == 0)) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_lexicon_does_not_depend_on_the_number_of_labels(
        spark, insulted, monkeypatch):
    for per_class in (5000, 120):
        monkeypatch.setattr(toxicity, "PER_CLASS", per_class)
        lexicon = toxicity.fit(spark, insulted, insulted)[0]
        assert set(lexicon) == {"clown"}
        assert lexicon["clown"] == pytest.approx(0.75, abs=0.12)


def test_scores_keep_the_natural_mix_of_labels(spark, insulted, monkeypatch):
    plain = spark.createDataFrame([(1, "a friend")], "doc_id long, text string")
    for per_class in (5000, 120):
        monkeypatch.setattr(toxicity, "PER_CLASS", per_class)
        model = toxicity.fit(spark, insulted, insulted)
        score = toxicity.score(spark, plain, model).first().toxicity
        # 14% of all texts are toxic without the insult, 78.4% clean without it
        assert score == pytest.approx(0.14 / (0.14 + 0.784), abs=0.05)


def test_quality_is_learnt_from_whole_texts(spark, babble):
    # made-up texts that differ only after their first 20,000 characters
    rows = [(i, babble(i, 5000) + (babble(100 + i, 5000) if i % 2 else
                                   f" buy {i} cheap pills now!" * 1000),
             i % 2, 1.0) for i in range(60)]
    sample = spark.createDataFrame(
        rows, "doc_id long, text string, label int, stands_for double")
    model = compression_quality.learn(sample)
    texts = spark.createDataFrame(
        [(1, babble(900, 10_000)), (2, rows[0][1].replace(" 0 ", " 99 "))],
        "doc_id long, text string")
    scores = {row.doc_id: row.score for row in
              compression_quality.score(spark, texts, model).collect()}
    assert scores[1] > 0.7 and scores[2] < 0.3


def test_quality_scores_keep_the_natural_mix_of_labels(spark, babble):
    # made-up texts that do not tell their label; good ones stand for six
    sample = spark.createDataFrame(
        [(i, babble(i), i % 2, 6.0 if i % 2 else 1.0) for i in range(400)],
        "doc_id long, text string, label int, stands_for double")
    scores = compression_quality.score(
        spark, sample, compression_quality.learn(sample))
    mean = scores.agg({"score": "avg"}).first()[0]
    assert mean == pytest.approx(6 / 7, abs=0.06)
