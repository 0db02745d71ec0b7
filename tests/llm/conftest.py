"""Documents with odd rows, made up for the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, kept string, text_sha256 string"


@pytest.fixture(scope="session")
def babble():
    """A function that makes up a text of so many invented words."""
    def make(seed: int, words: int = 60) -> str:
        rng = random.Random(seed)
        syllables = ["ta", "ri", "mo", "ken", "lu", "sa", "vel", "do", "ni"]
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3)))
                        for _ in range(words))
    return make


@pytest.fixture(scope="session")
def odd_docs(spark, babble):
    """Nulls, empty and long texts, copies, repeated rows, clashing names."""
    base = babble(1)
    near = base.rsplit(" ", 1)[0] + " changed"
    rows = [(1, base), (2, base.upper()), (3, near), (4, None), (5, ""),
            (6, " \t\n"), (7, "one"), (8, babble(2, 30_000)), (9, base),
            (9, base), (None, base), (None, None), (10, "É é ß İ 漢字 👍"),
            (11, babble(3))]
    return spark.createDataFrame(
        [(i, text, "x", None) for i, text in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
