"""Token operators against the tokenizer libraries and as round trips."""

from __future__ import annotations

import gc
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventscope.llm import byte_bpe, plane_store
from eventscope.llm.arrow_tasks import (BATCH_SETTING, SLICE_BYTES,
                                        map_slices)


def _ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE),
              "rb") as file:
        return file.read()


WORDS = byte_bpe.word_ids(_ranks())
LIBRARY = tiktoken.Encoding(
    "own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
    mergeable_ranks=byte_bpe.parse_ranks(_ranks()))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab ing,.'st1é漢👍\n\t ")) | st.text())
def test_ids_equal_the_library(text):
    assert WORDS.encode(text) == LIBRARY.encode_ordinary(text)


def test_kept_words_do_not_burden_the_garbage_collector():
    WORDS.encode("some words that an encoder keeps")
    assert "encoder" in WORDS and not any(map(gc.is_tracked, WORDS.values()))


def test_states_of_the_encoder_take_little_memory(babble):
    model = byte_bpe.MergeTransducer(byte_bpe.parse_ranks(_ranks()))
    words = [f" {word}".encode() for word in set(babble(5, 20_000).split())]
    tracemalloc.start()
    for word in words:
        model.encode(word)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(model.guesses) > 500
    assert size / len(model.guesses) < 600


@given(st.text(), st.integers(1, 5))
def test_streaming_decode_survives_any_cut(text, step):
    data, stream = text.encode(), byte_bpe.Utf8Stream()
    parts = [stream.feed(data[i:i + step]) for i in range(0, len(data), step)]
    assert "".join(parts) + stream.finish() == text


def test_encode_and_decode_odd_rows(spark, odd_docs, no_docs):
    ranks = byte_bpe.load_ranks(spark)
    out = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)
    got = sorted((str(r.doc_id), r.text) for r in out.collect())
    assert got == sorted((str(r.doc_id), r.text or "")
                         for r in odd_docs.collect())
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_processes_keep_an_encoder_for_its_own_tasks_only(spark):
    ranks = byte_bpe.load_ranks(spark)
    docs = spark.range(0, 64, 1, 16).selectExpr("id AS doc_id", "'a b' AS text")

    def start():
        held = byte_bpe.word_ids.cache_info().currsize

        def work(doc_ids):
            yield {"held": [held] * len(doc_ids)}
        return work

    def held(*model):
        byte_bpe.encode(docs, ranks).collect()
        return {row.held for row in map_slices(
            docs.select("doc_id"), start, "held int", *model).collect()}

    assert 1 in held(byte_bpe.word_ids)
    assert held() == {0}


def test_texts_reach_a_process_in_bounded_batches(spark):
    docs = spark.range(0, 6000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('ab ', 1000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    def largest(setting):
        spark.conf.set(BATCH_SETTING, setting)
        map_slices(docs, lambda: None, "doc_id long")
        return max(row.size for row in
                   docs.mapInArrow(sizes, "size long").collect())

    before = spark.conf.get(BATCH_SETTING)
    try:
        assert largest("64m") < 1.1 * SLICE_BYTES
        # a smaller setting of the session stays
        assert largest(str(SLICE_BYTES // 4)) < SLICE_BYTES / 2
    finally:
        spark.conf.set(BATCH_SETTING, before)


@given(st.lists(st.integers(0, 2 ** 32 - 1), min_size=1))
def test_planes_round_trip(ids):
    block = np.array(ids, "<u4")
    assert plane_store.unpack_planes(
        plane_store.pack_planes(block)).tolist() == ids


def test_store_returns_what_was_tokenized(spark, odd_docs, no_docs, tmp_path,
                                          tokenizer_dir):
    model = plane_store.load_tokenizer(spark)
    path = plane_store.write_store(spark, odd_docs, model, f"{tmp_path}/a")
    rows = plane_store.read_store(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(
        os.path.join(tokenizer_dir, plane_store.TOKENIZER_FILE))
    library.encode_special_tokens = True
    want = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    at = 0
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start) == (doc_id, at)
        assert ids == library.encode(text, add_special_tokens=False).ids + [2]
        at += len(ids)
    empty = plane_store.write_store(spark, no_docs, model, f"{tmp_path}/b")
    assert plane_store.read_store(spark, empty).count() == 0


def test_a_full_word_cache_keeps_its_words(tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, plane_store.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokens = plane_store.WordTokens(file.read())
    monkeypatch.setattr(plane_store, "MAX_WORDS", 4)
    for text in ("one two, two", "three one four five.", "one\nfive. six"):
        want = tokens.model.encode(text, add_special_tokens=False).ids
        packed, = tokens.encode([text])
        assert np.frombuffer(packed, "<u4").tolist() == want
    assert set(tokens.known) == {"", "one", "two", "two,"}


def test_latin_words_are_not_searched_for_places_to_split(tokenizer_dir,
                                                          monkeypatch):
    path = os.path.join(tokenizer_dir, plane_store.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokens = plane_store.WordTokens(file.read())
    searched, pack = set(), tokens.pack
    monkeypatch.setattr(tokens, "pack", lambda words: searched.update(words)
                        or pack(words))
    text = "Größe naïve$$$ Ÿtta, plain?! naïve!! it's"
    packed, = tokens.encode([text])
    assert np.frombuffer(packed, "<u4").tolist() == tokens.model.encode(
        text, add_special_tokens=False).ids
    assert searched == {"$$$", ",", "?!", "!!", "it's"}


def test_signs_after_every_letter_equal_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, plane_store.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokens = plane_store.WordTokens(file.read())
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()]
    texts = [f"{a}{sign} b{a}{sign}" for a in letters for sign in ",."]
    want = tokens.model.encode_batch(texts, add_special_tokens=False)
    for text, packed, found in zip(texts, tokens.encode(texts), want):
        assert np.frombuffer(packed, "<u4").tolist() == found.ids, text


def test_token_pairs_agree_as_merging_them_does(tokenizer_dir):
    path = os.path.join(tokenizer_dir, byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        model = byte_bpe.MergeTransducer(byte_bpe.parse_ranks(file.read()))
    rng = random.Random(4)
    for longest in (3, 99):
        pool = [t for t in model.halves if len(t) <= longest]
        for _ in range(20_000):
            left, right = rng.choice(pool), rng.choice(pool)
            assert model.agree(left, right) == (
                model.merge(left + right) == [left, right])
