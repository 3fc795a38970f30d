from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionflow.llm.token_files import (
    TokenFile,
    WordEncoder,
    pack,
    read_token_files,
    unpack,
    worker_encoder,
    write_token_files,
)


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 32), st.data())
def test_any_stretch_comes_back(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, (1 << bits) - 1), max_size=50)), np.uint32)
    first = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - first))
    packed = np.frombuffer(pack(ids, bits), np.uint8)
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert unpack(packed, bits, first, count).tolist() == ids[first : first + count].tolist()


def test_word_by_word_equals_whole_texts(tokenizer_json):
    texts = ["It's a|b | \x1c x\x1cy, don't  STOP\n\tİstanbul ΣΑΣ", "<|ENDOFTEXT|> e ́", "<|endoftext|>x", "", " \n", "a" * 5000]
    plain = Tokenizer.from_str(tokenizer_json)
    encoder = WordEncoder(tokenizer_json, by_word=True)
    for _ in range(2):
        assert [e.tolist() for e in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_capitals_with_accents(tokenizer_json):
    texts = [f"One {c}{mark}x Two" for c in "JTHYWA" for mark in "\u030c\u0308\u0331\u030a\u0323\u030c"]
    plain = Tokenizer.from_str(tokenizer_json)
    found = WordEncoder(tokenizer_json, by_word=True).encode(texts)
    assert [e.tolist() for e in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_skip_the_slow_steps(tokenizer_json, monkeypatch):
    texts = ["Stop, stop! stop. (stop) don't café; été... naïve", "stop; café? x.y a×b"]
    encoder, slow = WordEncoder(tokenizer_json, by_word=True), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda some: slow.extend(some) or whole(some))
    plain = Tokenizer.from_str(tokenizer_json)
    assert [e.tolist() for e in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert not any(word in " ".join(slow) for word in ("stop,", "café", "été", "naïve"))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("abstvemrlST'\"-_.,|~^$<>=&;0123 \n\u00e9\u00c9\u00df\u00d7\u00f7\u0130\u2014\u0338\u0301\u65e5", max_size=40)))
def test_any_text_has_the_ids_of_the_tokenizer(tokenizer_json, texts):
    encoder = worker_encoder(tokenizer_json, True)
    found = encoder.encode(texts)
    assert [e.tolist() for e in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_every_document(spark, tmp_path, tokenizer_json):
    texts = {None: "no id", 3: "One two", 7: None, 5: "", 9: "word " * 70_000, -4: "é!"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, file int")
    path = str(tmp_path / "ids")
    write_token_files(docs.repartition(3), path, tokenizer_json, end_id=1, by_word=True)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, path).collect()}
    plain, start = Tokenizer.from_str(tokenizer_json), 0
    for doc_id in [None, -4, 3, 5, 7, 9]:
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    (content,) = [r.content for r in spark.read.format("binaryFile").load(path).select("content").collect() if r.content]
    file = TokenFile(content)
    assert file.ids(len(file) - 1, 0, 1).tolist() == plain.encode("word", add_special_tokens=False).ids or len(file) == 1


def test_empty_table(spark, tmp_path, tokenizer_json):
    path = str(tmp_path / "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_json, end_id=1)
    assert read_token_files(spark, path).select(F.count("*")).first()[0] == 0
