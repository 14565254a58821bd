"""Byte-level encoding and decoding against the library whose ids they give."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

from woeflow.llm import byte_bpe
from woeflow.llm.sentencepiece_codec import read_file, tokenizer_path

#: Made up for the test: syllables, marks, white space, special strings, rare and wide characters.
PARTS = ["the", "ion", "er", "a", "é", "ß", " ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "'", "12", "²", "語", "👩‍🚀", "=", "-", "<|endoftext|>", "Ab"]
ODD = [None, "", " ", "a" * 9000, " " * 5000, "=-" * 4000, "x", "x", "word " * 60_000]


@pytest.fixture(scope="module")
def ranks():
    return read_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def test_ids_equal_the_library_and_decode(spark, ranks, library):
    rng = np.random.default_rng(8)
    texts = [*ODD, *("".join(rng.choice(PARTS, rng.integers(1, 40))) for _ in range(1500))]
    # ``tokens`` clashes with the result's name on purpose.
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = byte_bpe.encode_documents(docs, ranks)
    assert {r["doc_id"]: r["tokens"] for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = byte_bpe.decode_documents(encoded, ranks)
    assert decoded.columns == ["doc_id", "tokens", "text"]
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(docs.limit(0), ranks), ranks).count() == 0
    none = spark.createDataFrame([(None,), ([],)], "tokens array<int>")
    assert {r["text"] for r in byte_bpe.decode_documents(none, ranks).collect()} == {None, ""}


def test_early_emission_changes_nothing(monkeypatch, ranks, library):
    monkeypatch.setattr(byte_bpe, "EMIT_EVERY", 5)
    monkeypatch.setattr(byte_bpe, "ARC_LIMIT", 50)
    monkeypatch.setattr(byte_bpe, "PAIR_LIMIT", 50)
    rng, own = np.random.default_rng(4), byte_bpe.Encoder(byte_bpe.read_ranks(ranks))
    for _ in range(400):
        text = "".join(rng.choice(["a", "ab", "the", "ion", "é", "un", "x", "re"], rng.integers(1, 60)))
        assert own.transducer.encode(text.encode()) == library.encode_ordinary(text)


def test_texts_cut_into_words_keep_their_ids(monkeypatch, ranks, library):
    monkeypatch.setattr(byte_bpe, "PAIR_LIMIT", 3000)
    monkeypatch.setattr(byte_bpe, "BLOCK_PIECES", 7)
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x00", "'", "'s", "'ll", "the", "Ion", "é", "12", "٣", ".", "(", "--",
             "語", "x" * 80]
    texts = ["", *("".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(3000))]
    bounds = np.cumsum([0, *(len(text.encode()) for text in texts)])
    for own in [byte_bpe.Encoder(byte_bpe.read_ranks(ranks)), byte_bpe.Encoder(byte_bpe.read_ranks(ranks), f"(?:{byte_bpe.SPLIT})")]:
        ids, ends = own.encode(np.frombuffer("".join(texts).encode(), np.uint8), bounds)
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [*map(library.encode_ordinary, texts)]


def test_stream_passes_on_whole_characters():
    rng = np.random.default_rng(6)
    single = byte_bpe.token_table({bytes([i]): i for i in range(256)})
    for data in ["aé語👩‍🚀z".encode(), b"\xe2\x82A\xff\xc0\x80\xed\xa0\x80", *(rng.integers(0, 256, 40, np.uint8).tobytes() for _ in range(300))]:
        stream = byte_bpe.TextStream(single)
        parts = [stream.feed([b]) for b in data]
        assert "".join([*parts, stream.close()]) == data.decode(errors="replace")
    stream = byte_bpe.TextStream(single)
    assert [stream.feed([b]) for b in "é語".encode()] == ["", "é", "", "", "語"]
