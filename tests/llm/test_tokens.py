"""Tokenizer operators against the libraries they stand for."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from woeflow.llm.chunks import CLASSES, ChunkStore
from woeflow.llm.sentencepiece_codec import (build_tokenizer, decode_documents, encode_documents, parse_model,
                                             read_file, tokenizer_path)
from woeflow.llm.token_counts import PairMerger, count_tokens
from woeflow.llm.token_file import as_uri, open_sequences, read_tokens, sequence, word_encoder, write_tokens

#: Made up for the test: spaces, marks, special strings and characters without a piece.
LETTERS = list("aBetTr's.,!|<>  \n\té́語9_-▁Σσ…")
ODD = [None, "", " ", "  a", "Don't, it's <|endoftext|>!! <|ENDOFTEXT|> <s></s>", "the" * 700, "語" * 300, "x\x1cy z"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    return [*ODD, *("".join(rng.choice(LETTERS, rng.integers(1, 60))) for _ in range(400)), "a b", "a b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``n_tokens`` and ``tokens`` clash with result names on purpose.
    rows = [(i, t, "kept", -1, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string, n_tokens long, tokens string")


def test_piece_ids_and_counts_match_the_library(docs, texts):
    content = read_file(tokenizer_path("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    want = {i: library.encode(t or "") for i, t in enumerate(texts)}
    got = encode_documents(docs, content)
    rows = got.collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == want
    assert all(r["extra"] == "kept" and r["n_tokens"] == len(r["tokens"]) for r in rows)
    back = {r["doc_id"]: r["text"] for r in decode_documents(got, content).collect()}
    for r in rows:
        if r["round_trip"]:
            assert back[r["doc_id"]] == (texts[r["doc_id"]] or "")
        else:
            assert "▁" in texts[r["doc_id"]]
    counted = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, content, 20).collect()}
    assert counted == {i: (len((t or "").encode()), len(want[i]), len(want[i]) > 20) for i, t in enumerate(texts)}


def test_unigram_model_is_rebuilt(texts):
    proto = type(parse_model(read_file(tokenizer_path("piece_bpe_32k.model"))))()
    proto.CopyFrom(parse_model(read_file(tokenizer_path("piece_bpe_32k.model"))))
    proto.trainer_spec.model_type = 1
    for k, piece in enumerate(proto.pieces):
        if piece.type == 1:
            piece.score = -8 - len(piece.piece) * 0.01 - k * 1e-4
    content = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=content), build_tokenizer(content)
    plain = [t for t in texts if t and t.isascii()][:100]
    assert plain
    for text in plain:
        assert own.encode(text, add_special_tokens=False).ids == library.encode(text)


def test_counts_refuse_other_models():
    proto = type(parse_model(read_file(tokenizer_path("piece_bpe_32k.model"))))()
    proto.CopyFrom(parse_model(read_file(tokenizer_path("piece_bpe_32k.model"))))
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PairMerger(proto.SerializeToString())


def test_token_files_hold_every_id_in_order(spark, docs, texts):
    content = read_file(tokenizer_path("word_bpe_49k.json")).decode()
    library = Tokenizer.from_str(content)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    files = write_tokens(docs.repartition(5), content, length=64)
    got = {r["doc_id"]: r for r in read_tokens(files).collect()}
    start = 0
    for i, ids in enumerate(want):
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), crc)
        start += len(ids)
    first = files.orderBy("start").first()
    ids, mask = sequence(open_sequences(first["path"]), 2)
    assert len(ids) == 64 and mask.all() and ids.tolist() == [x for own in want for x in own][128:192]
    assert read_tokens(write_tokens(docs.limit(0), content)).count() == 0


def test_every_sequence_is_found_by_its_number(spark):
    content = read_file(tokenizer_path("word_bpe_49k.json")).decode()
    # Long and short texts, so that batches fill up in the middle of a text.
    texts = [" ".join(f"w{i * k % 977}" for k in range(3000 if i % 40 == 0 else 37 * i % 90)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(content)
    want = np.concatenate([[*e.ids, 1] for e in library.encode_batch(texts, add_special_tokens=False)])
    for file in write_tokens(docs, content, length=8).collect():
        own, reader = want[file["start"]:file["start"] + file["n_ids"]], open_sequences(file["path"])
        assert reader.num_record_batches > 2
        found = [sequence(reader, k) for k in range(-(-len(own) // 8))]
        ids, mask = (np.concatenate(x) for x in zip(*found, strict=True))
        assert mask.sum() == len(own) and (ids[:len(own)] == own).all() and mask[:len(own)].all()


def test_token_files_refuse_other_tokenizers():
    with pytest.raises(ValueError, match="must end words"):
        word_encoder(read_file(tokenizer_path("byte_bpe_50k.json")).decode())


def test_folders_become_addresses():
    assert as_uri("s3a://bucket/a") == "s3://bucket/a" and as_uri("hdfs://h/a") == "hdfs://h/a"
    assert as_uri("file:/a/b") == as_uri("/a/b") == "file:///a/b"


def test_known_chunks_take_little_memory():
    n, most = 100_000, []
    joined = np.ones((CLASSES, CLASSES), bool)
    joined[:, ord(" ")] = False  # a chunk is a word with the space before it

    def encode(chunks):
        most.append(len(chunks))
        return np.array([int(c) for c in chunks], np.int32), np.ones(len(chunks), np.int64)

    def read(numbers):
        data = np.frombuffer("".join(f" {i}" for i in numbers).encode(), np.uint8)
        return store.tokens(data, np.array([0, len(data)]))[0].tolist()

    store = ChunkStore(joined, encode)
    assert read([0]) == [0]  # tables that all stores share are made now
    tracemalloc.start()
    assert read(range(n)) == list(range(n))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert sum(most) == n and max(most) < n / 4
    again = [*range(n + 9, 0, -7), 5, 5]
    assert read(again) == again
    assert sum(most) == n + len([i for i in again if i >= n])
    assert held < 100 * n
