"""SentencePiece models run by the tokenizers library.

``build_tokenizer`` reads a model's protobuf and rebuilds it: the normaliser, the
space marker, the piece scores (unigram) or merge order (pair merging) and the
fallback to bytes. ``encode_documents`` encodes whole texts and decodes them
again; each distinct chunk is compared with what it came from, so a text that
would not survive the round trip is marked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.llm.chunks import CLASSES, ChunkStore, flatten, lead_with_space, marks_to_spaces
from woeflow.llm.textops import text_slices

MARK = "▁"
UNIGRAM, PAIRS = 1, 2
NORMAL, UNKNOWN, CONTROL, DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@lru_cache(maxsize=2)
def parse_model(content: bytes):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(content)
    return model


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Pairs that build a piece, best piece first."""
    found = []
    for piece, i in pieces.items():
        for k in range(1, len(piece)):
            if piece[:k] in pieces and piece[k:] in pieces:
                found.append((-scores[i], i, pieces[piece[:k]], pieces[piece[k:]], piece[:k], piece[k:]))
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(content: bytes, lead: bool = True):
    """The tokenizers-library form of a SentencePiece model. ``lead``: put the
    model's own space marker before a text, if it asks for one."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    proto = parse_model(content)
    pieces, norm = proto.pieces, proto.normalizer_spec
    if proto.trainer_spec.model_type == UNIGRAM:
        # Names of control and byte pieces are ordinary text where they stand in a text.
        scores = [(p.piece, p.score if p.type in (NORMAL, DEFINED) else -1e9) for p in pieces]
        tokenizer = Tokenizer(models.Unigram(scores, proto.trainer_spec.unk_id,
                                             byte_fallback=proto.trainer_spec.byte_fallback))
    elif proto.trainer_spec.model_type == PAIRS:
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type in (NORMAL, DEFINED)}
        tokenizer = Tokenizer(models.BPE(
            {p.piece: i for i, p in enumerate(pieces)}, _merges(normal, [p.score for p in pieces]),
            unk_token=pieces[proto.trainer_spec.unk_id].piece, fuse_unk=True,
            byte_fallback=proto.trainer_spec.byte_fallback))
    else:
        raise ValueError(f"model type {proto.trainer_spec.model_type} is neither unigram nor pair merging")
    defined = [AddedToken(p.piece, normalized=False) for p in pieces if p.type == DEFINED]
    if defined:
        tokenizer.add_tokens(defined)
    steps = [normalizers.Precompiled(norm.precompiled_charsmap)] if norm.precompiled_charsmap else []
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if norm.add_dummy_prefix and lead:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def piece_pairs(content: bytes) -> np.ndarray:
    """Byte classes that may follow each other within a piece of the model; a
    space stands for the marker. Bytes of one character always stay together."""
    joined = np.zeros((CLASSES, CLASSES), bool)
    joined[CLASSES - 1, CLASSES - 1] = True
    for p in parse_model(content).pieces:
        if p.type in (NORMAL, DEFINED):
            kinds = [min(b, CLASSES - 1) for b in p.piece.replace(MARK, " ").encode()]
            joined[kinds[:-1], kinds[1:]] = True
    return joined


def _separable(content: bytes) -> bool:
    """Whether texts can be cut into chunks: the normaliser only marks spaces,
    and no defined strings are looked for across them."""
    proto = parse_model(content)
    norm = proto.normalizer_spec
    return (proto.trainer_spec.model_type == PAIRS and not norm.precompiled_charsmap
            and not norm.remove_extra_whitespaces and norm.add_dummy_prefix
            and proto.trainer_spec.byte_fallback and all(p.type != DEFINED for p in proto.pieces))


class _Codec:
    """Encodes slices of texts and says which texts decode to themselves."""

    def __init__(self, content: bytes):
        self.tokenizer = build_tokenizer(content, lead=not _separable(content))
        self.cuts = _separable(content)
        self.whole: list[bool] = []
        self.store = ChunkStore(piece_pairs(content), self._encode)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        flat, lengths = flatten(ids)
        # The last value of a chunk says whether it survived; readers strip it.
        same = np.fromiter((a.replace(MARK, " ") == b for a, b in zip(chunks, back, strict=True)), np.int32, len(ids))
        return np.insert(flat, np.cumsum(lengths), -1 - same), lengths + 1

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their bounds, and whether each text decodes to itself."""
        if self.cuts:
            data, bounds, marked = marks_to_spaces(data, bounds)
            flat, ends = self.store.tokens(*lead_with_space(data, bounds))
            flags = np.concatenate([[0], np.cumsum(flat == -1)])
            kept = np.concatenate([[0], np.cumsum(flat >= 0)])
            return flat[flat >= 0], kept[ends], (flags[ends[1:]] == flags[ends[:-1]]) & ~marked
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        flat, lengths = flatten(ids)
        same = np.array([a == b.removeprefix(" ") for a, b in zip(texts, back, strict=True)], bool)
        return flat, np.concatenate([[0], np.cumsum(lengths)]), same


@lru_cache(maxsize=1)
def codec(content: bytes) -> _Codec:
    """A worker process keeps the codec, and the chunks it has met, from task to task."""
    return _Codec(content)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``tokens`` (the piece ids of the whole ``text``), ``n_tokens`` and
    ``round_trip`` (decoding gives the text back) to every row.

    A null or empty text has no tokens and survives. Columns of these names are
    replaced; all others are kept.
    """
    docs = docs.drop("tokens", "n_tokens", "round_trip")
    schema = T.StructType([*docs.schema.fields, T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("n_tokens", T.LongType()), T.StructField("round_trip", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                flat, ends, same = codec(model).encode(data, bounds)
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens, pa.array(np.diff(ends)), pa.array(same)],
                                                 names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, model: bytes, column: str = "tokens", into: str = "text") -> DataFrame:
    """Texts of the piece ids in ``column``; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(ids):
        texts = codec(model).tokenizer.decode_batch([[] if x is None else list(x) for x in ids],
                                                    skip_special_tokens=False)
        return ids.where(ids.isna(), [t.removeprefix(" ") for t in texts])

    return docs.withColumn(into, decode(column))


def read_file(path: str) -> bytes:
    with open(path, "rb") as source:
        return source.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
