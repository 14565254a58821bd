"""Token ids in Arrow files of equal-length sequences, and back.

``write_tokens`` encodes documents in ascending id order and packs their ids,
without gaps, into sequences of one length. Each task writes one Arrow file
whose batches hold two fixed-size-list columns, ``ids`` and ``mask`` (1: a token,
0: filling at the end). All batches but the last have the same number of sequences, so
that a memory map finds sequence i at a computed offset without copying. A second, small Arrow file beside it lists the
documents and their lengths. Files lie in shared storage and carry a name of
their own for each attempt, so a task that runs twice leaves no half-read file
in the list; the list of files, one row each, is what later steps read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woeflow.llm.chunks import CLASSES, ChunkStore, flatten
from woeflow.llm.textops import text_slices
from woeflow.session import work_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 1

FILE_FIELDS = "path string, first_doc long, n_docs long, n_ids long"


def word_tokenizer_pairs() -> np.ndarray:
    """Byte pairs that a token of the word-level tokenizer may span: it drops
    white space and parts letters from punctuation. Characters of contractions
    and of special strings (' < | >) stay with their neighbours."""
    joined = np.ones((CLASSES, CLASSES), bool)
    joined[:, [10, 32]] = False
    letters = [*range(65, 91), *range(97, 123)]
    marks = list(b"!\"#$%&()*+,-./:;=?@[]^_`{}~")
    joined[np.ix_(letters, marks)] = False
    joined[np.ix_(marks, letters)] = False
    return joined


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Encoder of text slices by a word-level tokenizer file's content. A worker
    process keeps it, and the chunks it has met, from task to task."""
    from tokenizers import Tokenizer

    settings = json.loads(tokenizer_json)
    steps = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
    if settings["model"].get("end_of_word_suffix") != "</w>" or steps != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("the tokenizer must end words with </w>, ignore case and drop white space")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Neither the normaliser nor the splitter changes plain lower-case letters.
        model = tokenizer.model
        words = [c.strip(" \n").lower() if c.isascii() else "" for c in chunks]
        rest = iter(tokenizer.encode_batch_fast(
            [c for c, w in zip(chunks, words, strict=True) if not w.isalpha()], add_special_tokens=False))
        return flatten([t.id for t in model.tokenize(w)] if w.isalpha() else next(rest).ids for w in words)

    folded = ChunkStore(word_tokenizer_pairs(), encode, fold_case=True)
    exact = ChunkStore(word_tokenizer_pairs(), encode)
    # Special strings are told apart by case; they all hold a vertical bar.
    return lambda data, bounds: (exact if (data == ord("|")).any() else folded).tokens(data, bounds)


def as_uri(folder: str) -> str:
    """A folder's address in the form that Arrow's file systems take."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    folder = re.sub("^s3[an]:", "s3:", folder)
    return folder if "://" in folder else f"file://{os.path.abspath(folder)}"


class _SequenceWriter:
    """Packs arrays of ids into fixed-size lists, batch by batch."""

    def __init__(self, path: str, id_type: pa.DataType, length: int):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.uint8(), length))])
        where, name = fs.FileSystem.from_uri(path)
        self.sink = where.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.rest: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.held += len(ids)
        whole = self.length * SEQUENCES_PER_BATCH
        if self.held >= whole:
            self._write(self.held - self.held % whole)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.rest)
        self.rest, self.held = [ids[n:]], len(ids) - n
        filled = np.zeros(-(-n // self.length) * self.length, self.id_type.to_pandas_dtype())
        filled[:min(n, len(ids))] = ids[:n]
        mask = (np.arange(len(filled)) < len(ids[:n])).astype(np.uint8)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (filled, mask)]
        batch = pa.record_batch(columns, schema=self.schema)
        for at in range(0, len(batch), SEQUENCES_PER_BATCH):
            self.writer.write_batch(batch.slice(at, SEQUENCES_PER_BATCH))

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.writer.close()
        self.sink.close()


def write_tokens(docs: DataFrame, tokenizer_json: str, folder: str | None = None,
                 length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of every row in ascending ``doc_id`` order, ``end_id``
    after each document, and write the ids under ``folder``.

    Returns the list of files: path, first_doc, n_docs, n_ids, start (ids in all
    files before it). A null text counts as empty and gives the end id alone;
    rows of equal id follow each other; rows without an id come first. An empty
    table gives an empty list. Other columns are ignored.
    """
    spark = docs.sparkSession
    name = as_uri(folder or work_path(spark, "tokens"))
    where, base = fs.FileSystem.from_uri(name)
    where.create_dir(base, recursive=True)
    from tokenizers import Tokenizer

    small = Tokenizer.from_str(tokenizer_json).get_vocab_size() < 1 << 16 and end_id < 1 << 16
    id_type = pa.uint16() if small else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path, sequences = word_encoder(tokenizer_json), f"{name}/{uuid.uuid4().hex}.arrow", None
        doc_ids, counts = [], []
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                sequences = sequences or _SequenceWriter(path, id_type, length)
                ids, ends = encode(data, bounds)
                sequences.add(np.insert(ids, ends[1:], end_id).astype(id_type.to_pandas_dtype()))
                doc_ids.append(rows.column("doc_id"))
                counts.append(np.diff(ends) + 1)
        if sequences is None:
            return
        sequences.close()
        lengths = np.concatenate(counts)
        listed = pa.table({"doc_id": pa.chunked_array(doc_ids), "n_tokens": lengths})
        place, file = fs.FileSystem.from_uri(path.replace(".arrow", ".docs.arrow"))
        with place.open_output_stream(file) as sink, pa.ipc.new_file(sink, listed.schema) as writer:
            writer.write_table(listed)
        yield pa.record_batch({"path": [path], "first_doc": pa.array([listed["doc_id"][0].as_py()], pa.int64()),
                               "n_docs": [len(lengths)], "n_ids": [int(lengths.sum())]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    listing = f"{name}/files"
    ordered.mapInArrow(write, FILE_FIELDS).write.parquet(listing)
    # One row a file: the running sum is over the files' row counts, not over documents.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listing).withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open one written file; local files are memory-mapped, not read."""
    where, name = fs.FileSystem.from_uri(path)
    local = isinstance(where, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else where.open_input_file(name))


def sequence(reader: pa.ipc.RecordBatchFileReader, index: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``index`` of a file, as views of the file's memory."""
    batch = reader.get_batch(index // SEQUENCES_PER_BATCH)
    at = index % SEQUENCES_PER_BATCH
    ids, mask = (batch.column(name)[at].values for name in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy()


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents of the written files: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32, the CRC-32 of its ids as little-endian
    unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, name = fs.FileSystem.from_uri(row["path"].replace(".arrow", ".docs.arrow"))
                with where.open_input_file(name) as source:
                    listed = pa.ipc.open_file(source).read_all()
                lengths = listed["n_tokens"].to_numpy()
                crcs = _document_crcs(open_sequences(row["path"]), lengths)
                yield pa.record_batch({
                    "doc_id": listed["doc_id"].combine_chunks(),
                    "start": row["start"] + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths, "ids_crc32": crcs})

    spread = files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _document_crcs(reader: pa.ipc.RecordBatchFileReader, lengths: np.ndarray) -> np.ndarray:
    crcs = np.zeros(len(lengths), np.int64)
    doc, left, crc = 0, int(lengths[0]), 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        mask = batch.column("mask").flatten().to_numpy().astype(bool)
        ids = memoryview(batch.column("ids").flatten().to_numpy()[mask].astype("<u4")).cast("B")
        at = 0
        while at < len(ids):
            step = min(4 * left, len(ids) - at)
            crc = zlib.crc32(ids[at:at + step], crc)
            at, left = at + step, left - step // 4
            if left == 0:
                crcs[doc] = crc
                doc, crc = doc + 1, 0
                left = int(lengths[doc]) if doc < len(lengths) else 0
    return crcs
