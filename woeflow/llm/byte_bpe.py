"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A merge table turns every text into one token sequence, and that sequence can be
checked locally: each token must be what the merges leave of itself and the token
before it. So every prefix of a text has exactly one last token. The machine that finds
it reads bytes. A state stands for all places in the token tree where a token that began
earlier may be by now; states and arcs are made when a text first needs them. An arc names the
tokens that end at its byte, and the one that may follow the token before it is kept. What all
open places agree on is certain and is emitted; no token is longer than the vocabulary's longest,
so the machine never looks further ahead than that.

Decoding works on a stream of ids: a small machine for UTF-8 tells whether the bytes
so far end inside a character, and only whole characters are passed on.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from woeflow.llm.chunks import CLASSES, ChunkStore
from woeflow.llm.textops import text_slices

#: How texts are split before merging: English contractions, then runs of letters, of
#: digits and of other marks, each with a space in front, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Arcs and neighbouring tokens that a worker remembers; beyond it they are found anew.
ARC_LIMIT = 300_000
PAIR_LIMIT = 500_000
#: Pieces of more bytes are encoded one by one, the others many at once.
PIECE_LENGTH = 64
#: Pieces encoded at once.
BLOCK_PIECES = 1 << 14
#: Bytes of a piece after which certain tokens are emitted.
EMIT_EVERY = 4096
#: Ids decoded at once.
DECODE_BLOCK = 1 << 16

#: Well-formed UTF-8 as (state, first byte, last byte, next state); 0 stands between characters.
UTF8_STEPS = [
    (0, 0x00, 0x7F, 0), (0, 0xC2, 0xDF, 1), (0, 0xE0, 0xE0, 4), (0, 0xE1, 0xEC, 2), (0, 0xED, 0xED, 5),
    (0, 0xEE, 0xEF, 2), (0, 0xF0, 0xF0, 6), (0, 0xF1, 0xF3, 3), (0, 0xF4, 0xF4, 7),
    (1, 0x80, 0xBF, 0), (2, 0x80, 0xBF, 1), (3, 0x80, 0xBF, 2),
    (4, 0xA0, 0xBF, 1), (5, 0x80, 0x9F, 1), (6, 0x90, 0xBF, 2), (7, 0x80, 0x8F, 2),
]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


#: Next state (times 256), the single byte's token, and the longer tokens that end here, longest
#: first: length, id and what is known of the tokens before it.
Arc = tuple[int, int, tuple[tuple[int, int, dict[int, bool]], ...]]


class _Known:
    """Numbers by key, in sorted arrays, so that many are looked up at once."""

    def __init__(self):
        self.keys, self.values = np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int64)

    def find(self, keys: np.ndarray, make: Callable[[int], int]) -> np.ndarray:
        """The number of each key; ``make`` gives those not met before."""
        at = np.searchsorted(self.keys, keys)
        new = np.unique(keys[self.keys[at] != keys])
        if len(new):
            places = np.searchsorted(self.keys, new)
            self.values = np.insert(self.values, places, [make(key) for key in new.tolist()])
            self.keys = np.insert(self.keys, places, new)
            at = np.searchsorted(self.keys, keys)
        return self.values[at]


class Transducer:
    """Encodes byte strings by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[list(ranks.values())] = [len(token) for token in ranks]
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.children: dict[int, int] = {}
        self.token_at, self.depth, inner = [-1], [0], set()
        for token, i in ranks.items():
            node = 0
            for depth, b in enumerate(token, 1):
                inner.add(node)
                node = self.children.setdefault(node << 8 | b, len(self.depth))
                if node == len(self.depth):
                    self.token_at.append(-1)
                    self.depth.append(depth)
            self.token_at[node] = i
        self.goes_on = [node in inner for node in range(len(self.depth))]
        self.left_half: dict[int, int] = {}
        self.right_half: dict[int, int] = {}
        self._start()

    def _start(self) -> None:
        self.numbers = {(0,): 0}
        self.states = [(0,)]
        self.arcs: dict[int, Arc] = {}
        #: For each token, whether it may follow the tokens met before it; and how many answers there are.
        self.after: dict[int, dict[int, bool]] = {}
        self.pairs = 0
        #: The same for many pieces at once: arcs as next state and place in ``ends``, where the tokens that
        #: end there follow each other, longest first; and answers for pairs of tokens.
        self.known_arcs, self.known_pairs = _Known(), _Known()
        self.ends = array("q")

    def merge(self, piece: bytes, below: int) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none below ``below`` is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            if min(ranks) >= below:
                break
            i = ranks.index(min(ranks))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _split(self, token: int) -> int:
        """Note the two tokens that a token's last merge joins, and return the left one; -1 for a
        single byte, -2 for a token that the merges never make."""
        data = self.bytes_of[token]
        parts = self.merge(data, token) if len(data) > 1 else (-1, -1)
        self.left_half[token], self.right_half[token] = parts if len(parts) == 2 else (-2, -2)
        return self.left_half[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` apart where both were made.

        The merges inside both are undone from the last to the first. If what then faces
        each other has a lower rank than the merge just undone, it would have gone first.
        """
        lefts, rights, ranks, bytes_of = self.left_half, self.right_half, self.ranks, self.bytes_of
        inner = lefts[right] if right in lefts else self._split(right)
        if inner == -2:
            return False
        if left < 0:
            return True
        if left not in lefts:
            self._split(left)
        limit = 1 << 62
        while ranks.get(bytes_of[left] + bytes_of[right], limit) >= limit:
            outer = rights[left] if left in rights else self._split(left) and rights[left]
            inner = lefts[right] if right in lefts else self._split(right)
            # Of equal ranks the pair further left goes first, here the one inside ``left``.
            if outer >= 0 and (left > right or inner < 0):
                limit, left = left, outer
            elif inner >= 0:
                limit, right = right + 1, inner
            else:
                return True
        return False

    def _arc(self, state: int, byte: int) -> Arc:
        """Make the arc for ``byte``. The last place of each state is the root, where a token may begin."""
        places = self.states[state >> 8]
        nodes = [self.children[node << 8 | byte] for node in places if node << 8 | byte in self.children]
        key = (*[node for node in nodes if self.goes_on[node]], 0)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        ends = [(self.depth[node], self.token_at[node]) for node in nodes if self.token_at[node] >= 0]
        longer = tuple([(length, token, self.after.setdefault(token, {})) for length, token in ends[:-1]])
        arc = self.arcs[state | byte] = number << 8, ends[-1][1], longer
        return arc

    def _path(self, last: list[int], end: int) -> list[int]:
        """Tokens that lead to position ``end``, by the last token of each position."""
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return path[::-1]

    def _certain(self, last: list[int], state: int) -> int:
        """The latest position that the tokens of all open places pass through."""
        ends = {len(last) - 1 - self.depth[node] for node in self.states[state >> 8]}
        while len(ends) > 1:
            end = max(ends)
            ends = ends - {end} | {end - len(self.bytes_of[last[end]])}
        return ends.pop()

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece of text. A piece that is a token as a whole is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.arcs) > ARC_LIMIT or self.pairs > PAIR_LIMIT:
            self._start()
        arcs = self.arcs
        out, last, state = [], [-1], 0
        for start in range(0, len(piece), EMIT_EVERY):
            if start:
                end = self._certain(last, state)
                out += self._path(last, end)
                last = last[end:]
            for byte in piece[start:start + EMIT_EVERY]:
                state, single, longer = arcs.get(state | byte) or self._arc(state, byte)
                for length, token, after in longer:
                    fits = after.get(last[-length])
                    if fits is None:
                        fits = after[last[-length]] = self._may_follow(last[-length], token)
                        self.pairs += 1
                    if fits:
                        last.append(token)
                        break
                else:
                    # One token must end here, so if no longer one does, it is the byte itself.
                    last.append(single)
        return out + self._path(last, len(last) - 1)

    def _flat_arc(self, key: int) -> int:
        state, single, longer = self.arcs.get(key) or self._arc(key & ~255, key & 255)
        place = len(self.ends)
        self.ends.extend([*[token for _, token, _ in longer], single])
        return state >> 8 << 32 | place

    def _fits(self, key: int) -> int:
        return self._may_follow((key >> 32) - 1, key & 0xFFFFFFFF)

    def _encode_block(self, pieces: list[bytes]) -> list[bytes]:
        """``encode`` for many short pieces, longest first, all of them moving on by a byte at a time."""
        if len(self.known_arcs.keys) > ARC_LIMIT or len(self.known_pairs.keys) > PAIR_LIMIT:
            self._start()
        sizes = np.array([len(piece) for piece in pieces])
        data = np.array(pieces, f"S{sizes[0]}").view(np.uint8).reshape(len(pieces), -1).T.astype(np.int64)
        last = np.full((sizes[0] + 1, len(pieces)), -1, np.int64)
        state = np.zeros(len(pieces), np.int64)
        for at in range(sizes[0]):
            open_ = np.arange(np.searchsorted(-sizes, -at))
            arcs = self.known_arcs.find(state[open_] << 8 | data[at, open_], self._flat_arc)
            state[open_], place = arcs >> 32, arcs & 0xFFFFFFFF
            ends = np.array(self.ends)
            while len(open_):
                token = ends[place]
                length = self.length[token]
                fits, longer = length == 1, length > 1
                before = last[at + 1 - length[longer], open_[longer]]
                fits[longer] = self.known_pairs.find(before + 1 << 32 | token[longer], self._fits) > 0
                last[at + 1, open_[fits]] = token[fits]
                open_, place = open_[~fits], place[~fits] + 1
        # Follow the tokens back from the end of each piece.
        found, end, rows = [], sizes, np.arange(len(pieces))
        while end.any():
            found.append(np.where(end > 0, last[end, rows], -1))
            end = np.where(end > 0, end - self.length[found[-1]], 0)
        ids = np.array(found[::-1], np.int32).T
        width, raw = 4 * ids.shape[1], ids.tobytes()
        unused = 4 * (ids < 0).sum(axis=1)
        return [raw[i * width + skip:(i + 1) * width] for i, skip in enumerate(unused.tolist())]

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as 32-bit integers in bytes."""
        out = {piece: array("i", self.encode(piece)).tobytes()
               for piece in pieces if piece in self.ranks or len(piece) > PIECE_LENGTH}
        rest = sorted([piece for piece in pieces if piece and piece not in out], key=len, reverse=True)
        for i in range(0, len(rest), BLOCK_PIECES):
            block = rest[i:i + BLOCK_PIECES]
            out.update(zip(block, self._encode_block(block), strict=True))
        return [out[piece] for piece in pieces]


def split_borders() -> np.ndarray:
    """For each pair of neighbouring byte classes, whether ``SPLIT`` may keep the two in one piece.

    A run of letters, of digits or of other marks ends where another kind follows, and any of
    them ends before white space. An apostrophe may belong to the letters behind it. Bytes beyond
    ASCII may be anything, so texts are never cut beside them.
    """
    kinds = np.full(CLASSES, "?")
    kinds[:128] = ["L" if chr(b).isalpha() else "N" if chr(b).isdigit() else "S" if b == 32 or 9 <= b <= 13
                   else "?" if 28 <= b <= 31 else "P" for b in range(128)]
    left, right = kinds[:, None], kinds[None, :]
    apart = (left != right) & (left != "S") & (left != "?") & (right != "?")
    apart[ord("'"), right[0] == "L"] = False
    return ~apart


class Encoder:
    """Splits texts by a pattern and encodes the pieces. Under ``SPLIT``, words met lately are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        import regex

        self.transducer, self.split = Transducer(ranks), regex.compile(pattern)
        borders = split_borders() if pattern == SPLIT else np.ones((CLASSES, CLASSES), bool)
        self.store = ChunkStore(borders, self._encode)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split.findall(chunk) for chunk in chunks]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self.transducer.encode_all([piece.encode() for piece in pieces]), strict=True))
        parts = [b"".join([ids[piece] for piece in own]) for own in split]
        return np.frombuffer(b"".join(parts), np.int32), np.array([len(part) // 4 for part in parts], np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts, given as UTF-8 bytes and each text's bounds in them; and its bounds in the ids."""
        return self.store.tokens(data, bounds)


@lru_cache(maxsize=1)
def _utf8_table() -> np.ndarray:
    """Next state by state and byte; -1 where the bytes are no UTF-8."""
    table = np.full((8, 256), -1, np.int8)
    for state, first, last, after in UTF8_STEPS:
        table[state, first:last + 1] = after
    return table


def open_bytes(data: bytes) -> int:
    """Number of bytes at the end of ``data`` that begin a character without ending it."""
    table = _utf8_table()
    for n in range(1, min(3, len(data)) + 1):
        if data[-n] >= 0xC0:
            state = 0
            for byte in data[-n:]:
                state = int(table[state, byte])
                if state < 0:
                    return 0
            return n if state else 0
    return 0


class TextStream:
    """Turns ids into text as they come. ``feed`` returns the characters completed so far;
    bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, tokens: np.ndarray):
        self.tokens, self.rest = tokens, b""

    def feed(self, ids: np.ndarray | list[int]) -> str:
        # As unsigned numbers, negative ids are out of range too.
        data = self.rest + b"".join(self.tokens[np.asarray(ids).astype(np.uint32)].tolist())
        whole = len(data) - open_bytes(data)
        self.rest = data[whole:]
        return data[:whole].decode(errors="replace")

    def close(self) -> str:
        rest, self.rest = self.rest, b""
        return rest.decode(errors="replace")


@lru_cache(maxsize=1)
def encoder(ranks: bytes, pattern: str) -> Encoder:
    """A worker process keeps the encoder, and what it has met, from task to task."""
    return Encoder(read_ranks(ranks), pattern)


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token at its id; None where there is no token."""
    table = np.full(max(ranks.values()) + 1, None, object)
    for token, i in ranks.items():
        table[i] = token
    return table


@lru_cache(maxsize=1)
def vocabulary(ranks: bytes) -> np.ndarray:
    return token_table(read_ranks(ranks))


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """Add ``tokens``, the ids of the whole ``text`` by the rank file ``ranks``, to every row.

    A null or empty text has no tokens. Strings that look like special tokens are
    ordinary text. A column ``tokens`` is replaced; all others are kept.
    """
    docs = docs.drop("tokens")
    schema = T.StructType([*docs.schema.fields, T.StructField("tokens", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                ids, ends = encoder(ranks, pattern).encode(data, bounds)
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, ranks: bytes, column: str = "tokens", into: str = "text") -> DataFrame:
    """Add the text of the ids in ``column`` to every row; null ids give a null text. A
    column named ``into`` is replaced; all others are kept. Unknown or null ids are an error."""
    docs = docs.select(*[c for c in docs.columns if c != into])
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column(column):
                stream, known = TextStream(vocabulary(ranks)), ids.is_valid
                values = ids.values.to_numpy(zero_copy_only=False) if known else ()
                parts = [stream.feed(values[i:i + DECODE_BLOCK]) for i in range(0, len(values), DECODE_BLOCK)]
                texts.append("".join([*parts, stream.close()]) if known else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return docs.mapInArrow(decode, schema)
