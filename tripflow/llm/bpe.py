"""Byte-level BPE encoding and decoding of document texts.

A text is cut by the vocabulary's split pattern into pre-tokens.  A pre-token
that is itself in the vocabulary is found through a minimal perfect hash.  Any
other is merged from its bytes: linked symbols, and a heap that always gives
the adjacent pair of lowest rank, so one very long pre-token costs n log n.
The ids are those that the tiktoken library gives without special tokens.

Token ids are kept packed, four little-endian bytes each, ready to be written
into training shards.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.perfect_hash import PerfectHash, digests

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
WINDOW_CHARS = 1 << 20
CACHE_BYTES = 64 << 20
OUTPUT_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 text, space, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Tokenizer:
    """Encodes and decodes by a table of token bytes to ranks (which are the ids)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.hash = PerfectHash(list(ranks))
        # Keys and ids in slot order.
        order = np.argsort(self.hash.slots(digests(list(ranks))))
        tokens = list(ranks)
        self.keys = [tokens[i] for i in order]
        self.ids = [ranks[key] for key in self.keys]
        self.by_id = {rank: token for token, rank in ranks.items()}
        self._start()

    def _start(self) -> None:
        self._split = regex.compile(self.pattern)
        self._known: dict[str, bytes] = {}
        self._room = CACHE_BYTES

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_known", "_room")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token outside the vocabulary, lowest rank merged first, leftmost on ties."""
        n, rank = len(piece), self.ranks.get
        end = list(range(1, n + 1))       # where the symbol that begins here ends; 0: swallowed
        before = list(range(-1, n))       # where the symbol to the left begins
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1)
                if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, middle, right = heapq.heappop(heap)
            if end[left] != middle or end[middle] != right:
                continue  # one of the two has been merged meanwhile
            end[left], end[middle] = right, 0
            if right < n:
                before[right] = left
                if (r := rank(piece[left:end[right]])) is not None:
                    heapq.heappush(heap, (r, left, right, end[right]))
            start = before[left]
            if start >= 0 and (r := rank(piece[start:right])) is not None:
                heapq.heappush(heap, (r, start, left, right))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return ids

    def _learn(self, pieces: set[str]) -> None:
        """Resolve pre-tokens not met lately, all whole-token lookups at once."""
        texts = list(pieces)
        encoded = [text.encode("utf-8", "replace") for text in texts]
        slots = self.hash.slots(digests(encoded))
        for text, key, slot in zip(texts, encoded, slots.tolist()):
            ids = [self.ids[slot]] if self.keys[slot] == key else self.merge(key)
            self._known[text] = struct.pack(f"<{len(ids)}I", *ids)
            self._room -= len(key) + 150

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """Pre-tokens of a text, a window at a time; what a window's end may have cut is redone."""
        at, window = 0, WINDOW_CHARS
        while at < len(text):
            pieces = self._split.findall(text, at, at + window)
            if at + window < len(text):
                pieces = pieces[:-3]
                if not pieces:
                    window *= 2
                    continue
            yield pieces
            at, window = at + sum(map(len, pieces)), WINDOW_CHARS

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        out = []
        for pieces in self._pieces(text):
            if self._room < 0:
                self._known.clear()
                self._room = CACHE_BYTES
            packed = list(map(self._known.get, pieces))
            if None in packed:
                self._learn({piece for piece, ids in zip(pieces, packed) if ids is None})
                packed = map(self._known.__getitem__, pieces)
            out.append(b"".join(packed))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Bytes that packed ids stand for."""
        return b"".join(map(self.by_id.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _mapped(frame: DataFrame, tokenizer: Tokenizer, outputs: list[str],
            convert: Callable[[Tokenizer, pa.Scalar], tuple[bytes, ...]]) -> DataFrame:
    """Replace the last column by binary ones, in output batches of bounded size."""
    shared = frame.sparkSession.sparkContext.broadcast(tokenizer)
    schema = frame.select(*frame.columns[:-1], *[F.lit(b"").alias(name) for name in outputs]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            begin, made, size = 0, [], 0
            for row, value in enumerate(values, 1):
                made.append(convert(shared.value, value))
                size += sum(map(len, made[-1]))
                if size >= OUTPUT_BYTES or row == len(values):
                    kept = [c.slice(begin, row - begin) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, *[pa.array(column, pa.binary()) for column in zip(*made)]],
                        names=schema.names)
                    begin, made, size = row, [], 0

    return frame.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, id_column: str = "doc_id",
                     text_column: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: its id and ``ids``, the packed token ids of its whole text.

    With ``decoded``, that column holds the bytes that the ids stand for, so
    that a caller can prove the round trip.  A null text counts as empty and
    gives no ids.  Repeated rows are encoded each by itself; other columns are
    left out; an empty table gives an empty one.
    """
    def convert(codec: Tokenizer, text: pa.Scalar) -> tuple[bytes, ...]:
        ids = codec.encode(text.as_py() or "")
        return (ids, codec.decode(ids)) if decoded else (ids,)

    picked = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    return _mapped(picked, tokenizer, ["ids", "decoded"][:1 + decoded], convert)


def decode_documents(tokens: DataFrame, tokenizer: Tokenizer, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id and ``decoded``, the bytes that its packed ``ids`` stand for.

    Null ids give no bytes; an id outside the vocabulary is an error.
    """
    return _mapped(tokens.select(id_column, "ids"), tokenizer, ["decoded"],
                   lambda codec, ids: (codec.decode(ids.as_py() or b""),))
