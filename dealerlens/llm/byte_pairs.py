"""Byte-pair encoding by ranks, and decoding, in time linear in the text.

A piece of text is encoded by merging its bytes pair by pair, lowest rank first.  The result can
be found without merging: a row of tokens is the encoding of a text exactly when each two
neighbours are the encoding of what they spell together.  So an Aho-Corasick automaton lists the
tokens that start at each byte, the longest that suits its left neighbour is taken, and a byte
from which nothing fits is left for good.  Whether two tokens may stand side by side is worked
out once by merging and then remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers, marks and white space, each encoded by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces, and pairs of tokens, remembered per worker process; a full memory is emptied.
REMEMBERED = 1_000_000
#: Longer pieces are rare and not remembered.
_LONG = 64
#: Documents encoded or decoded at a time.
_SLICE = 64


class BytePairs:
    """Encodes texts to little-endian unsigned 32-bit ids and back."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES) -> None:
        # The automaton takes text, so each byte stands as the Latin-1 character of its number.
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spelt = {rank: token for token, rank in self._ranks.items()}
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pieces).findall
        self._tokens = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens.add_word(token, rank)
        self._tokens.make_automaton()
        self._pairs: dict[tuple[int | None, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._known = _Known(self._encode_piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, self._split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_piece(self, piece: str) -> bytes:
        spelt = piece.encode().decode("latin-1")
        whole = self._ranks.get(spelt)  # a piece that is a token stands for itself
        return np.array(self._fit(spelt) if whole is None else [whole], dtype="<u4").tobytes()

    def _fit(self, text: str) -> list[int]:
        """The only row of tokens that spells the text and whose neighbours all suit each other."""
        longest = [0] * len(text)
        for last, token in self._tokens.iter(text):  # by rising end, so the longest of each start comes last
            longest[last + 1 - len(self._spelt[token])] = token
        left_behind = bytearray(len(text) + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while True:
            before = found[-1] if found else None
            while token is not None and (left_behind[at + len(self._spelt[token])] or not self._suits(before, token)):
                token = self._next_shorter(token)
            if token is None:  # one token back, and on with a shorter one
                left_behind[at] = 1
                token = found.pop()
                at -= len(self._spelt[token])
                token = self._next_shorter(token)
                continue
            found.append(token)
            at += len(self._spelt[token])
            if at == len(text):
                return found
            token = longest[at]

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that the token starts with."""
        if token not in self._shorter:
            spelt = self._spelt[token]
            starts = (self._ranks.get(spelt[:size]) for size in range(len(spelt) - 1, 0, -1))
            self._shorter[token] = next((x for x in starts if x is not None), None)
        return self._shorter[token]

    def _suits(self, before: int | None, token: int) -> bool:
        """Whether merging what both spell gives just these tokens; without `before`, just the token."""
        pair = (before, token)
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) > REMEMBERED:
                self._pairs.clear()
            wanted = [x for x in pair if x is not None]
            known = self._pairs[pair] = self._merged("".join(self._spelt[x] for x in wanted)) == wanted
        return known

    def _merged(self, text: str) -> list[int]:
        """The encoding by its definition: join the pair of lowest rank, leftmost first, while there is one."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self._ranks.get(a + b, len(self._spelt) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(ranked)
            if rank > len(self._spelt):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self._ranks[part] for part in parts]


class _Known(dict):
    """Ids of pieces, worked out when first asked for."""

    def __init__(self, work_out) -> None:
        self._work_out = work_out

    def __missing__(self, piece: str) -> bytes:
        ids = self._work_out(piece)
        if len(piece) <= _LONG:
            self[piece] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_pairs(path: str) -> BytePairs:
    """This process's encoder for a rank file."""
    return BytePairs(read_ranks(path))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every whole text; null and empty texts have no ids.

    `ranks` is a rank file that every executor can open.  `ids` are little-endian unsigned 32-bit
    integers.  Other columns of `docs` are not read, and repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)
        for rows in _sliced(batches):
            ids = [pairs.encode(text) for text in rows["text"].to_pylist()]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], counts, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of `encode_documents` with `decoded`, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)
        for rows in _sliced(batches):
            decoded = pa.array([pairs.decode(ids) for ids in rows["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=[*rows.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _SLICE):
            yield batch.slice(at, _SLICE)
