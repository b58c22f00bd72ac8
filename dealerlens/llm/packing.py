"""Packing of token sequences under simultaneous limits on tokens, segments and loss tokens.

Each open sequence takes the example whose demand vector has the largest dot product with the
room that is left, both as shares of the limits, among the examples that fit (vector bin
packing).  Where cutting is allowed and nothing fits, the largest example fills the rest.
An example's loss tokens are its last ones: an answer follows its prompt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.tokens import encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SLICE = 256


class Limits(NamedTuple):
    """What one sequence may hold at most."""

    tokens: int
    segments: int
    loss_tokens: int


class Packer:
    """Places examples from a bounded window; full sequences leave as lists of (example, start, length)."""

    def __init__(self, limits: Limits, window: int = 1024, cut: bool = True) -> None:
        self.limits, self.window, self.cut = limits, window, cut
        self.keys: list[object] = []
        self.rows = np.zeros((0, 3), dtype=np.int64)  # start, tokens, loss tokens

    def add(self, examples: list[tuple[object, int, int, int]]) -> Iterator[list[tuple[object, int, int]]]:
        """Take (key, start, tokens, loss tokens); yield sequences once the window is full."""
        for at in range(0, len(examples), self.window):
            new = examples[at : at + self.window]
            self.keys += [x[0] for x in new]
            self.rows = np.concatenate([self.rows, np.array([x[1:] for x in new], dtype=np.int64).reshape(-1, 3)])
            while len(self.keys) > self.window:
                yield self._sequence()

    def finish(self) -> Iterator[list[tuple[object, int, int]]]:
        """Place what is left.  A last sequence that isn't full is cut into powers of two."""
        while self.keys:
            pieces = self._sequence()
            total = sum(x[2] for x in pieces)
            if self.keys or not self.cut or total & (total - 1) == 0:
                yield pieces
                continue
            while total:
                size = room = 1 << (total.bit_length() - 1)
                own = []
                while room:
                    key, start, length = pieces.pop(0)
                    take = min(room, length)
                    own.append((key, start, take))
                    room -= take
                    if take < length:
                        pieces.insert(0, (key, start + take, length - take))
                yield own
                total -= size

    def _sequence(self) -> list[tuple[object, int, int]]:
        most = np.array(self.limits, dtype=float)
        room = np.array(self.limits, dtype=np.int64)
        alive = np.ones(len(self.keys), dtype=bool)
        tokens, loss = self.rows[:, 1], self.rows[:, 2]
        pieces = []
        while room[0] > 0 and room[1] > 0 and alive.any():
            fits = alive & (tokens <= room[0]) & (loss <= room[2])
            last = self.cut and room[1] == 1 and bool((alive & (tokens > room[0])).any())
            if fits.any() and not last:
                share = room / most / most
                i = int(np.argmax(np.where(fits, tokens * share[0] + share[1] + loss * share[2], -1)))
                length, lost = int(tokens[i]), int(loss[i])
                alive[i] = False
            elif self.cut:
                i = int(np.argmax(np.where(alive, tokens, -1)))
                free = tokens[i] - loss[i]
                length = int(min(room[0], tokens[i], free + room[2]))
                if length == 0:
                    break
                lost = int(max(length - free, 0))
            elif pieces:
                break
            else:
                raise ValueError(f"an example exceeds the limits {self.limits} and may not be cut")
            pieces.append((self.keys[i], int(self.rows[i, 0]), length))
            room -= (length, 1, lost)
            if alive[i]:
                self.rows[i] += (length, -length, -lost)
                alive[i] = tokens[i] > 0
        self.rows = self.rows[alive]
        self.keys = [self.keys[i] for i in np.flatnonzero(alive)]
        return pieces


def _cut_long(tokens: int, loss: int, limits: Limits) -> tuple[list[tuple[int, int]], int]:
    """Pieces (start, length) of a long example that reach a limit by themselves, and where the rest starts."""
    pieces, start = [], 0
    while start < tokens:
        free = max(tokens - loss - start, 0)
        length = min(limits.tokens, free + limits.loss_tokens)
        if length > tokens - start:
            break
        pieces.append((start, length))
        start += length
    return pieces, start


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits, prompt: str | None = None) -> DataFrame:
    """Pack the ids of every whole text, each followed by `end_id`, into sequences.

    For instruction data, `prompt` names a column of texts that stand before those of `text`.
    Their ids are packed too, but bear no loss; all others do.

    Returns a row for each piece: its document, the document's ids before it, its length, its
    sequence and its offset there, and the ids as little-endian unsigned 32-bit integers.
    Every id lies in exactly one piece.  Null and empty texts are only `end_id`; repeated rows
    are packed each.  Each task packs its own documents, and keeps a window of them at most.
    """
    if min(limits) < 1:
        raise ValueError(f"each limit must be at least 1: {limits}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        packer, number = Packer(limits), TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list[tuple[object, int, int]]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for (doc, ids), start, length in pieces:
                    out.append((doc, start, length, len(ids) // 4, number, offset, ids[4 * start : 4 * (start + length)]))
                    offset += length
                number += 1
                if len(out) >= 1024:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                whole, rest = [], []
                answers = encode_texts(part["text"].to_pylist())
                prompts = [b""] * len(answers) if prompt is None else encode_texts(part["prompt"].to_pylist())
                for doc, first, ids in zip(part["doc_id"].to_pylist(), prompts, answers, strict=True):
                    key, loss = (doc, first + ids + end), len(ids) // 4 + 1
                    n = len(first) // 4 + loss
                    pieces, start = _cut_long(n, loss, limits)
                    whole += [[(key, *piece)] for piece in pieces]
                    if start < n:
                        rest.append((key, start, n - start, min(loss, n - start)))
                yield from rows(iter(whole))
                yield from rows(packer.add(rest))
        yield from rows(packer.finish())

    prompts = [] if prompt is None else [F.col(prompt).alias("prompt")]
    return docs.select(F.col("doc_id").cast("long"), "text", *prompts).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(names, zip(*rows, strict=True), strict=True)],
        names=names,
    )
