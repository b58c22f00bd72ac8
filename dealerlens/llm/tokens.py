"""Byte-level BPE encoding of whole texts, remembering the ids of pieces seen before.

A byte-level tokenizer never joins a space with what stands before it, so a text can be cut
before its spaces and each piece encoded once.  Plain words go straight to the tokenizer's
merge rules.  Other new pieces are encoded as one long text, whose ids are cut again by the
number of bytes that each id stands for.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces remembered per worker process; the memory is emptied when it is full.
REMEMBERED = 1_200_000
#: A space after white space that has white space or the end behind it belongs to a longer token.
_INNER_SPACE = re.compile(r"\s (?!\S)")
#: Latin letters, then ASCII marks; each of the two runs is encoded by itself.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
#: The character that stands for each byte in a byte-level vocabulary: its own if it prints, else the next one from 256.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTES = {byte: 256 + k for k, byte in enumerate(_UNSEEN)}
_SPACE = chr(_BYTES[32])
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._sizes[i] = len(token)  # byte-level vocabularies write one character a byte
        self._ids: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._model = self._tokenizer.model

    def _whole(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]  # keeps no offsets
        return np.array(found.ids, dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces, each of which follows a space."""
        ids = np.frombuffer(self._whole(" " + " ".join(pieces)), dtype="<u4")
        ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        cuts = ((np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1) * 4).tolist()
        body = ids.tobytes()
        self._ids.update(zip(pieces, [body[i:j] for i, j in zip([0, *cuts[:-1]], cuts, strict=True)], strict=True))

    def _remember(self, pieces: list[str]) -> None:
        """Make sure of the ids of pieces.  A plain word is looked up by itself, and so are the marks behind it."""
        others = []
        for piece in pieces:
            if piece in self._ids:
                continue
            if not (plain := _WORD.fullmatch(piece)):
                others.append(piece)
                continue
            word, marks = plain.groups()
            ids = self._ids.get(word)
            if ids is None:
                spelt = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
                found = [token.id for token in self._model.tokenize(_SPACE + spelt)]
                ids = self._ids[word] = struct.pack(f"<{len(found)}I", *found)
            if marks:
                if marks not in self._marks:
                    self._marks[marks] = self._whole(marks)
                self._ids[piece] = ids + self._marks[marks]
        filled = [piece for piece in others if piece]
        for i in range(0, len(filled), 4096):
            self._learn(filled[i : i + 4096])
        if "" in others:
            self._ids[""] = self._whole(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; a null text has none."""
        if len(self._ids) > REMEMBERED:
            self._ids, self._marks = {}, {}
        cut = [text if text and not _INNER_SPACE.search(text) else "" for text in texts]
        firsts = [self._whole(start.partition(" ")[0] if start else text or "") for start, text in zip(cut, texts, strict=True)]
        split = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        later = np.ones(len(split.values), dtype=bool)
        later[bounds[:-1]] = False
        coded = split.values.filter(pa.array(later)).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._remember(pieces)
        known = [*map(self._ids.__getitem__, pieces), *firsts]
        codes = np.empty(len(later), dtype=np.int64)
        codes[later], codes[~later] = coded.indices.to_numpy(), np.arange(len(pieces), len(known))
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        held = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(held)])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], held) + np.arange(ends[-1])
        body = np.frombuffer(b"".join(known), dtype="<u4")[places].tobytes()
        cuts = (4 * ends[bounds]).tolist()
        return [body[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
