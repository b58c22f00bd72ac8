"""Byte-pair encoding: the same ids as the library that defines them, and exact round trips."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import tiktoken

from dealerlens.llm.byte_pairs import PIECES, BytePairs, decode_documents, encode_documents, read_ranks


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(path) -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=read_ranks(path), special_tokens={})


def ids(found: bytes) -> list[int]:
    return np.frombuffer(found, "<u4").tolist()


def test_odd_documents_encode_as_by_the_library_and_decode_to_their_bytes(odd_docs, path, plain):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    rows = decode_documents(encode_documents(odd_docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert ids(row["ids"]) == plain.encode_ordinary(text)
        assert (row["n_tokens"], bytes(row["decoded"])) == (len(row["ids"]) // 4, text.encode())


def test_no_documents(no_docs, path):
    assert decode_documents(encode_documents(no_docs, path), path).count() == 0


def test_random_text_encodes_as_by_the_library(path, plain):
    rng, pairs = random.Random(3), BytePairs(read_ranks(path))
    alphabets = ["ab ", "aeinrst", "aA1'. -\n\t\r\x1c\x85  ", "éßñ漢字かな한국어привет😀́", "0123456789abcdef", "=-_*# "]
    for turn in range(4000):
        text = "".join(rng.choices(alphabets[turn % len(alphabets)], k=rng.randrange(1, 60)))
        assert ids(pairs.encode(text)) == plain.encode_ordinary(text), repr(text)


def test_every_character_is_split_as_by_the_library(path, plain):
    pairs = BytePairs(read_ranks(path))
    for start in range(0, 0x3000, 64):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(start, start + 64))
        assert ids(pairs.encode(text)) == plain.encode_ordinary(text), hex(start)


def test_backtracking_gives_the_merged_row_for_tokens_that_mislead():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"cd": 259, b"bcd": 260, b"aa": 261, b"aaaa": 262}
    pairs, rng = BytePairs(ranks), random.Random(1)
    library = tiktoken.Encoding("made up", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for _ in range(3000):
        text = "".join(rng.choices("abcd", k=rng.randrange(1, 40)))
        assert ids(pairs.encode(text)) == library.encode_ordinary(text), text


def test_a_long_word_takes_linear_time(path, plain):
    pairs, rng = BytePairs(read_ranks(path)), random.Random(2)
    word = "".join(rng.choices("aeioulnrst", k=400_000))
    spent = []
    for size in (100_000, 400_000):
        began = time.process_time()
        found = pairs.encode(word[:size])
        spent.append(time.process_time() - began)
        assert pairs.decode(found).decode() == word[:size]
    assert spent[1] < 10 * spent[0]
    assert ids(pairs.encode(word[:20_000])) == plain.encode_ordinary(word[:20_000])
