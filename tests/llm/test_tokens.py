"""Token files and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

import glob
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dealerlens.llm.packing import Limits, Packer, pack_documents
from dealerlens.llm.token_store import read_tokens, write_tokens
from dealerlens.llm.tokens import Encoder


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path, odd_docs) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in odd_docs.collect()}


def test_tokens_read_back_in_order(spark, odd_docs, path, expected, tmp_path):
    out = str(tmp_path / "tokens")
    write_tokens(odd_docs, out, path, end_id=2)
    start = 0
    for row in sorted(read_tokens(spark, out).collect()):
        assert row["tokens"] == [*expected[row["doc_id"]], 2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["tokens"]))
        start += row["n_tokens"]
    ranges = sorted(pq.read_table(f, columns=["doc_id"])["doc_id"].to_pylist() for f in glob.glob(f"{out}/*.parquet"))
    assert [i for ids in ranges for i in ids] == sorted(expected)
    columns = pq.ParquetFile(glob.glob(f"{out}/*.parquet")[0]).metadata.row_group(0)
    assert "DELTA_BINARY_PACKED" in columns.column(0).encodings and columns.column(0).has_offset_index
    assert any("DICTIONARY" in x for x in columns.column(4).encodings)


def test_no_documents(spark, no_docs, path, tmp_path):
    write_tokens(no_docs, str(tmp_path / "none"), path, end_id=2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(no_docs, path, 1, Limits(64, 8, 64)).count() == 0


def test_packing_keeps_every_id_once_and_pads_nothing(odd_docs, path, expected):
    limits = Limits(256, 16, 256)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, path, 1, limits).collect():
        docs[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, ids in expected.items():
        pieces = sorted(docs[doc])
        assert [i for _, part, _ in pieces for i in part] == [*ids, 1]
        assert {n for *_, n in pieces} == {len(ids) + 1}
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= limits.tokens and len(pieces) <= limits.segments and total & (total - 1) == 0


def test_uncut_examples_respect_all_three_limits():
    rng, limits = np.random.default_rng(5), Limits(1000, 6, 400)
    examples = [(k, 0, int(n), int(n * share)) for k, (n, share) in enumerate(zip(rng.integers(1, 600, 500), rng.random(500) * 0.6, strict=True))]
    packer = Packer(limits, window=64, cut=False)
    packed = [*packer.add(examples), *packer.finish()]
    assert sorted(key for pieces in packed for key, _, _ in pieces) == list(range(500))
    for pieces in packed:
        assert len(pieces) <= 6
        assert sum(n for _, _, n in pieces) <= 1000
        assert sum(examples[key][3] for key, _, _ in pieces) <= 400
    needed = max(sum(x[2] for x in examples) / 1000, sum(x[3] for x in examples) / 400, 500 / 6)
    assert len(packed) <= 1.15 * needed
    large = Packer(limits, cut=False)
    assert not list(large.add([("x", 0, 2000, 0)]))
    with pytest.raises(ValueError, match="exceeds the limits"):
        list(large.finish())


def test_prompts_are_packed_but_bear_no_loss(spark, path):
    # Questions and answers are made up for the test.
    rows = [(k, "why is it so? " * (k * 7 % 50), None if k % 11 == 0 else "because it is. " * (k * 5 % 90)) for k in range(120)]
    rows += [(200, "a long question " * 900, "yes"), (201, None, "a long answer " * 900), (202, None, None)]
    limits = Limits(256, 8, 64)
    docs = spark.createDataFrame(rows, "doc_id long, question string, text string").repartition(3)
    plain = Tokenizer.from_file(path)
    free = {k: len(plain.encode(q or "").ids) for k, q, _ in rows}
    wanted = {k: [*plain.encode(q or "").ids, *plain.encode(a or "").ids, 1] for k, q, a in rows}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, 1, limits, prompt="question").collect():
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["length"], max(0, r["start"] + r["length"] - max(r["start"], free[r["doc_id"]]))))
    assert {k: [i for _, part in sorted(pieces) for i in part] for k, pieces in found.items()} == wanted
    for pieces in sequences.values():
        assert len(pieces) <= 8 and sum(n for n, _ in pieces) <= 256 and sum(loss for _, loss in pieces) <= 64
    assert max(sum(n for n, _ in pieces) for pieces in sequences.values()) == 256


def test_words_marks_and_white_space_encode_as_by_the_tokenizer(path):
    chance = random.Random(5)
    letters = "ab1é.,'_ -\n\t ½²sßÿŁ×々<|>"
    texts = [None, "", " ", "a ", "a  b", "it's. 'tis's.", "<|endoftext|> b", "é́. x", "ǅ, ᾳ. 々. ", *(
        "".join(chance.choices(letters, k=chance.randrange(1, 30))) for _ in range(3000)
    )]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    wanted = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    found = Encoder(path).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == wanted


@pytest.mark.parametrize("text", ["a ", "a  ", " "])
def test_texts_with_nothing_but_spaces_to_learn(path, text):
    wanted = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(Encoder(path).encode([text])[0], dtype="<u4").tolist() == wanted
