"""Documents made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "te") for b in ("r", "n", "st", "lla", "ño", "m")]


def prose(seed: int, n: int) -> str:
    """Invented words with a line break now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, tied and very long texts among ordinary ones."""
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "two  words", "a   b \n c ", "é" * 50, "<|endoftext|> x", "\x00 \x1c y"]
    return texts + [prose(k, 40 + 13 * k) for k in range(40)] + [prose(3, 79)] * 5 + [prose(99, 30000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with gaps between ids and columns whose names may clash."""
    rows = [(7 * k + k % 3, t, None if k % 11 == 0 else f"s{k % 4}", k, "x") for k, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, rules string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
