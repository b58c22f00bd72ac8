"""Phrases against counting by hand, with fingerprints that collide and ones that don't."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealerlens.llm.phrases import collocations, frequent_phrases
from tests.llm.conftest import prose


def counted(docs: list[tuple[str | None, str | None]]) -> Counter:
    """Occurrences of each (language, phrase), and of all words under the phrase without words."""
    found: Counter = Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for i in range(len(words)):
                found[lang or "und", ()] += 1
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    found[lang or "und", tuple(words[i:j])] += 1
    return found


def best(found: Counter, least: int, most: int) -> list[tuple]:
    """The report, by its definition."""
    rows = []
    for (lang, phrase), a in found.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = (x for (other, x), f in found.items() if other == lang and len(x) > len(phrase) and f >= a)
        if any(phrase == x[i : i + len(phrase)] for x in longer for i in range(len(x))):
            continue
        n = found[lang, ()]
        cuts = [(1000 * a * n // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(phrase).encode(), found[lang, phrase[:k]], found[lang, phrase[k:]], n))
    report, ranks = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= most:
            report.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return report


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[tuple[str | None, str | None]]:
    rng = random.Random(8)
    common = ["Of The house", "of the house by", "a a a a a a a", "d'été\tÉTÉ  x", "one; two. One two", "x\x00y z\x85w q", "no  break here\x0bnew"]
    mixed = [" ".join(rng.choices(common + ["of", "the", "house", "sea"], k=rng.randrange(1, 30))) for _ in range(300)]
    everything = [*odd_texts[:40], *mixed, prose(5, 4000)]
    return [(text, (None, "und", "en", "fr")[k % 4]) for k, text in enumerate(everything)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k // 2, text, lang, "x", 3) for k, (text, lang) in enumerate(texts)]  # ids repeat
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, size int").repartition(6)


@pytest.mark.parametrize("bits", [64, 11])
def test_counts_are_exact_whether_or_not_fingerprints_collide(docs, texts, bits):
    wanted = {(lang, len(x), " ".join(x), n) for (lang, x), n in counted(texts).items() if n >= 4}
    found = [tuple(r) for r in frequent_phrases(docs, 4, bits).select("lang", "size", "phrase", "n").collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_report_matches_its_definition(docs, texts):
    assert sorted(map(tuple, collocations(docs, least=4, most=25).collect())) == best(counted(texts), 4, 25)


def test_texts_longer_than_a_block(spark, texts):
    long = [("\n".join(t or "" for t, _ in texts) * 12, "en"), (" ".join(["round and round"] * 90_000), "en")]
    rows = spark.createDataFrame([(k, t, x) for k, (t, x) in enumerate(long)], "doc_id long, text string, lang string")
    wanted = {(x, len(p), " ".join(p), n) for (x, p), n in counted(long).items() if n >= 50}
    assert {tuple(r) for r in frequent_phrases(rows, 50).select("lang", "size", "phrase", "n").collect()} == wanted


def test_scores_beyond_64_bits(spark):
    """The score's products pass 64 bits when counts do; the arithmetic stays whole."""
    a, n, left, right = 3_000_000_019, 9_000_000_000_017, 5_000_000_029, 4_000_000_007
    whole = {k: f"cast({v} as decimal(19, 0))" for k, v in {"a": a, "n": n, "l": left, "r": right}.items()}
    found = spark.sql(f"SELECT (1000 * ({whole['a']} * {whole['n']})) div ({whole['l']} * {whole['r']})").first()[0]
    assert found == 1000 * a * n // (left * right)


def test_no_documents(no_docs):
    assert collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0
