"""Phrases whose words stand together more often than chance explains.

Every run of up to five words gets a Rabin-Karp fingerprint: prefix polynomials over the bytes
give each word's hash, prefix polynomials over the words each run's, all by array arithmetic.
The shuffle adds up fingerprints, each with a pointer to one of its occurrences, and only those
that are frequent are spelled out, from the text at the pointer.  A second polynomial, summed over
all occurrences, shows whether they all read like that one; where they don't, the occurrences are
counted again by their text.

Longer runs are counted only where all the shorter runs in them are frequent.  A table of bits
tells which are; its size is bounded, and a crowded one lets through too much, never too little.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored

#: The most words of a phrase.
LONGEST = 5
#: Bytes of text worked on at a time; a text is cut only where phrases end.
_BLOCK = 1 << 20
#: Fingerprints held by a task before they are added up.
_HELD = 2_000_000
#: The most 64-bit fields in a table of frequent fingerprints (32 MB).
_FIELDS = 1 << 22
#: The second polynomial's sums are kept modulo 2^40, so that sums of many sums fit a long.
_SUMS = np.uint64((1 << 40) - 1)
#: Salts that the candidates of one language are dealt to before they are ranked together.
_SALTS = 64

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_WORD = re.compile(rb"[^ \t.,;:!?\n-\r]+")
_KIND = np.zeros(256, dtype=np.uint8)  # 0: part of a word, 1: white space, 2: the end of a phrase
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_VALUE = np.arange(1, 257, dtype=np.uint64)  # of each byte; capitals count as small letters
_VALUE[65:91] += np.uint64(32)


class _Polynomial:
    """Hashes of slices, whatever their place, from sums over everything before them, modulo 2^64."""

    def __init__(self, base: int) -> None:
        self._base, self._powers = base, np.zeros(0, dtype=np.uint64)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(values):
            bases = np.array([[self._base], [pow(self._base, -1, 1 << 64)]], dtype=np.uint64).repeat(2 * len(values) + 1, axis=1)
            bases[:, 0] = 1
            self._powers, self._inverses = np.cumprod(bases, axis=1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * self._inverses[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)


_FIRST = (_Polynomial(0x9E3779B97F4A7C15), _Polynomial(0xC2B2AE3D27D4EB4F))
_SECOND = (_Polynomial(0xBF58476D1CE4E5B9), _Polynomial(0x94D049BB133111EB))


class _Words:
    """The words of some texts, with the hashes of the runs that they form."""

    def __init__(self, texts: list[bytes], languages: np.ndarray, bits: int) -> None:
        joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        kind = _KIND[joined]
        edges = np.diff((kind == 0).astype(np.int8), prepend=np.int8(0))
        self.starts, self._ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self._piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
        self.text = np.searchsorted(self.text_starts, self.starts, side="right") - 1
        self._language, self._bits = languages[self.text], np.uint64(64 - bits)
        self._values = _VALUE[joined]
        self._hashes: dict[_Polynomial, np.ndarray] = {}

    def runs(self, size: int) -> np.ndarray:
        """Which words have `size` words from them on within their piece, as true or false."""
        whole = np.zeros(len(self.starts), dtype=bool)
        last = len(whole) - max(size, 1) + 1
        if last > 0:
            whole[:last] = self._piece[:last] == self._piece[len(whole) - last :]
        return whole

    def fingerprints(self, first: np.ndarray, size: int | np.ndarray, by: tuple[_Polynomial, _Polynomial] = _FIRST) -> np.ndarray:
        """A hash of the language and the `size` words from each of the words `first` on."""
        of_bytes, of_words = by
        if of_bytes not in self._hashes:
            self._hashes[of_bytes] = of_bytes.slices(self._values, self.starts, self._ends)
        found = (of_words.slices(self._hashes[of_bytes], first, first + size) ^ self._language[first]) * np.uint64(0xFF51AFD7ED558CCD)
        found ^= found >> np.uint64(32)
        return found >> self._bits if by is _FIRST else found & _SUMS


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[_Words, np.ndarray, list[bytes], list[str]]]:
    """The words of about `_BLOCK` bytes of text at a time, where each text's pointers start, and the texts and languages."""
    parts: list[tuple[bytes, int, int, str]] = []
    size = 0

    def block():
        texts, hashes, pointers, names = zip(*parts, strict=True)
        return _Words(list(texts), np.array(hashes).astype(np.uint64), bits), np.array(pointers, dtype=np.int64), texts, names

    for batch in batches:
        for text, place, language, name in zip(*(batch[c].to_pylist() for c in ("text", "place", "language", "lang")), strict=True):
            at = 0
            while at < len(text):
                cut = _BREAK.search(text, at + _BLOCK)
                end = cut.end() if cut else len(text)
                parts.append((text[at:end], language, place + at, name))
                size += end - at
                at = end
                if size >= _BLOCK:
                    yield block()
                    parts, size = [], 0
    if parts:
        yield block()


def _added_up(parts: list[np.ndarray]) -> np.ndarray:
    """Columns of (fingerprint, count, second hashes, pointer) with one column for each fingerprint."""
    columns = np.concatenate(parts, axis=1)
    columns = columns[:, np.argsort(columns[0], kind="stable")]
    firsts = np.flatnonzero(np.diff(columns[0], prepend=~columns[0][:1]))
    return np.stack([
        columns[0][firsts], np.add.reduceat(columns[1], firsts), np.add.reduceat(columns[2], firsts) & np.int64(_SUMS), np.maximum.reduceat(columns[3], firsts),
    ])


def _masks(fingerprints: np.ndarray) -> np.ndarray:
    one, last = np.uint64(1), np.uint64(63)
    return one << (fingerprints >> np.uint64(20) & last) | one << (fingerprints >> np.uint64(26) & last) | one << (fingerprints >> np.uint64(32) & last)


def _table(fingerprints: DataFrame) -> np.ndarray:
    """Fields of bits in which each fingerprint has set three, at least 16 bits a fingerprint up to the bound."""
    fields = 1 << min(_FIELDS.bit_length() - 1, max(4, (fingerprints.count() // 4).bit_length()))
    place = F.expr(f"(fingerprint ^ shiftrightunsigned(fingerprint, 38)) & {fields - 1}L").alias("field")
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {k}) & 63 as int))" for k in (20, 26, 32)))
    found = fingerprints.groupBy(place).agg(F.bit_or(bits).alias("bits")).toPandas()
    table = np.zeros(fields, dtype=np.uint64)
    table[found["field"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint64)
    return table


def _in_table(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = _masks(fingerprints)
    return table[(fingerprints ^ fingerprints >> np.uint64(38)) & np.uint64(len(table) - 1)] & masks == masks


def _frequent(texts: DataFrame, sizes: range, least: int, bits: int, shorter: DataFrame | None = None) -> DataFrame:
    """Fingerprints of runs of `sizes` words that occur `least` times: (size, fingerprint, n, seconds, pointer).

    With `shorter`, the frequent runs of one word less than the first of `sizes`, others aren't looked at.
    """
    sent = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_table(shorter.select("fingerprint")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = defaultdict(list)

        def rows(size: int) -> pa.RecordBatch:
            fingerprints, n, seconds, pointers = _added_up(held.pop(size))
            columns = {"size": np.full(len(n), size, dtype=np.int32), "fingerprint": fingerprints, "n": n, "seconds": seconds, "pointer": pointers}
            return pa.RecordBatch.from_pydict(columns)

        for words, pointers, _, _ in _blocks(batches, bits):
            if sent is not None:
                whole = words.runs(sizes[0] - 1)
                first = np.flatnonzero(whole)
                whole[first] = _in_table(sent.value, words.fingerprints(first, sizes[0] - 1))
            for size in sizes:
                if sent is None:
                    first = np.flatnonzero(words.runs(size))
                else:
                    whole = np.append(whole[:-1] & whole[1:], False)[: len(whole)]
                    first = np.flatnonzero(whole & words.runs(size))
                if not len(first):
                    continue
                text = words.text[first]
                columns = [words.fingerprints(first, size), np.ones(len(first)), words.fingerprints(first, size, _SECOND), pointers[text] + words.starts[first] - words.text_starts[text]]
                held[size].append(_added_up([np.stack([column.astype(np.int64) for column in columns])]))
                if sum(part.shape[1] for part in held[size]) > _HELD:
                    yield rows(size)
        for size in list(held):
            yield rows(size)

    counts = texts.mapInArrow(count, "size int, fingerprint long, n long, seconds long, pointer long")
    added = counts.groupBy("size", "fingerprint").agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds"), F.max("pointer").alias("pointer"))
    return stored(added.where(F.col("n") >= least), "phrase-counts")


def _at_pointers(texts: DataFrame, frequent: DataFrame, bits: int) -> DataFrame:
    """(size, fingerprint, lang, phrase, n) of frequent runs, where all occurrences read as the one pointed at."""
    spot = F.struct("size", "fingerprint", "n", "seconds", F.col("pointer").bitwiseAND(F.lit(0x7FFFFFFF)).alias("at"))
    wanted = frequent.groupBy(F.shiftrightunsigned("pointer", 31).alias("_text")).agg(F.collect_list(spot).alias("spots"))  # no more than the text has words
    pointed = texts.join(wanted, F.shiftrightunsigned("place", 31) == F.col("_text")).select("text", "language", "lang", "spots")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                text, spots = row["text"], row["spots"]
                phrases = [b" ".join(x[0] for x in islice(_WORD.finditer(text, s["at"]), s["size"])).lower() for s in spots]
                words = _Words([phrase or b"x" for phrase in phrases], np.full(len(spots), row["language"]).astype(np.uint64), bits)
                sizes, n = np.array([s["size"] for s in spots]), np.array([s["n"] for s in spots]).astype(np.uint64)
                first = np.searchsorted(words.text, np.arange(len(spots)))
                last = np.minimum(first + sizes, len(words.text)) - first
                right = words.fingerprints(first, last).astype(np.int64) == [s["fingerprint"] for s in spots]
                right &= (words.fingerprints(first, last, _SECOND) * n & _SUMS).astype(np.int64) == [s["seconds"] & int(_SUMS) for s in spots]
                yield pa.RecordBatch.from_pylist(
                    [{**{c: s[c] for c in ("size", "fingerprint", "n")}, "lang": row["lang"], "phrase": p} for s, p, ok in zip(spots, phrases, right, strict=True) if ok],
                    schema=_SPELLED,
                )

    found = pointed.mapInArrow(spell, "size int, fingerprint long, n long, lang string, phrase binary")
    return stored(found.withColumn("phrase", F.col("phrase").cast("string")).dropDuplicates(["size", "fingerprint"]), "phrases")


_SPELLED = pa.schema([("size", pa.int32()), ("fingerprint", pa.int64()), ("n", pa.int64()), ("lang", pa.string()), ("phrase", pa.binary())])


def _by_text(texts: DataFrame, unclear: DataFrame, bits: int) -> DataFrame:
    """The same of runs that share their fingerprint with others, counted by what they say."""
    sent = texts.sparkSession.sparkContext.broadcast(_table(unclear.select("fingerprint")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, read, names in _blocks(batches, bits):
            found: Counter = Counter()
            for size in range(LONGEST + 1):
                first = np.flatnonzero(words.runs(size))
                fingerprints = words.fingerprints(first, size)
                kept = _in_table(sent.value, fingerprints)
                for k, fingerprint in zip(first[kept].tolist(), fingerprints[kept].astype(np.int64).tolist(), strict=True):
                    text = words.text[k]
                    phrase = b" ".join(x[0] for x in islice(_WORD.finditer(read[text], words.starts[k] - words.text_starts[text]), size)).lower()
                    found[size, fingerprint, names[text], phrase] += 1
            yield pa.RecordBatch.from_pylist([{"size": s, "fingerprint": f, "n": n, "lang": x, "phrase": p} for (s, f, x, p), n in found.items()], schema=_SPELLED)

    counts = texts.mapInArrow(count, "size int, fingerprint long, n long, lang string, phrase binary")
    return (
        counts.join(unclear, ["size", "fingerprint"], "left_semi")
        .groupBy("size", "fingerprint", "lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    )


def frequent_phrases(docs: DataFrame, least: int, bits: int = 64) -> DataFrame:
    """(lang, size, phrase, n): every phrase of one to five words that occurs `least` times in its language.

    Letters A-Z count as small ones.  Phrases end at `.,;:!?` and line breaks, words at spaces and
    tabs.  A null text is empty, and a null `lang` is `und`.  The phrase of size 0 has the number of all words.
    `bits` is the length of the fingerprints.
    """
    lang = F.coalesce("lang", F.lit("und"))
    place = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(~0x7FFFFFFF))  # the rest is for the place in the text
    texts = docs.where(F.length("text") > 0).select(F.col("text").cast("binary"), place.alias("place"), F.xxhash64(lang).alias("language"), lang.alias("lang"))
    words = _frequent(texts, range(2), least, bits)
    pairs = _frequent(texts, range(2, 3), least, bits, words.where("size = 1"))
    frequent = words.union(pairs).union(_frequent(texts, range(3, LONGEST + 1), least, bits, pairs))
    clear = _at_pointers(texts, frequent, bits)
    unclear = stored(frequent.join(clear, ["size", "fingerprint"], "left_anti").select("size", "fingerprint"), "unclear-phrases")
    columns = ["lang", "size", "phrase", "n"]
    if unclear.isEmpty():
        return clear.select(*columns)
    recounted = _by_text(texts, unclear, bits).where(F.col("n") >= least)
    return stored(clear.select(*columns).union(recounted.select(*columns)), "phrases")


def _words(first: Column | int, count: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", first, count))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The `most` phrases of each language whose parts attract each other most.

    A phrase of two to five words that occurs `a` times scores floor(1000 a n / (l r)) where it is
    cut into parts that occur `l` and `r` times among the language's `n` words, at the cut that
    gives the least.  Phrases that never occur outside a longer one are left out.  Columns: lang, rank,
    phrase, a, l, r, n, score; ties go by `a`, then by the phrase's bytes.  No documents give no rows.
    """
    phrases = frequent_phrases(docs, least)
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("all_words"))
    known = phrases.where("size > 0").select("lang", "phrase", "n")
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    shorter = F.array(_words(1, F.col("size") - 1), _words(2, F.col("size") - 1))
    inside = candidates.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = candidates.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").drop("longer")
    cut = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "l", "r", "all_words")}
    score = F.expr(f"(1000 * ({whole['a']} * {whole['all_words']})) div ({whole['l']} * {whole['r']})").alias("score")
    lowest = cut.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    likely = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= most)
    ranked = likely.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
