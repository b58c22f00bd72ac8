"""Secret scans through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query: alternative sets of trigrams, one of
which every match must hold in full.  Postings of just those trigrams are collected from the
documents and intersected; only the documents left are searched with the expression.  A rule
whose matches need no trigram searches every document.
"""

from __future__ import annotations

from collections.abc import Callable
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored


class Rule(NamedTuple):
    """A kind of secret.  A match counts if its `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Kinds with a fixed beginning, which the index makes nearly free to look for.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

_GAP = "\0"
_MOST = 64
#: Characters of a block when a long text is put together anew.
_BLOCK = 1024


def _literals(tree: object) -> list[str]:
    """What matches may look like, in lower case, with gaps for all that isn't fixed text."""
    found = [""]
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            part = [chr(value).lower()]
        elif name == "SUBPATTERN":
            part = _literals(value[3])
        elif name == "BRANCH":
            part = [text for branch in value[1] for text in _literals(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, body = value
            once = _literals(body)
            part = once if (least, most) == (1, 1) else ["", *once] if (least, most) == (0, 1) else [x + _GAP for x in once] if least else [_GAP]
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            part = [chr(code).lower() for _, code in value]
        elif name == "AT":
            part = [""]
        else:
            part = [_GAP]
        longer = {a + b for a in found for b in part}
        found = sorted(longer) if len(longer) <= _MOST else sorted({a + _GAP for a in found})
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams, one of which every match holds in full; None if a match may hold none."""
    options = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2) if _GAP not in text[i : i + 3])
        for text in _literals(regex_parser.parse(pattern))
    }
    least = [x for x in options if not any(y < x for y in options)]
    return None if frozenset() in options else sorted(least, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of the given trigrams that a document's lower-cased text holds."""
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lower"), t))
    return docs.select("doc_id", F.lower("text").alias("lower")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, rules): the indexed rules, as bits, that a document may match."""
    options = [(1 << bit, query) for bit, rule in enumerate(rules) for query in trigram_query(rule.pattern) or []]
    rows = [F.struct(F.lit(t).alias("trigram"), F.lit(k).alias("option"), F.lit(len(query)).alias("needed"), F.lit(bit).alias("bit"))
            for k, (bit, query) in enumerate(options) for t in sorted(query)]
    terms = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))  # as many rows as the rules have trigrams
    postings = trigram_postings(docs, sorted({t for _, query in options for t in query}))
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("doc_id", "option", "needed", "bit").agg(F.count(F.lit(1)).alias("held"))
        .where("held >= needed")
        .groupBy("doc_id").agg(F.bit_or("bit").alias("rules"))
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array combined with all before it.

    The reach doubles from round to round, so long arrays take a few rounds and not a copy for each number.
    """
    def further(so_far: Column, reach: Column) -> Column:
        joined = F.transform(so_far, lambda x, i: F.when(i >= reach, combine(F.get(so_far, i - reach), x)).otherwise(x))
        return F.when(F.size(so_far) > reach, joined).otherwise(so_far).cast("array<int>")

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), values.cast("array<int>"), further)


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """A rule's matches, leftmost first and without overlap, as (start, rank, end) in characters.

    What a split leaves between the matches tells where they lie.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    value = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    ends = _running(F.zip_with(between, found, lambda gap, size: gap + F.coalesce(size, F.lit(0))), lambda a, b: a + b)
    matches = F.filter(F.arrays_zip(ends.alias("end"), found.alias("size"), value.alias("value")), lambda x: x["value"] >= rule.least)
    return F.when(text.rlike(rule.pattern), F.transform(matches, lambda x: F.struct(
        (x["end"] - x["size"]).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")
    )))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add the spans (start, rank, end) of all rules' matches, sorted, as column `name`; rank is the rule's place.

    Positions count characters, ends are exclusive.  Null and empty texts have no spans.  The
    few bytes that the index keeps of a candidate are broadcast if they are small enough, else
    joined by `doc_id`.
    """
    found = stored(candidates(docs.select("doc_id", "text"), rules), "secret-candidates")
    joined = docs.join(found.select(F.col("doc_id").alias("_candidate"), F.col("rules").alias("_rules")), F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text = F.coalesce("text", F.lit(""))
    parts = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rank, rule)
        indexed = trigram_query(rule.pattern) is not None
        parts.append(F.when(F.col("_rules").bitwiseAND(1 << rank) > 0, spans) if indexed else spans)
    everything = F.flatten(F.array_compact(F.array(*parts)))
    return joined.select(*[docs[c] for c in docs.columns if c != name], F.sort_array(everything).alias(name))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret span of `text` by a mask; overlapping spans get one.

    Null and empty texts stay as they are, and so do all other columns.
    """
    found = find_secrets(docs, name="_secrets")
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    # Where the text goes on before each span: behind all spans that begin earlier.
    before = F.concat(F.array(F.lit(0)), _running(F.col("_secrets.end"), F.greatest))
    cut = found.withColumn("_blocks", F.when(F.size("_secrets") > 0, blocks)).withColumn("_before", before)
    last = F.element_at("_before", -1)
    pieces = F.transform(F.arrays_zip("_secrets", "_before"), lambda x: F.when(
        x["_secrets"].isNull(), _between(F.col("_blocks"), last, F.char_length("text"))
    ).when(
        x["_secrets"]["start"] >= x["_before"], F.concat(_between(F.col("_blocks"), x["_before"], x["_secrets"]["start"]), F.lit(mask))
    ))
    clean = F.when(F.size("_secrets") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return cut.withColumn("text", clean).select(*docs.columns)


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from start to end of a text that is cut into blocks, so that none is searched from its beginning."""
    first, last = F.floor(start / _BLOCK).cast("int"), F.floor(end / _BLOCK).cast("int")
    head, tail = F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, last), F.lit(""))
    inner = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    within = F.substring(head, start % _BLOCK + 1, end - start)
    return F.when(first == last, within).otherwise(F.concat(F.substring(head, start % _BLOCK + 1, F.lit(_BLOCK)), inner, F.substring(tail, F.lit(1), end % _BLOCK)))


def _of_rank(rank: int) -> Callable[[Column], Column]:
    return lambda span: span["rank"] == rank


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each base kind it holds and where all of them lie."""
    found = find_secrets(docs.select(F.col("doc_id").cast("long"), "text"))
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    counts = [
        F.size(F.filter("secrets", _of_rank(rank))).cast("long").alias(f"n_{rule.kind}")
        for rank, rule in enumerate(BASE_RULES)
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
