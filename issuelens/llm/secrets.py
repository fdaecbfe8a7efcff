"""Secrets in text: fixed patterns plus character Markov models of random strings.

Patterns find assignments (``password = ...``), access key ids and long hex
strings. Two first-order Markov models over characters, one of random strings
and one of ordinary identifiers, then judge every other long token: it counts
as a secret when the log-likelihood ratio per character reaches ``RATIO``. All
of this is Spark column expressions.

Texts are scanned in chunks, cut only where no secret can reach across, so the
time grows with the text's length however many secrets it holds.

Positions are code points from 0, end exclusive. A null text has no secrets.
Repeated rows are scanned alike; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table

ASSIGNMENT = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Pattern by kind; a hex run or key id below its least length is no match at any later start either.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
SHORTEST_VALUE = 8
KINDS = [*PATTERNS, "random"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RATIO = 0.2
#: A chunk ends behind the first character after so many that neither a pattern nor a token can hold at that place.
CHUNK = 4000
CHUNKS = rf"(?s).{{{CHUNK}}}.*?(?:[\n,;]|(?<![:=\x20])\x20(?![:=\x20])|\z)|(?s).+"
#: How much of a pair's probability does not depend on the samples.
UNKNOWN = 0.05
REDACTED = "[REDACTED]"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, rank, end, found), in order.

    Lengths of the matches and of the text between them add up to positions.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,found:string>>")
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        match = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), piece["found"].alias("found")
        )
        kept = piece["found"].isNotNull()
        if kind == "assign":
            kept &= F.length(F.regexp_extract(piece["found"], pattern, 2)) >= SHORTEST_VALUE
        return F.struct(
            end.alias("at"), F.when(kept, F.concat(state["matches"], F.array(match))).otherwise(state["matches"]).alias("matches")
        )

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("matches")), place, lambda s: s["matches"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _transitions(token: Column) -> Column:
    """Index of each character pair of ``token`` in a flat alphabet-by-alphabet table, from 1."""
    pair = lambda a, b: (a - 1) * len(ALPHABET) + b
    places = F.transform(F.split(token, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    return _let(places, lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), pair))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of all character pairs.

    ``samples`` holds ``token`` (characters of ``ALPHABET``) and ``random``
    (boolean). Only pair counts, at most twice the square of the alphabet,
    reach the driver. Without samples every ratio is 0.
    """
    pairs = samples.select("random", F.explode(_transitions(F.col("token"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    size = len(ALPHABET)

    def logs(random: bool) -> list[float]:
        rows = [[counts.get((random, a * size + b + 1), 0) for b in range(size)] for a in range(size)]
        # Mixed with equal chances, so that a pair unknown to both models speaks for neither.
        return [log(UNKNOWN / size + (1 - UNKNOWN) * (n / sum(row) if any(row) else 1 / size)) for row in rows for n in row]

    return [r - o for r, o in zip(logs(True), logs(False))]


def labelled_tokens(documents: DataFrame, rows: int = 10_000) -> DataFrame:
    """Training tokens from the ``rows`` documents whose ids hash lowest.

    Values that a pattern found are random strings. Words and identifiers without
    digits, outside of them, are ordinary ones, some of them also joined with
    numbers as in file names, paths and dates.
    """
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    text = F.coalesce("text", F.lit(""))
    secret = F.regexp_extract_all(text, F.lit(f"{PATTERNS['access']}|{PATTERNS['hex']}"), F.lit(0))
    ordinary = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/=-])[A-Za-z][A-Za-z_/-]{7,}(?![A-Za-z0-9+/=-])"), F.lit(0))
    number = lambda t: F.abs(F.xxhash64(t)).cast("string")
    joined = lambda t, mark: F.concat_ws(mark, t, number(t), F.right(number(t), F.lit(2)), t)
    some = F.filter(ordinary, lambda t: F.pmod(F.xxhash64(t), F.lit(50)) == 0)  # enough to learn digits from
    numbered = F.flatten(F.transform(some, lambda t: F.array(*(joined(t, mark) for mark in "_-/"))))
    labelled = F.concat(
        F.transform(secret, lambda t: F.struct(t.alias("token"), F.lit(True).alias("random"))),
        F.transform(F.concat(ordinary, numbered), lambda t: F.struct(t.alias("token"), F.lit(False).alias("random"))),
    )
    return documents.join(F.broadcast(chosen), "doc_id").select(F.inline(labelled))  # at most `rows` ids


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_chunk(text: Column, ratios: list[float]) -> Column:
    # One literal to parse: thousands of single ones would slow planning down.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def random(token: Column) -> Column:
        def likely(steps: Column) -> Column:
            return F.aggregate(steps, F.lit(0.0), lambda s, k: s + F.element_at(table, k)) >= RATIO * F.size(steps)

        return _let(_transitions(token["found"]), likely)

    fixed = F.concat(*(_matches(text, kind, pattern) for kind, pattern in PATTERNS.items()))
    tokens = F.filter(_matches(text, "random", TOKEN), random)
    return F.array_sort(_let(fixed, lambda found: _with_unclaimed(found, tokens)))


def scan(text: Column, ratios: list[float]) -> Column:
    """The chunks of a text: each one's text, where it starts (``at``), and the ``spans`` of secrets in it."""
    chunks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNKS), F.lit(0))

    def placed(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + F.length(part))))
        return F.zip_with(
            parts,
            F.slice(ends, 1, F.size(parts)),
            lambda part, at: F.struct(part.alias("text"), at.alias("at"), _in_chunk(part, ratios).alias("spans")),
        )

    return _let(chunks, placed)


def secrets_of(scanned: Column) -> Column:
    """All secrets of a scanned text as structs (start, rank of kind, end, found), by start, then kind."""

    def moved(chunk: Column) -> Column:
        return F.transform(
            chunk["spans"],
            lambda s: F.struct(
                (s["start"] + chunk["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + chunk["at"]).alias("end"), s["found"].alias("found")
            ),
        )

    return F.flatten(F.transform(scanned, moved))


def _with_unclaimed(fixed: Column, tokens: Column) -> Column:
    """``fixed`` and those tokens that overlap none of them."""
    return F.concat(
        fixed,
        F.filter(tokens, lambda t: ~F.exists(fixed, lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"]))),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )


def redact(text: Column, scanned: Column) -> Column:
    """The scanned ``text`` with every run of overlapping secrets replaced by a mark."""

    def clean(chunk: Column) -> Column:
        def cut(state: Column, span: Column) -> Column:
            gap = F.substring(chunk["text"], state["at"] + 1, span["start"] - state["at"])
            fresh = span["start"] >= state["at"]
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(fresh, F.concat(state["text"], gap, F.lit(REDACTED))).otherwise(state["text"]).alias("text"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        rest = lambda s: F.concat(s["text"], F.substring(chunk["text"], s["at"] + 1, F.length(chunk["text"])))
        return F.aggregate(chunk["spans"], start, cut, rest)

    return F.when(has_secrets(scanned), F.array_join(F.transform(scanned, clean), "")).otherwise(text)


def has_secrets(scanned: Column) -> Column:
    return F.exists(scanned, lambda chunk: F.size(chunk["spans"]) > 0)


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern spans, and all spans."""
    documents = read_table(spark, tables, "documents")
    ratios = train_markov(labelled_tokens(documents))
    found = documents.select("doc_id", secrets_of(scan(F.col("text"), ratios)).alias("all"))
    fixed = F.filter("all", lambda s: s["rank"] < len(PATTERNS))

    def count_of(kind: str) -> Column:
        # One parameter only: Spark would pass the position in the array as a second one.
        return F.size(F.filter("all", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"),
    )
