"""Phrase collocations by Toivonen's method: a sample proposes, full passes count.

Phrases are runs of up to ``LONGEST`` words within one piece of text; text is cut
at punctuation and line ends. A sample of the documents, mined with a lower
threshold, proposes frequent phrases. One pass over all documents then counts
every extension of a proposed phrase by one frequent word: that is the proposed
phrases and their negative border at once. A phrase of the border that turns out
frequent was missed by the sample, so a further pass counts its extensions, until
no new one appears. The counts are exact whatever the sample held.

A null language counts as ``und``. Null and empty texts hold no words. Repeated
rows count each time. Columns other than ``lang`` and ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

LONGEST = 5
LEAST_COUNT = 100
LISTED = 2000
#: Share of the documents that proposes phrases, and how far below its share of the threshold a count may fall.
SAMPLE = 0.1
SAFETY = 0.6
#: Phrases extended in one pass; more take several passes, so that tasks hold a bounded number.
EXTENDED_AT_ONCE = 3_000_000

PIECE_END = "[.,;:!?\n-\r]"
BREAK = "\n"
#: Characters and phrase occurrences that a task works on at a time.
CHARACTERS = 2_000_000
OCCURRENCES = 1_000_000


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language, at most about ``CHARACTERS`` (or one text) at a time.

    Parts are copies, as Arrow's string functions misread slices.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
        for lang in batch["lang"].unique():
            rows = np.flatnonzero(pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False))
            for start, end in zip(*_runs(np.cumsum(sizes[rows]) // CHARACTERS)):
                yield lang.as_py(), batch["text"].take(pa.array(rows[start:end]))


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    starts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist()]
    return starts, [*starts[1:], len(values)]


def split_words(texts: pa.Array) -> pa.Array:
    """The words of ``texts`` in order, A-Z lower-cased, with ``BREAK`` after every piece."""
    lower = pc.ascii_lower(texts.cast(pa.large_string()))
    marked = pc.replace_substring_regex(lower, PIECE_END, f" {BREAK} ")
    ended = pc.binary_join_element_wise(marked, pa.scalar(BREAK, pa.large_string()), pa.scalar(" ", pa.large_string()))
    words = pc.list_flatten(pc.split_pattern(pc.replace_substring(ended, "\t", " "), " "))
    return words.filter(pc.not_equal(words, ""))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _parts(batches):
        counts = split_words(texts).value_counts()
        words, n = counts.field("values"), counts.field("counts")
        real = pc.not_equal(words, BREAK)
        words = words.filter(real).cast(pa.string())
        yield pa.record_batch({"lang": pa.array([lang] * len(words), pa.string()), "phrase": words, "n": n.filter(real)})


@dataclass
class Extensions:
    """Phrases to extend, as paths of words, and the words that may follow them.

    Words and phrases have numbers; a word's number is also that of the phrase
    of this word alone. ``steps`` leads from (phrase, next word) to the longer phrase.
    """

    words: dict[str, tuple[int, pa.Array]]
    steps: tuple[np.ndarray, np.ndarray]
    extended: np.ndarray

    @classmethod
    def of(cls, vocabulary: list[tuple[str, str]], phrases: Iterable[tuple[str, str]]) -> tuple[Extensions, list[tuple[str, str]]]:
        """The extensions, and language and wording of every number.

        ``vocabulary`` is sorted; phrases with a word outside of it cannot be frequent and are left out.
        """
        names = list(vocabulary)
        number = {name: i for i, name in enumerate(names)}
        steps: dict[int, int] = {}
        extended = set()
        for lang, phrase in phrases:
            path = [number.get((lang, word)) for word in phrase.split(" ")]
            if None in path:
                continue
            at = path[0]
            for word in path[1:]:
                key = at << 32 | word
                if key not in steps:
                    steps[key] = len(names)
                    names.append((lang, f"{names[at][1]} {names[word][1]}"))
                at = steps[key]
            extended.add(at)
        words = {}
        for start, end in zip(*_runs(np.unique([lang for lang, _ in vocabulary], return_inverse=True)[1])):
            words[vocabulary[start][0]] = start, pa.array([w for _, w in vocabulary[start:end]], pa.large_string())
        keys = np.array(sorted(steps), np.int64)
        opened = np.zeros(len(names), bool)
        opened[list(extended)] = True
        return cls(words, (keys, np.array([steps[k] for k in keys.tolist()], np.int64)), opened), names

    def numbers(self, lang: str, texts: pa.Array) -> np.ndarray:
        """The number of every word of ``texts``, -1 for rare words and breaks."""
        first, known = self.words[lang]
        found = pc.index_in(split_words(texts), value_set=known)
        return np.where(found.is_valid(), found.fill_null(0).to_numpy(zero_copy_only=False) + np.int64(first), -1)

    def occurrences(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Each occurrence of an extended phrase with a known word behind it, as phrase << 32 | word."""
        keys, reached = self.steps
        place = np.flatnonzero(words >= 0)
        phrase = words[place]
        for length in range(1, LONGEST):
            following = words[place + length]  # a break ends every text, so this stays inside
            known = following >= 0
            place, phrase, following = place[known], phrase[known], following[known]
            pair = phrase << 32 | following
            yield pair[self.extended[phrase]]
            if not len(keys) or not len(pair):
                return
            step = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            longer = keys[step] == pair
            place, phrase = place[longer], reached[step[longer]]

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partial counts of the extensions in one task's texts."""
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})

        for lang, texts in _parts(batches):
            if lang in self.words:
                held.extend(self.occurrences(self.numbers(lang, texts)))
            if sum(map(len, held)) >= OCCURRENCES:
                yield counted()
        if held:
            yield counted()


def _named(names: list[tuple[str, str]], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and wording of counted extensions."""
    for batch in batches:
        named = [(*names[p >> 32], names[p & 0xFFFFFFFF][1]) for p in batch["pair"].to_pylist()]
        yield pa.record_batch(
            {
                "lang": pa.array([lang for lang, _, _ in named], pa.string()),
                "phrase": pa.array([f"{start} {word}" for _, start, word in named], pa.string()),
                "n": batch["n"],
            }
        )


def _in_blocks(phrases: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """All phrases, at most about ``EXTENDED_AT_ONCE`` at a time."""
    blocks = ceil(phrases.count() / EXTENDED_AT_ONCE)
    for block in range(blocks):
        part = phrases.filter(F.pmod(F.xxhash64("lang", "phrase"), F.lit(blocks)) == block)
        yield [(r["lang"], r["phrase"]) for r in part.select("lang", "phrase").toLocalIterator()]


def frequent_phrases(texts: DataFrame, least: float, proposed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Phrases of ``texts`` (lang, text) that occur ``least`` times or more: (lang, phrase, n), and each language's total of words.

    ``proposed`` (lang, phrase) saves passes where it holds frequent phrases and
    changes nothing else. The words that occur often enough are held in every
    task; their number grows far more slowly than the texts.
    """
    every_word = stored(texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("total"))
    words = every_word.filter(F.col("n") >= least)
    vocabulary = sorted((r["lang"], r["phrase"]) for r in words.toLocalIterator())
    found, to_extend = [words], words.select("lang", "phrase")
    if proposed is not None:
        longer = proposed.select("lang", "phrase").filter(_n_words(F.col("phrase")).between(2, LONGEST - 1))
        to_extend = to_extend.unionByName(longer)
    extended = to_extend
    while True:
        counted = [_count_extensions(texts, least, *Extensions.of(vocabulary, block)) for block in _in_blocks(to_extend)]
        if not counted:
            break
        counts = reduce(DataFrame.unionByName, counted)
        found.append(counts)
        missed = counts.filter(_n_words(F.col("phrase")) < LONGEST).join(extended, ["lang", "phrase"], "left_anti")
        to_extend = stored(missed.select("lang", "phrase"))
        extended = extended.unionByName(to_extend)
    return reduce(DataFrame.unionByName, found), totals


def _count_extensions(texts: DataFrame, least: float, extensions: Extensions, names: list[tuple[str, str]]) -> DataFrame:
    counts = texts.mapInArrow(extensions.count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = stored(counts.filter(F.col("n") >= least))
    return stored(frequent.mapInArrow(lambda batches: _named(names, batches), "lang string, phrase string, n long"))


def _n_words(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def _wording(words: str, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def _unabsorbed(candidates: DataFrame) -> DataFrame:
    """Candidates that no longer one contains as often as they occur."""
    size = F.size("words")
    inner = candidates.filter(size > 2).select(
        "lang", "words", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    )
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("first"))
    inner = inner.select("lang", _wording("words", F.col("first"), F.col("length")).alias("phrase"), "longer")
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return candidates.join(most, ["lang", "phrase"], "left").filter("longer is null or longer < a").drop("longer")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut,
    ``n`` all words; the score is 1000 times the ratio of the phrase's count to
    the one expected if the parts were independent, rounded down.
    """
    texts = documents.filter("text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    proposed, _ = frequent_phrases(texts.sample(SAMPLE, seed=11), max(2.0, SAFETY * SAMPLE * least))
    phrases, totals = frequent_phrases(texts, least, proposed)
    phrases = stored(phrases)
    candidates = phrases.withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a").filter(F.size("words") > 1)

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    rest = _wording("words", F.col("k") + 1, F.size("words")).alias("rest")
    cuts = _unabsorbed(candidates).select("*", cut).select("*", _wording("words", 1, F.col("k")).alias("first"), rest)
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * r)"))
    )
    weakest = F.min(F.struct("score", "k", "l", "r", "n")).alias("weakest")
    result = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= listed)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of the ``documents`` table."""
    return collocations(read_table(spark, tables, "documents"))
