"""Text and language features of the resolution-class model.

Tokens are maximal runs of two or more letters, digits or '_' in the
lower-cased text. The vocabulary keeps the most frequent terms (by total
count, ties by term) and indexes them in code-point order. A document's
TF-IDF vector weights each term count by ln((1 + n) / (1 + df)) + 1 and is
L2-normalised; eight 0/1 language indicators are appended after it.

The fitted state (vocabulary, document frequencies, n) is small and bounded
by the vocabulary size, so it is held as a DataFrame and broadcast into the
joins that apply it; the per-document work stays distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.constants import MODEL_LANGUAGES, VOCAB_SIZE
from issuelens.functions.text import issue_text, tokens
from issuelens.workspace import stored


def training_frame(issues: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows as (issue_id, text, language, duration_class, *keep); null language is 'unknown'."""
    return issues.where(F.col("duration_class").isNotNull()).select(
        "issue_id",
        issue_text("title", "body").alias("text"),
        F.coalesce(F.col("language"), F.lit("unknown")).alias("language"),
        "duration_class",
        *keep,
    )


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokens(F.col(text)))


def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, total_count, doc_count) over documents; every row is one document.

    Each document contributes (term, 1, 0) per occurrence and (term, 0, 1) per
    distinct term; one grouped sum over their union gives both counts with a
    single shuffle of per-term partial sums (no per-document key needed).
    Both sides are plain ``explode``s, which stay in generated code.
    """
    toks = docs.select(tokens(F.col(text)).alias("t"))
    occ = toks.select(F.explode("t").alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))
    per_doc = toks.select(F.explode(F.array_distinct("t")).alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))
    return (
        occ.unionByName(per_doc)
        .groupBy("term")
        .agg(F.sum("o").cast("long").alias("total_count"), F.sum("d").cast("long").alias("doc_count"))
    )


def vocabulary(docs: DataFrame, size: int = VOCAB_SIZE, text: str = "text") -> DataFrame:
    """The ``size`` terms of highest total count (ties by term), indexed in code-point order.

    The top-k runs as a ``TakeOrderedAndProject`` (k rows kept per partition);
    the index window then sorts at most ``size`` rows.
    """
    top = term_counts(docs, text).orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    idx = F.row_number().over(Window.orderBy("term")) - 1
    return top.select("term", idx.cast("int").alias("term_index"), "total_count", "doc_count")


@dataclass
class TfidfFit:
    """Fitted TF-IDF state: the vocabulary with document frequencies, and n documents."""

    vocab: DataFrame  # term, term_index, total_count, doc_count
    n_docs: int

    def idf(self) -> DataFrame:
        """(term, term_index, idf) with idf = ln((1 + n) / (1 + df)) + 1."""
        n = float(self.n_docs)
        return self.vocab.select(
            "term",
            "term_index",
            (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("doc_count"))) + 1.0).alias("idf"),
        )

    def local(self) -> tuple[list[str], list[float]]:
        """Vocabulary in index order and its idf weights (bounded by the vocabulary size)."""
        rows = self.idf().orderBy("term_index").collect()
        return [r.term for r in rows], [r.idf for r in rows]


def fit_tfidf(docs: DataFrame, size: int = VOCAB_SIZE, text: str = "text") -> TfidfFit:
    """Fit the vocabulary and document frequencies on ``docs`` (one document per row)."""
    n = docs.count()
    return TfidfFit(stored(vocabulary(docs, size, text), "vocabulary"), n)


def tfidf_long(docs: DataFrame, fit: TfidfFit, key: str, text: str = "text") -> DataFrame:
    """(key, term, term_index, weight): normalised TF-IDF weights of each document's known terms.

    Documents are hash-partitioned by ``key`` once; the per-(key, term)
    counts and the per-key norm then reuse that partitioning, and the
    vocabulary (at most ``size`` rows) is broadcast into the join.
    Documents sharing a key are weighted as one document.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        docs.select(key, tokens(F.col(text)).alias("t"))
        .repartition(n, key)
        .select(key, F.explode("t").alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    raw = counts.join(F.broadcast(fit.idf()), "term").select(
        key, "term", "term_index", (F.col("tf") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "term_index", (F.col("raw") / norm).alias("weight"))


def language_indicators(language: str = "language", languages=MODEL_LANGUAGES) -> list:
    """One 0.0/1.0 column per model language, exact (case- and space-sensitive) match."""
    return [F.col(language).eqNullSafe(F.lit(v)).cast("double").alias(f"lang_{i}") for i, v in enumerate(languages)]


def language_one_hot(df: DataFrame, key: str, language: str = "language", languages=MODEL_LANGUAGES) -> DataFrame:
    """(key, one_hot): the eight indicators as an array in model order; other values give zeros."""
    return df.select(key, F.array(*language_indicators(language, languages)).alias("one_hot"))


def assembled_long(
    docs: DataFrame, fit: TfidfFit, vocab_size: int, key: str, text: str = "text", language: str = "language"
) -> DataFrame:
    """(key, position, value): non-zero entries of [tfidf | language indicators], not renormalised."""
    text_part = tfidf_long(docs, fit, key, text).select(
        key, F.col("term_index").alias("position"), F.col("weight").alias("value")
    )
    lang_pos = F.array_position(F.array(*[F.lit(v) for v in MODEL_LANGUAGES]), F.col(language))
    lang_part = docs.where(lang_pos > 0).select(
        key, (F.lit(vocab_size) + lang_pos - 1).cast("int").alias("position"), F.lit(1.0).alias("value")
    )
    return text_part.unionByName(lang_part)


def idf_value(n_docs: int, doc_count: int) -> float:
    """The idf weight of one term (for checks and small local uses)."""
    return math.log((1 + n_docs) / (1 + doc_count)) + 1.0
