"""Toxic-language classifier over bags of subwords.

A document is the bag of character n-grams of its distinct words. Each n-gram
has an embedding; the embeddings are averaged and a linear softmax reads the
average. Embeddings and softmax are trained jointly. Because a misspelt or
inflected word still shares most n-grams with the words seen in training, it
lands near them.

Only n-grams whose document frequency differs clearly between the two classes
carry an embedding; the rest would only dilute the average of a long text.

Null and empty texts are scored from the bag's constant entry alone; repeated
rows are scored alike; columns other than ``text`` play no part.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.labels import held_out, training_sample
from issuelens.sources.tables import read_table

THRESHOLD = 0.3
BUCKETS = 1 << 20
NGRAM_SIZES = (3, 4, 5, 6)
LONGEST_WORD = 40
REMEMBERED_WORDS = 300_000
REMEMBERED_IN_TRAINING = 30_000

_FOLD = bytes.maketrans(bytes(range(128)), bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)))


def words(text: bytes | None) -> set[bytes]:
    """Distinct lower-cased runs of ASCII letters, digits and non-ASCII bytes."""
    return set((text or b"").translate(_FOLD).split())


def subwords(word: bytes) -> set[int]:
    """Hash buckets of the word's n-grams, boundary marks included, and of the word itself."""
    marked = b"<" + word + b">"
    inner = {
        zlib.crc32(marked[i : i + n]) % BUCKETS
        for n in NGRAM_SIZES
        for start in range(0, len(marked), LONGEST_WORD)
        for i in range(start, min(start + LONGEST_WORD, len(marked) - n + 1))
    }
    return inner | {zlib.crc32(b"=" + marked) % BUCKETS}


class _Subwords(dict):
    """Remembers the kept n-grams of recent words."""

    def __init__(self, kept: dict[int, int] | None = None):
        self.kept = kept
        self.most = REMEMBERED_IN_TRAINING if kept is None else REMEMBERED_WORDS

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        found = subwords(word)
        if self.kept is not None:
            found = {self.kept[g] for g in found if g in self.kept}
        self[word] = tuple(found)
        return self[word]


@dataclass(frozen=True)
class SubwordModel:
    """``rows`` maps an n-gram bucket to its row in ``embeddings``; row 0 belongs to every bag."""

    rows: dict[int, int]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Iterable[bytes | None], seen: _Subwords | None = None) -> np.ndarray:
        """Probability of the toxic class for each text."""
        seen = _Subwords(self.rows) if seen is None else seen
        toward = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        logits = [self.bias[1] - self.bias[0] + toward[_bag(text, seen)].mean() for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30)))


def _bag(text: bytes | None, seen: _Subwords) -> list[int]:
    return [0, *set().union(*map(seen.__getitem__, words(text)))]


def _distinctive(bags: list[np.ndarray], labels: np.ndarray, evidence: float) -> np.ndarray:
    """Buckets whose document frequencies differ between the classes by a log-likelihood ratio of ``evidence``."""
    count = np.zeros((2, BUCKETS))
    for bag, label in zip(bags, labels):
        count[label, bag] += 1
    share = np.bincount(labels, minlength=2)[:, None] / max(1, len(labels))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(count * np.log(count / (count.sum(0) * share))).sum(0)
    return np.flatnonzero(ratio >= evidence)


def fit_subwords(
    texts: list[bytes],
    labels: np.ndarray,
    width: int = 8,
    steps: int = 200,
    evidence: float = 8.0,
    shrink: float = 1e-5,
) -> SubwordModel:
    """Train embeddings and softmax together with Adam on the whole sample.

    With no labelled text at all the model answers 0.5 to everything; with one
    class only, that class.
    """
    labels = np.asarray(labels, int)
    every = _Subwords()
    bags = [np.fromiter(set().union(*map(every.__getitem__, words(t))), np.int32) for t in texts]
    rows = {int(g): i + 1 for i, g in enumerate(_distinctive(bags, labels, evidence))}
    draw = np.random.default_rng(7)
    size = np.bincount(labels, minlength=2)
    weights = [
        draw.normal(0, 0.1, (len(rows) + 1, width)),
        draw.normal(0, 0.3, (width, 2)),
        np.log((size + 0.5) / (size.sum() + 1)),
    ]
    if not len(texts):
        return SubwordModel(rows, *weights)

    kept = [[0, *(rows[g] for g in bag.tolist() if g in rows)] for bag in bags]
    lengths = np.array([len(k) for k in kept])
    member, owner = np.concatenate(kept), np.repeat(np.arange(len(kept)), lengths)
    starts = np.cumsum(lengths) - lengths
    by_gram = np.argsort(member, kind="stable")
    first = np.flatnonzero(np.diff(member[by_gram], prepend=-1))
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        embeddings, output, bias = weights
        average = np.add.reduceat(embeddings[member], starts) / lengths[:, None]
        logits = average @ output + bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        to_members = (error @ output.T / lengths[:, None])[owner[by_gram]]
        to_grams = np.zeros_like(embeddings)
        to_grams[member[by_gram][first]] = np.add.reduceat(to_members, first)
        for k, gradient in enumerate((to_grams + shrink * embeddings, average.T @ error + shrink * output, error.sum(0))):
            mean[k] = 0.9 * mean[k] + 0.1 * gradient
            square[k] = 0.99 * square[k] + 0.01 * gradient**2
            weights[k] = weights[k] - 0.05 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    return SubwordModel(rows, *weights)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 8_000, max_bytes: int = 20_000) -> SubwordModel:
    """Fit on at most ``rows`` labelled documents of at most ``max_bytes`` each, never on held-out ones."""
    sample = training_sample(documents, labels, "toxic", rows, max_bytes)
    return fit_subwords(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity_score(model: SubwordModel) -> Callable[[Column], Column]:
    """A column function from text to its probability of being toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = _Subwords(model.rows)
        for texts in batches:
            yield pd.Series(model.scores(texts, seen), dtype=float)

    return lambda text: score(text.cast("binary"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from ``THRESHOLD`` up)."""
    documents = read_table(spark, tables, "documents")
    model = train_toxicity(documents, read_table(spark, tables, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model)(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
