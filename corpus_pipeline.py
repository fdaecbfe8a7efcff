"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of tables, and returns the documents it keeps;
the last returns the sequences. ``run`` applies them all, with every result
written to the shared checkpoint folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.columns import free_name
from issuelens.llm.contamination import find_contamination
from issuelens.llm.near_duplicates import drop_near_duplicates
from issuelens.llm.packing import pack_texts
from issuelens.llm.quality import THRESHOLD, quality_score, train_quality
from issuelens.llm.secrets import has_secrets, labelled_tokens, redact, scan, train_markov
from issuelens.sources.tables import read_table
from issuelens.workspace import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the preference model puts below its threshold."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model)(F.col("text")) >= THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    column = free_name(docs, "contamination")
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), column)
    return found.filter(F.size(f"{column}.hit_runs") == 0).drop(column)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; documents without any stay as they are."""
    ratios = train_markov(labelled_tokens(docs))
    column = free_name(docs, "secrets")
    found = docs.withColumn(column, scan(F.col("text"), ratios))
    clean = found.withColumn("text", redact(F.col("text"), F.col(column)))
    if "n_chars" in docs.columns:
        changed = F.when(has_secrets(F.col(column)), F.length("text").cast("long")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed)
    return clean.drop(column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' byte tokens into training sequences, which hold the bytes themselves."""
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
