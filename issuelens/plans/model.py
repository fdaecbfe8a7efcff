"""Model jobs: features, split, training, evaluation and scoring over the stored tables.

The classifier is trained on the training split of the labelled stored
issues (vocabulary and document frequencies from the training texts only),
saved as one ``PipelineModel`` with its training metrics beside it, and
loaded once per scoring job. ``trained_model`` keeps the saved model under
the session's checkpoint folder, keyed by the input table and parameters, so
the jobs of one session that need the same model train it once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens import fs
from issuelens.constants import VOCAB_SIZE
from issuelens.functions.labels import class_label
from issuelens.functions.text import issue_text
from issuelens.model import classifier as CL
from issuelens.model import evaluate as EV
from issuelens.model import features as FT
from issuelens.model.split import stratified_split
from issuelens.sources.tables import read_table, table_path
from issuelens.workspace import checkpoint_root, new_workspace, stored


def _issues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_store")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


# ---------------------------------------------------------------- features


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    return FT.training_frame(_issues(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of each stored issue's text, repeats kept."""
    return _issues(spark, root).select("issue_id", FT.tokens(issue_text("title", "body")).alias("tokens"))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return FT.vocabulary(FT.training_frame(_issues(spark, root)))


def _all_labelled_fit(spark: SparkSession, root: str) -> FT.TfidfFit:
    return FT.fit_tfidf(FT.training_frame(_issues(spark, root)))


def _request_docs(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).select("request_id", issue_text("title", "body").alias("text"), "language")


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Request terms weighted by TF-IDF fitted on all labelled issue texts."""
    fit = _all_labelled_fit(spark, root)
    return FT.tfidf_long(_request_docs(spark, root), fit, "request_id").select("request_id", "term", "weight")


def language_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return FT.language_one_hot(_requests(spark, root), "request_id")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero entries of each request's [TF-IDF | language] vector."""
    fit = _all_labelled_fit(spark, root)
    size = fit.vocab.count()
    return FT.assembled_long(_request_docs(spark, root), fit, size, "request_id")


def labelled_only(spark: SparkSession, root: str) -> DataFrame:
    return _issues(spark, root).where(F.col("duration_class").isNotNull())


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).select("request_id", is_valid().alias("valid"))


def is_valid():
    t, b = F.col("title"), F.col("body")
    return F.coalesce((F.length(t) > 0) & (F.length(b) > 0), F.lit(False))


def class_labels(spark: SparkSession, root: str) -> DataFrame:
    classes = _issues(spark, root).select("duration_class").distinct()
    return classes.select("duration_class", class_label("duration_class").alias("label"))


# ---------------------------------------------------------------- split


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled stored issues with their split ('train' or 'test')."""
    return stratified_split(_issues(spark, root))


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).select("issue_id", "duration_class", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class percentages among labelled rows for the full set and each split."""
    s = split_rows(spark, root)
    per_split = s.groupBy("split", "duration_class").agg(F.count(F.lit(1)).alias("n"))
    full = per_split.groupBy("duration_class").agg(F.sum("n").alias("n")).select(
        F.lit("full").alias("split"), "duration_class", "n"
    )
    allrows = per_split.unionByName(full)
    pct = F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("split"))
    return allrows.select("split", "duration_class", F.col("n").cast("long").alias("n"), pct.alias("pct"))


# ---------------------------------------------------------------- training


def _model_key(spark: SparkSession, root: str, vocab_size: int) -> str:
    src = table_path(root, "issue_store")
    return hashlib.sha1(f"{os.path.abspath(src)}|{fs.content_stamp(spark, src)}|{vocab_size}".encode()).hexdigest()[:16]


def split_frame(spark: SparkSession, root: str) -> DataFrame:
    """Model rows (issue_id, text, language, duration_class) of the labelled issues with their split."""
    return FT.training_frame(split_rows(spark, root), keep=("split",))


def train(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE) -> tuple[CL.FittedModel, DataFrame]:
    """Fit the classifier on the training split; returns the model and the split model rows.

    Only the model's columns are kept in the cache (memory, spilling to disk).
    """
    from pyspark import StorageLevel

    split = split_frame(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    return CL.fit_classifier(split.where(F.col("split") == "train"), vocab_size), split


def trained_model(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE) -> str:
    """Path of the saved model trained on ``root``'s issue table, training it if needed.

    Each training attempt writes a fresh folder ``<key>-<attempt>`` holding the
    pipeline (``model``) and its training-set metrics (``metrics``, written
    last); a folder counts only once its metrics committed, so a stopped
    attempt is never picked up.
    """
    models = os.path.join(checkpoint_root(spark), "issuelens", "models")
    key = _model_key(spark, root, vocab_size)
    for name in fs.child_dirs(spark, models):
        if name.startswith(key + "-") and fs.is_committed(spark, f"{models}/{name}/metrics"):
            return f"{models}/{name}/model"
    attempt = f"{models}/{key}-{os.urandom(6).hex()}"
    fitted, split = train(spark, root, vocab_size)
    try:
        CL.save(fitted.pipeline, f"{attempt}/model")
        # Stored, since the metrics read the predictions several times.
        scored = stored(_score_labelled(fitted.pipeline, split.where(F.col("split") == "train")), "scored-training-rows")
        EV.training_metrics(scored).coalesce(1).write.mode("errorifexists").json(f"{attempt}/metrics")
    finally:
        split.unpersist()
    return f"{attempt}/model"


def _score_labelled(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions for model rows (issue_id, text, language, duration_class)."""
    return CL.predict(model, rows, ["issue_id", "duration_class"])


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the fitted model: (duration_class, position, coefficient); -1 is the intercept."""
    model = CL.load(trained_model(spark, root))
    lr = [s for s in model.stages if isinstance(s, CL.LogisticRegressionModel)][0]
    return CL.coefficients_long(spark, lr)


def predict_class(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Most probable class for every request, valid or not, by a saved model or one trained on the issue table."""
    model = CL.load(model_path or trained_model(spark, root))
    return CL.predict(model, _request_docs(spark, root), ["request_id"]).select("request_id", "predicted_class")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    model = CL.load(trained_model(spark, root))
    test = split_frame(spark, root).where(F.col("split") == "test")
    return EV.classification_report(_score_labelled(model, test))


def training_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the model on its own training rows, as recorded beside the saved model."""
    path = trained_model(spark, root)
    metrics = spark.read.schema(
        "accuracy double, precision double, recall double, f1 double, log_loss double, roc_auc double"
    ).json(path.rsplit("/", 1)[0] + "/metrics")
    return metrics


def train_resolution_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Per-class hold-out report (classes 1-5) of the saved model."""
    model = CL.load(trained_model(spark, root))
    test = split_frame(spark, root).where(F.col("split") == "test")
    return EV.per_class(_score_labelled(model, test)).select(
        F.col("cls").alias("duration_class"), "support", "precision", "recall", "f1"
    )


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted model before saving and after loading it back from its path."""
    fitted, split = train(spark, root)
    path = f"{new_workspace(spark, 'model')}/model"
    CL.save(fitted.pipeline, path)
    loaded = CL.load(path)
    docs = _request_docs(spark, root)
    before = CL.predict(fitted.pipeline, docs, ["request_id"]).select(
        "request_id", F.col("predicted_class").alias("class_before")
    )
    after = CL.predict(loaded, docs, ["request_id"]).select(
        "request_id", F.col("predicted_class").alias("class_after")
    )
    split.unpersist()
    return before.join(after, "request_id")


# ---------------------------------------------------------------- scoring


def score_requests(model: PipelineModel, requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``keep`` columns, valid, predicted_class and label; invalid requests get nulls.

    One pass: every request goes through the pipeline (a stateless
    transformation, so it also runs on a streaming DataFrame) and the class is
    kept only where the request has both a title and a body.
    """
    kept = F.struct(*keep).alias("_kept")
    docs = requests.select(kept, is_valid().alias("valid"), issue_text("title", "body").alias("text"), "language")
    scored = model.transform(docs)
    cls = F.when(F.col("valid"), F.col("predicted_class"))
    return scored.select(
        "_kept.*",
        "valid",
        cls.alias("predicted_class"),
        F.when(F.col("valid"), class_label(F.col("predicted_class"))).alias("label"),
    )


def score_issues(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the model saved at ``model_path``, or one trained on the issue table."""
    model = CL.load(model_path or trained_model(spark, root))
    return score_requests(model, _requests(spark, root))


LABELLED_ONLY_SQL = "SELECT * FROM issue_store WHERE duration_class IS NOT NULL"

TRAINING_FRAME_SQL = """
SELECT issue_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text,
       coalesce(language, 'unknown') AS language, duration_class
FROM issue_store WHERE duration_class IS NOT NULL
"""

VALID_REQUESTS_SQL = """
SELECT request_id, coalesce(length(title) > 0 AND length(body) > 0, false) AS valid FROM score_requests
"""

LANGUAGE_ONE_HOT_SQL = """
SELECT request_id,
       [CASE WHEN language = 'Python' THEN 1.0 ELSE 0.0 END, CASE WHEN language = 'Java' THEN 1.0 ELSE 0.0 END,
        CASE WHEN language = 'JavaScript' THEN 1.0 ELSE 0.0 END, CASE WHEN language = 'C++' THEN 1.0 ELSE 0.0 END,
        CASE WHEN language = 'Ruby' THEN 1.0 ELSE 0.0 END, CASE WHEN language = 'Go' THEN 1.0 ELSE 0.0 END,
        CASE WHEN language = 'PHP' THEN 1.0 ELSE 0.0 END, CASE WHEN language = 'Other' THEN 1.0 ELSE 0.0 END
       ]::DOUBLE[] AS one_hot
FROM score_requests
"""

CLASS_LABELS_SQL = """
SELECT DISTINCT duration_class,
       CASE duration_class WHEN 1 THEN '0 jour (Très rapide)' WHEN 2 THEN '1-2 jours (Rapide)'
            WHEN 3 THEN '3-5 jours (Moyenne)' WHEN 4 THEN '6-8 jours (Lente)' WHEN 5 THEN '9+ jours (Très lente)'
            ELSE 'Inconnu' END AS label
FROM issue_store
"""

TOKENIZE_SQL = r"""
SELECT issue_id, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\p{L}\p{N}_]{2,}') AS tokens
FROM issue_store
"""

VOCABULARY_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc,
                  regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\p{L}\p{N}_]{2,}') AS t
           FROM issue_store WHERE duration_class IS NOT NULL),
occ AS (SELECT doc, unnest(t) AS term FROM d),
c AS (SELECT term, count(*) AS total_count, count(DISTINCT doc) AS doc_count FROM occ GROUP BY term),
top AS (SELECT * FROM c ORDER BY total_count DESC, term COLLATE "C" ASC LIMIT 5000)
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_index, total_count, doc_count
FROM top
"""

TFIDF_SQL = rf"""
WITH v AS ({VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM issue_store WHERE duration_class IS NOT NULL),
r AS (SELECT request_id,
             regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\p{{L}}\p{{N}}_]{{2,}}') AS t
      FROM score_requests),
tf AS (SELECT request_id, term, count(*) AS tf FROM (SELECT request_id, unnest(t) AS term FROM r) GROUP BY request_id, term),
raw AS (SELECT tf.request_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + v.doc_count)) + 1) AS w
        FROM tf JOIN v USING (term), n)
SELECT request_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS weight FROM raw
"""

CLASS_BALANCE_SQL = r"""
WITH c AS (SELECT duration_class, count(*) AS n FROM issue_store WHERE duration_class IS NOT NULL GROUP BY duration_class),
t AS (SELECT *, sum(n) OVER () AS total FROM c),
q AS (SELECT *, (total * 1 + 5 - 1) // 5 AS test_n FROM t),
b AS (SELECT *, (test_n * n) // total AS base, (test_n * n) % total AS rem FROM q),
r AS (SELECT *, test_n - sum(base) OVER () AS lft, row_number() OVER (ORDER BY rem DESC, duration_class ASC) AS rk FROM b),
s AS (SELECT duration_class, n, base + CASE WHEN rk <= lft THEN 1 ELSE 0 END AS test FROM r),
parts AS (
  SELECT 'full' AS split, duration_class, n FROM s
  UNION ALL SELECT 'test', duration_class, test FROM s WHERE test > 0
  UNION ALL SELECT 'train', duration_class, n - test FROM s WHERE n - test > 0)
SELECT split, duration_class, n, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct FROM parts
"""

ASSEMBLE_FEATURES_SQL = rf"""
WITH v AS ({VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM issue_store WHERE duration_class IS NOT NULL),
nv AS (SELECT count(*) AS nv FROM v),
r AS (SELECT request_id, language,
             regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\p{{L}}\p{{N}}_]{{2,}}') AS t
      FROM score_requests),
tf AS (SELECT request_id, term, count(*) AS tf FROM (SELECT request_id, unnest(t) AS term FROM r) GROUP BY request_id, term),
raw AS (SELECT tf.request_id, v.term_index, tf.tf * (ln((1 + n.n) / (1 + v.doc_count)) + 1) AS w
        FROM tf JOIN v USING (term), n),
langs AS (SELECT * FROM (VALUES ('Python', 0), ('Java', 1), ('JavaScript', 2), ('C++', 3), ('Ruby', 4), ('Go', 5),
                                ('PHP', 6), ('Other', 7)) t(language, k))
SELECT request_id, CAST(term_index AS INTEGER) AS position,
       w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS value FROM raw
UNION ALL
SELECT r.request_id, CAST(nv.nv + langs.k AS INTEGER), 1.0 FROM r JOIN langs USING (language), nv
"""
