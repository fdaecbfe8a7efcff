"""The resolution-class classifier as one MLlib ``PipelineModel``.

Stages: tokens and language indicators (SQL) -> term counts over the fitted
vocabulary -> idf weights -> L2 normalisation -> append indicators ->
multinomial logistic regression -> class 1-5. Saving the pipeline saves the
vectoriser, the language encoding and the classifier together; loading it
from that one path restores all three.

The fit minimises the mean log loss plus ||W||^2 / (2 C n) (intercepts
unpenalised), which is MLlib's objective with regParam = 1 / (C n),
elasticNetParam = 0 and standardization off. L-BFGS iterations are Spark
jobs over the cached training features; only coefficients (classes x
features, bounded by the vocabulary size) travel to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.constants import MAX_ITER, MODEL_LANGUAGES, REG_C, TOLERANCE, VOCAB_SIZE
from issuelens.functions.text import token_sql
from issuelens.model.features import TfidfFit, fit_tfidf

LABEL = "_label"
FEATURES = "features"


def _lang_sql(languages, fold_unlisted: bool = False) -> str:
    literals = ["'" + v.replace("'", "\\'") + "'" for v in languages]
    unlisted = f"NOT coalesce(language IN ({', '.join(literals)}), false)"
    parts = []
    for i, (name, lit) in enumerate(zip(languages, literals)):
        test = f"language <=> {lit}" + (f" OR {unlisted}" if fold_unlisted and name == "Other" else "")
        parts.append(f"CAST({test} AS DOUBLE) AS _lang_{i}")
    return ", ".join(parts)


def feature_stages(terms: list[str], idf: list[float], languages=MODEL_LANGUAGES, fold_unlisted: bool = False) -> list:
    """Stages mapping (text, language) to the assembled feature vector.

    With ``fold_unlisted``, a language that is not in the list counts as Other.
    """
    prep = SQLTransformer(
        statement=f"SELECT *, {token_sql('text')} AS _tokens, {_lang_sql(languages, fold_unlisted)} FROM __THIS__"
    )
    tf = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf")
    weight = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="_text_vec")
    # Declares the text vector's length, so assembly also works on streaming input.
    size = VectorSizeHint(inputCol="_text_vec", size=len(terms), handleInvalid="error")
    assemble = VectorAssembler(
        inputCols=["_text_vec"] + [f"_lang_{i}" for i in range(len(languages))], outputCol=FEATURES
    )
    return [prep, tf, weight, norm, size, assemble]


def final_stage() -> SQLTransformer:
    """Maps the 0-based prediction back to the resolution class 1-5."""
    return SQLTransformer(statement="SELECT *, CAST(_prediction AS INT) + 1 AS predicted_class FROM __THIS__")


@dataclass
class FittedModel:
    pipeline: PipelineModel
    fit: TfidfFit
    n_train: int

    @property
    def logistic(self) -> LogisticRegressionModel:
        return [s for s in self.pipeline.stages if isinstance(s, LogisticRegressionModel)][0]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


def logistic_regression(n_train: int, c: float = REG_C, max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol="_prediction",
        probabilityCol="probability",
        rawPredictionCol="_raw",
        family="multinomial",
        regParam=1.0 / (c * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )


def fit_classifier(
    train: DataFrame,
    vocab_size: int = VOCAB_SIZE,
    c: float = REG_C,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    texts: DataFrame | None = None,
    fold_unlisted: bool = False,
) -> FittedModel:
    """Fit vectoriser and classifier on training rows (text, language, duration_class).

    The vocabulary and its document frequencies come from ``texts`` if given.
    """
    fit = fit_tfidf(train if texts is None else texts, vocab_size)
    n_train = fit.n_docs if texts is None else train.count()
    if not n_train:
        raise ValueError("no labelled issues to train on")
    terms, idf = fit.local()
    feats = Pipeline(stages=feature_stages(terms, idf, fold_unlisted=fold_unlisted)).fit(train)
    labelled = feats.transform(train.withColumn(LABEL, (F.col("duration_class") - 1).cast("double")))
    labelled = labelled.select(FEATURES, LABEL).persist()
    try:
        lr = logistic_regression(n_train, c, max_iter, tol).fit(labelled)
    finally:
        labelled.unpersist()
    model = PipelineModel(stages=list(feats.stages) + [lr, final_stage()])
    return FittedModel(model, fit, n_train)


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus predicted_class and the class probabilities as an array."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(df)
    return out.select(*keep, "predicted_class", vector_to_array("probability").alias("probability"))


def coefficients_long(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(duration_class, position, coefficient); position -1 holds the intercept."""
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = []
    for k in range(w.shape[0]):
        rows.append((k + 1, -1, float(b[k])))
        rows.extend((k + 1, j, float(w[k, j])) for j in range(w.shape[1]))
    return spark.createDataFrame(rows, "duration_class int, position int, coefficient double")


def save(model: PipelineModel, path: str) -> None:
    """Save vectoriser, language encoding and classifier together under ``path``."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
