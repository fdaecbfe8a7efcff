"""Class probabilities that match how often each class occurs.

A non-decreasing function per class maps the classifier's probability to the
share of rows that are of the class, fitted by isotonic regression on rows the
classifier has not seen. The functions are stages of the saved pipeline, which
adds columns ``calibrated_1`` to ``calibrated_5``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.model.classifier import LogisticRegressionModel
from issuelens.workspace import stored

CLASSES = range(1, 6)
BINS = 10


def calibrate(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """``model`` with calibrated probabilities, from labelled model rows that it was not trained on.

    A class above all that the model knows keeps probability 0.
    """
    known = next(s for s in model.stages if isinstance(s, LogisticRegressionModel)).numClasses
    scored = stored(model.transform(rows).select("probability", "duration_class"), "uncalibrated")
    stages = list(model.stages)
    for k in CLASSES:
        if k > known:
            stages.append(SQLTransformer(statement=f"SELECT *, 0D AS calibrated_{k} FROM __THIS__"))
            continue
        fit = IsotonicRegression(featuresCol="probability", featureIndex=k - 1, labelCol="is_class", predictionCol=f"calibrated_{k}")
        stages.append(fit.fit(scored.withColumn("is_class", (F.col("duration_class") == k).cast("double"))))
    return PipelineModel(stages=stages)


def probabilities(model: PipelineModel, rows: DataFrame, *keep: str) -> DataFrame:
    """One row per model row and class: ``keep``, duration_class, is_class, and its raw and calibrated probability."""
    before = vector_to_array("probability")
    of_class = F.array(
        *[
            F.struct(
                F.lit(k).alias("duration_class"),
                (F.col("duration_class") == k).cast("double").alias("is_class"),
                F.coalesce(F.get(before, F.lit(k - 1)), F.lit(0.0)).alias("raw"),
                F.col(f"calibrated_{k}").alias("calibrated"),
            )
            for k in CLASSES
        ]
    )
    return model.transform(rows).select(*keep, F.inline(of_class))


def reliability(scored: DataFrame, probability: str) -> DataFrame:
    """Mean probability and observed share of each class, by set of rows and tenth of the probability."""
    tenth = F.least(F.floor(F.col(probability) * BINS), F.lit(BINS - 1)).cast("int")
    return scored.groupBy("row_set", "duration_class", tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(probability).alias("mean_probability"), F.avg("is_class").alias("observed_share")
    )


def calibration_error(table: DataFrame) -> DataFrame:
    """Mean distance between probability and observed share over all rows of a reliability table."""
    distance = F.abs(F.col("mean_probability") - F.col("observed_share"))
    return table.agg((F.sum(F.col("n") * distance) / F.sum("n")).alias("error"))
