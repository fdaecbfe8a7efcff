"""Choosing and back-testing the resolution-class model before it scores requests."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.model import calibration as CB
from issuelens.model import classifier as CL
from issuelens.model import evaluate as EV
from issuelens.model import features as FT
from issuelens.model.ordinal import fit_ordinal, ordinal_pipeline
from issuelens.model.split import stratified_split
from issuelens.plans.model import split_frame, trained_model
from issuelens.sources.tables import read_table
from issuelens.workspace import new_workspace, stored

OPTIONS = "terms_from string, unlisted string, test_rows long, accuracy double, macro_f1 double, chosen boolean"
CUT_OFF = dt.date(2024, 7, 1)


def choose_model(rows: DataFrame, location: str) -> DataFrame:
    """Train one model per pair of options, compare them on the hold-out rows and save the best.

    ``rows`` are model rows with their split. The vocabulary comes from the
    training texts or from all texts; an unlisted language gives zeros or
    counts as Other. The most accurate model, the first in order of the
    options among equals, is saved at ``location``/model, from where scoring
    can load it, and all results at ``location``/comparison.
    """
    spark = rows.sparkSession
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = (rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
        tried = []
        for terms_from, unlisted in product(("all", "train"), ("other", "zeros")):
            fitted = CL.fit_classifier(train, texts=rows if terms_from == "all" else None, fold_unlisted=unlisted == "other")
            report = EV.per_class(CL.predict(fitted.pipeline, test, ["duration_class"]))
            n, right, f1 = report.agg(F.sum("support"), F.sum("tp"), F.avg("f1")).first()
            tried.append((fitted, (terms_from, unlisted, n, right / n if n else 0.0, f1)))
        best = max(tried, key=lambda t: t[1][3])  # the first of equals
        CL.save(best[0].pipeline, f"{location}/model")
    finally:
        rows.unpersist()
    compared = spark.createDataFrame([(*row, fitted is best[0]) for fitted, row in tried], OPTIONS)
    compared.coalesce(1).write.parquet(f"{location}/comparison")
    return spark.read.schema(OPTIONS).parquet(f"{location}/comparison")


def compare_training_options(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Compare the training options on the issue table; the chosen model is saved under ``location``."""
    return choose_model(split_frame(spark, root), location or new_workspace(spark, "model-choice"))


def rows_around(spark: SparkSession, root: str, cut_off: dt.date) -> tuple[DataFrame, DataFrame]:
    """Model rows of labelled issues closed before ``cut_off``, and of those created from it on."""
    issues = read_table(spark, root, "issue_store").where("created_at is not null and closed_at is not null")
    rows = FT.training_frame(issues, keep=("created_at", "closed_at"))
    earlier = (F.col("created_at") < F.lit(cut_off)) & (F.col("closed_at") < F.lit(cut_off))
    return rows.where(earlier), rows.where(F.col("created_at") >= F.lit(cut_off))


def backtest_classifier(spark: SparkSession, root: str, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """Accuracy per month on issues created from ``cut_off`` on, of a model trained on those closed before it.

    ``baseline`` is the share that always answering the most frequent training class would get right.
    """
    train, later = rows_around(spark, root, cut_off)
    frequent = train.groupBy("duration_class").count().orderBy(F.desc("count"), "duration_class").first()
    fitted = CL.fit_classifier(train)
    tested = CL.predict(fitted.pipeline, later, ["created_at", "duration_class"])
    right = F.col("predicted_class") == F.col("duration_class")
    usual = F.col("duration_class") == frequent["duration_class"]
    return tested.groupBy(F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(right.cast("double")).alias("accuracy"),
        F.avg(usual.cast("double")).alias("baseline"),
    )


def calibrate_classifier(
    spark: SparkSession, root: str, cut_off: dt.date = CUT_OFF, location: str | None = None
) -> DataFrame:
    """Calibrate a model of the issues closed before ``cut_off``, and show how well its probabilities hold later.

    A fifth of these issues is kept out of training to calibrate on. The
    reliability table covers them and the later issues. The calibrated model is
    saved at ``location``/model and its error on later issues, before and after
    calibration, at ``location``/errors.
    """
    location = location or new_workspace(spark, "calibrated-model")
    earlier, later = rows_around(spark, root, cut_off)
    parts = stored(stratified_split(earlier), "calibration-rows")
    fitted = CL.fit_classifier(parts.where("split = 'train'").drop("split"))
    kept_out = parts.where("split = 'test'").drop("split")
    model = CB.calibrate(fitted.pipeline, kept_out)
    CL.save(model, f"{location}/model")
    sets = kept_out.withColumn("row_set", F.lit("calibration")).unionByName(later.withColumn("row_set", F.lit("test")))
    scored = stored(CB.probabilities(model, sets, "row_set"), "calibrated")
    tested = scored.where("row_set = 'test'")
    errors = [CB.calibration_error(CB.reliability(tested, of)).withColumn("of", F.lit(of)) for of in ("raw", "calibrated")]
    errors[0].unionByName(errors[1]).coalesce(1).write.json(f"{location}/errors")
    return CB.reliability(scored, "calibrated")


def train_ordinal_classifier(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Thresholds and weights of a model of the ordered classes, on the rows and features of the present classifier.

    The model is saved at ``location``/model, from where scoring can load it, and
    both models' accuracy and mean class distance on the test rows at
    ``location``/comparison.
    """
    location = location or new_workspace(spark, "ordinal-model")
    present = CL.load(trained_model(spark, root))
    stages = present.stages[: next(i for i, s in enumerate(present.stages) if isinstance(s, CL.LogisticRegressionModel))]
    split = stored(split_frame(spark, root), "model-rows")
    train = PipelineModel(stages=stages).transform(split.where("split = 'train'")).select(CL.FEATURES, "duration_class")
    classes, thresholds, weights = fit_ordinal(train)
    ordinal = ordinal_pipeline(stages, classes, thresholds, weights)
    CL.save(ordinal, f"{location}/model")
    distance = F.abs(F.col("predicted_class") - F.col("duration_class"))
    compared = [
        model.transform(split.where("split = 'test'")).agg(
            F.lit(name).alias("model"), F.avg((distance == 0).cast("double")).alias("accuracy"), F.avg(distance).alias("distance")
        )
        for name, model in (("present", present), ("ordinal", ordinal))
    ]
    compared[0].unionByName(compared[1]).coalesce(1).write.json(f"{location}/comparison")
    fitted = [("threshold", k, float(t)) for k, t in zip(classes, thresholds)]
    fitted += [("weight", i, float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(fitted, "kind string, number int, value double")
