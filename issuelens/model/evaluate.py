"""Evaluation of class predictions: per-class report, weighted metrics, log loss, ROC AUC.

Everything is computed from grouped counts (a confusion table has at most
classes^2 rows), so no step collects predictions. The one-vs-one ROC AUC is
exact: for each ordered class pair it counts, for every positive score, the
negatives scored lower, via prefix sums over score buckets (small table)
plus a rank inside each bucket, rather than sorting all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.constants import CLASSES

SCORE_BUCKETS = 4096
EPS = 1e-15


def confusion(pred: DataFrame, label: str = "duration_class", prediction: str = "predicted_class") -> DataFrame:
    return pred.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))


def per_class(pred: DataFrame, classes=CLASSES, label: str = "duration_class", prediction: str = "predicted_class") -> DataFrame:
    """(cls, support, precision, recall, f1, tp) for every listed class; 0/0 counts as 0.

    One aggregation of the confusion table (at most classes^2 cells) crossed
    with the listed classes: both sides are bounded by the number of classes.
    """
    spark = pred.sparkSession
    cm = confusion(pred, label, prediction)
    cls = spark.createDataFrame([(c,) for c in classes], "cls int")
    y, p, n, c = F.col("y"), F.col("p"), F.col("n"), F.col("cls")
    t = (
        cls.crossJoin(F.broadcast(cm))
        .groupBy("cls")
        .agg(
            F.sum(F.when(y == c, n).otherwise(0)).alias("support"),
            F.sum(F.when(p == c, n).otherwise(0)).alias("predicted"),
            F.sum(F.when((y == c) & (p == c), n).otherwise(0)).alias("tp"),
        )
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return t.select(
        "cls",
        F.col("support").cast("long").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.col("tp").cast("long").alias("tp"),
    )


def classification_report(pred: DataFrame, classes=CLASSES, label: str = "duration_class") -> DataFrame:
    """Rows '1'..'5', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1, support."""
    pc = per_class(pred, classes, label).persist()
    total = F.sum("support")
    summary = pc.agg(
        total.alias("total"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
    )
    rows = pc.select(F.col("cls").cast("string").alias("row"), "precision", "recall", "f1", "support")
    null = F.lit(None).cast("double")
    acc = summary.select(
        F.lit("accuracy").alias("row"),
        null.alias("precision"),
        null.alias("recall"),
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")), F.lit(0.0)).alias("f1"),
        F.col("total").cast("long").alias("support"),
    )
    macro = summary.select(
        F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
        F.col("mf").alias("f1"), F.col("total").cast("long").alias("support"),
    )
    weighted = summary.select(
        F.lit("weighted avg").alias("row"),
        F.coalesce("wp", F.lit(0.0)).alias("precision"),
        F.coalesce("wr", F.lit(0.0)).alias("recall"),
        F.coalesce("wf", F.lit(0.0)).alias("f1"),
        F.col("total").cast("long").alias("support"),
    )
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def ovo_auc(scored: DataFrame, classes=CLASSES, label: str = "duration_class", prob: str = "probability", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row: prevalence-weighted mean over class pairs of the one-vs-one ROC AUC.

    For a pair (a, b) the AUC is the mean of AUC(a vs b, scored by P(a)) and
    AUC(b vs a, scored by P(b)) over the rows of classes a and b; ties count
    one half. ``prob`` is an array of class probabilities in ``classes`` order.
    """
    known = range(len(classes))
    scores = F.array(*(F.struct(F.lit(c).alias("a"), F.coalesce(F.get(prob, F.lit(i)), F.lit(0.0)).alias("s")) for i, c in enumerate(classes)))
    # How many rows of each class got score ``s`` for class ``a``: every row is read, scored and shuffled once per class.
    pts = (
        scored.select(F.col(label).alias("y"), F.inline(scores))
        .groupBy("a", "s")
        .agg(*(F.count_if(F.col("y") == c).alias(f"n{i}") for i, c in enumerate(classes)))
        .withColumn("bk", F.least(F.floor(F.col("s") * buckets), F.lit(buckets - 1)).cast("int"))
    )
    lower = Window.partitionBy("a").orderBy("bk").rowsBetween(Window.unboundedPreceding, -1)
    bk = pts.groupBy("a", "bk").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in known))
    bk = bk.select("a", "bk", *(F.coalesce(F.sum(f"n{i}").over(lower), F.lit(0)).alias(f"before{i}") for i in known))
    inside = Window.partitionBy("a", "bk").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pts.select("*", *(F.coalesce(F.sum(f"n{i}").over(inside), F.lit(0)).alias(f"inside{i}") for i in known))
    positive = F.coalesce(*(F.when(F.col("a") == c, F.col(f"n{i}")) for i, c in enumerate(classes)))
    won = lambda i: F.col("np") * (F.col(f"before{i}") + F.col(f"inside{i}")) + 0.5 * F.col("np") * F.col(f"n{i}")
    per_class_score = (
        ranked.join(bk, ["a", "bk"])
        .withColumn("np", positive)
        .groupBy("a")
        .agg(F.sum("np").alias("n_pos"), *(F.struct(F.lit(c).alias("b"), F.sum(won(i)).alias("w"), F.sum(f"n{i}").alias("n_neg")).alias(f"of{i}") for i, c in enumerate(classes)))
    )
    per_pair = per_class_score.select("a", "n_pos", F.inline(F.array(*(f"of{i}" for i in known)))).where("a <> b")
    per_pair = per_pair.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        F.least("a", "b").alias("lo"),
        F.greatest("a", "b").alias("hi"),
        (F.col("w") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        (F.col("n_pos") + F.col("n_neg")).alias("prev"),
    )
    unordered = per_pair.groupBy("lo", "hi").agg(
        F.avg("auc").alias("auc"), F.first("prev").alias("prev"), F.count(F.lit(1)).alias("dirs")
    ).where(F.col("dirs") == 2)
    return unordered.agg(F.try_divide(F.sum(F.col("auc") * F.col("prev")), F.sum("prev")).alias("roc_auc"))


def _probability(prob: str, classes, col: str):
    """Probability of class value ``col``; 0 for a class above all that the model was trained on."""
    place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(col)).cast("int") - 1
    return F.coalesce(F.get(prob, place), F.lit(0.0))


def training_metrics(scored: DataFrame, classes=CLASSES, label: str = "duration_class", prob: str = "probability") -> DataFrame:
    """One row: accuracy, weighted precision/recall/f1, log loss and one-vs-one ROC AUC."""
    pc = per_class(scored, classes, label)
    weighted = pc.agg(
        F.try_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
    )
    p_true = _probability(prob, classes, label)
    loss = scored.agg(F.avg(-F.log(F.greatest(F.least(p_true, F.lit(1 - EPS)), F.lit(EPS)))).alias("log_loss"))
    auc = ovo_auc(scored, classes, label, prob)
    return weighted.crossJoin(loss).crossJoin(auc).select(
        F.col("accuracy").cast("double"), "precision", "recall", "f1", "log_loss", "roc_auc"
    )
