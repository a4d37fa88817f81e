"""Classifier evaluation from a confusion matrix.

The confusion matrix is a distributed count per (true label, predicted label);
it has at most classes x classes rows, so every metric is a small aggregate
over it. Per true label l: precision = correct l / predicted l (0 when nothing
was predicted as l), recall = correct l / rows of l, F1 their harmonic mean
(0 when both are 0). Weighted metrics average over the true labels present,
weighted by their row counts; weighted recall therefore equals accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["accuracy", "weightedPrecision", "weightedRecall", "weightedF1"]


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per true label and predicted label that occur together."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 as (metric, value) rows."""
    c = confusion
    support = c.groupBy("label").agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"))
    predicted = c.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("predicted"))
    per = support.join(predicted, "label", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    per = per.select("support", "tp", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") == 0, F.lit(0.0)) \
        .otherwise(2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
    total = F.sum("support")
    agg = per.agg((F.sum("tp") / total).alias("accuracy"),
                  (F.sum(F.col("p") * F.col("support")) / total).alias("weightedPrecision"),
                  (F.sum(F.col("r") * F.col("support")) / total).alias("weightedRecall"),
                  (F.sum(f1 * F.col("support")) / total).alias("weightedF1"))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in METRICS])
    return agg.select(F.explode(pairs).alias("m")).select("m.metric", "m.value")
