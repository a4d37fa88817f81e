"""Groups of texts that are about the same thing, found by their words."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Word counts are vectors of this many places; rare words may share one.
PLACES = 1 << 16
MAX_ITER = 60
ATTEMPTS = 5


def _counts(words: str) -> HashingTF:
    return HashingTF(inputCol=words, outputCol="features", numFeatures=PLACES)


def fit_issues(texts: DataFrame, words: str, issues: int) -> KMeansModel | None:
    """Spherical k-means over the word counts of ``texts``; None if none has a word.

    Different texts are weighted by their number of copies and put in a fixed order, so that
    reruns agree. Starting points that leave an issue empty, or give one more than half of
    the texts, are replaced up to ``ATTEMPTS`` times.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.array_sort(words).alias(words)
    rows = texts.where(F.size(words) > 0).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("copies")) \
        .repartition(parts, words).sortWithinPartitions(words)
    rows = _counts(words).transform(rows).select("features", "copies").persist()
    try:
        if rows.isEmpty():
            return None
        for seed in range(ATTEMPTS):
            model = KMeans(k=issues, distanceMeasure="cosine", weightCol="copies", maxIter=MAX_ITER, tol=1e-6,
                           seed=seed).fit(rows)
            sizes = [r.n for r in model.transform(rows).groupBy("prediction").agg(F.sum("copies").alias("n")).collect()]
            if len(sizes) == issues and max(sizes) <= sum(sizes) / 2:
                break
        return model
    finally:
        rows.unpersist()


def add_issue(texts: DataFrame, words: str, model: KMeansModel | None) -> DataFrame:
    """``texts`` with ``issue``; null for those without words."""
    if model is None:
        return texts.withColumn("issue", F.lit(None).cast("int"))
    found = model.transform(_counts(words).transform(texts))
    return found.withColumn("issue", F.when(F.size(words) > 0, F.col("prediction"))).select(*texts.columns, "issue")


def typical_terms(texts: DataFrame, words: str, n: int = 10) -> DataFrame:
    """``issue, terms``: the words that set each issue's texts apart from all others, most typical first."""
    # The null term stands for the text itself, so sizes come from the same count.
    grouped = texts.where("issue is not null")
    each = grouped.select(
        "issue", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(words))).alias("term"))
    counts = each.groupBy("issue", "term").agg(F.count(F.lit(1)).alias("n"))
    size = F.max(F.when(F.col("term").isNull(), F.col("n"))).over(Window.partitionBy("issue"))
    everywhere = F.sum("n").over(Window.partitionBy("term"))
    lift = (F.col("n") / size) / (everywhere / F.lit(max(grouped.count(), 1)))
    scored = counts.select("issue", "term", (F.col("n") * F.log(lift)).alias("weight"))
    first = Window.partitionBy("issue").orderBy(F.desc("weight"), "term")
    top = scored.where("term is not null").withColumn("place", F.row_number().over(first)).where(F.col("place") <= n)
    return top.groupBy("issue").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("t")) \
        .select("issue", F.col("t.term").alias("terms"))
