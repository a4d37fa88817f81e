"""Sentiment reports over scored mentions.

Every report aggregates first (a partial aggregate on each map task, then one
shuffle of the small per-group counts), and only then applies windows, which
therefore run over one row per group rather than one row per mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sentiment_by_product(scored: DataFrame, product: str = "product",
                         prediction: str = "prediction") -> DataFrame:
    """Mentions per product and class, and each class's share of the product."""
    counts = scored.groupBy(product, prediction).agg(F.count(F.lit(1)).alias("mentions"))
    return with_shares(counts, product, "mentions")


def with_shares(counts: DataFrame, group: str | list[str], count: str) -> DataFrame:
    """Add ``share``: each row's ``count`` over the total of its ``group``."""
    total = F.sum(count).over(Window.partitionBy(group))
    return counts.withColumn("share", F.col(count) / total)


def sentiment_by_day(scored: DataFrame) -> DataFrame:
    """Mentions and summed votes per product, day and class."""
    return (scored.groupBy("product", "day", "prediction")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.sum(F.col("score").cast("bigint")).alias("score_sum")))


def _daily_negative(scored: DataFrame, negative: str) -> DataFrame:
    return (scored.groupBy("product", "day")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.count(F.when(F.col("prediction") == negative, 1)).alias("negative"))
            .withColumn("day_num", F.unix_date("day")))


def rolling_sentiment(scored: DataFrame, days: int = 7, negative: str = "Negative") -> DataFrame:
    """Mentions and negative mentions over the ``days`` calendar days ending on
    each day the product was mentioned; days without mentions count as zero."""
    daily = _daily_negative(scored, negative)
    w = Window.partitionBy("product").orderBy("day_num").rangeBetween(-(days - 1), 0)
    return (daily.select("product", "day",
                         F.sum("mentions").over(w).alias("mentions_7d"),
                         F.sum("negative").over(w).alias("negative_7d"))
            .withColumn("negative_share_7d", F.col("negative_7d") / F.col("mentions_7d")))


def negative_share_anomalies(scored: DataFrame, baseline_days: int = 14, min_mentions: int = 10,
                             min_baseline: int = 30, jump: float = 0.25,
                             negative: str = "Negative") -> DataFrame:
    """Product days whose negative share exceeds that of the preceding
    ``baseline_days`` days (taken together) by at least ``jump``."""
    daily = _daily_negative(scored, negative)
    w = Window.partitionBy("product").orderBy("day_num").rangeBetween(-baseline_days, -1)
    base = daily.select("product", "day", "mentions",
                        (F.col("negative") / F.col("mentions")).alias("negative_share"),
                        F.coalesce(F.sum("mentions").over(w), F.lit(0)).alias("baseline_mentions"),
                        F.coalesce(F.sum("negative").over(w), F.lit(0)).alias("baseline_negative"))
    base = base.withColumn("baseline_share",
                           F.try_divide(F.col("baseline_negative"), F.col("baseline_mentions")))
    return (base.where((F.col("mentions") >= min_mentions)
                       & (F.col("baseline_mentions") >= min_baseline)
                       & (F.col("negative_share") - F.col("baseline_share") >= jump))
            .select("product", "day", "mentions", "negative_share", "baseline_mentions",
                    "baseline_share"))
