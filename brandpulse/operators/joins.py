"""Equi-joins that stay balanced when one key holds a large share of the rows.

A forum megathread can hold a third of all comments, so joining comments to
posts on the thread key would put that third into one task. Reports avoid it by
counting per thread first and joining the small result. Where every row must be
joined, the other side is stored first: adaptive execution splits a partition
only if both sides are shuffled for the join, and a side that was just grouped by
the key isn't. For the same reason nothing should group the result by the key.
Without adaptive skew handling the hot keys are found exactly (a count
per key, aggregated partially on every task, keeping at most ``max_hot`` keys
above ``min_share`` of the rows), their rows of the other side are broadcast
after a size check, and the remaining keys are joined as usual. No row is
dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import scratch_location
from brandpulse.sources.sinks import save_table

MAX_HOT_KEYS = 64
MIN_HOT_SHARE = 0.01
MAX_BROADCAST_ROWS = 1_000_000


def _skew_join_enabled(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def hot_keys(df: DataFrame, key: str, max_hot: int = MAX_HOT_KEYS,
             min_share: float = MIN_HOT_SHARE) -> list:
    """Keys holding more than ``min_share`` of the rows, at most ``max_hot`` of them."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    top = counts.where(F.col("n") > F.lit(min_share * total)).orderBy(F.desc("n")).limit(max_hot)
    return [r[key] for r in top.collect()]


def skew_safe_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                   force_split: bool = False) -> DataFrame:
    """``big.join(other, key, how)`` that keeps hot keys of ``big`` off a single task.

    ``how`` is ``inner`` or ``left_semi``. ``force_split`` applies the hot-key
    split even when adaptive skew handling is on.
    """
    if not force_split and _skew_join_enabled(big):
        return big.join(save_table(other, scratch_location(big.sparkSession, "join_side")), key, how)
    hot = hot_keys(big, key)
    if not hot:
        return big.join(other, key, how)
    is_hot = F.col(key).isin(hot)
    other_hot = other.where(is_hot)
    if other_hot.limit(MAX_BROADCAST_ROWS + 1).count() > MAX_BROADCAST_ROWS:
        return big.join(other, key, how)
    hot_part = big.where(is_hot).join(F.broadcast(other_hot), key, how)
    rest = big.where(~is_hot | F.col(key).isNull()).join(other.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
