"""Current state of a crawl log: the latest fetch of every item.

The crawlers fetch the same post or comment again over time, sometimes weeks
late, and sometimes store the same fetch twice. Reducing the log keeps, per
key, the row with the greatest fetch time. It is written as a grouped
aggregate of ``max(struct(fetched_at, ...))``, which Spark computes partially
on every map task before the shuffle (sort-based, as the buffer is a struct,
so it spills instead of running out of memory); a key fetched many times, or a
key that holds a large share of the log, never gathers all its rows in one task.
Callers select only the columns they need first, since a struct hides its
fields from column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | list[str], order: str = "fetched_at",
              extra: dict | None = None) -> DataFrame:
    """One row per ``key`` with all columns of its row of greatest ``order``.

    Rows equal in key and order are copies, so which of them wins does not
    matter; the struct ordering still makes the choice deterministic.
    ``extra`` adds aggregate columns computed over all rows of the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    latest = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("__latest")
    aggs = [latest] + [v.alias(k) for k, v in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("__latest")[c].alias(c) for c in df.columns
                                       if c not in keys]
    return out.select(*cols, *[F.col(k) for k in (extra or {})])


def latest_posts(posts: DataFrame) -> DataFrame:
    """The latest fetch of each post."""
    return latest_by(posts, "post_id")


def latest_comments(comments: DataFrame) -> DataFrame:
    """The latest fetch of each comment, however late it arrived."""
    return latest_by(comments, "comment_id")


def post_snapshots(posts: DataFrame) -> DataFrame:
    """Current posts with how often and since when each was fetched."""
    return latest_by(posts, "post_id", extra={"first_fetched_at": F.min("fetched_at"),
                                              "fetches": F.count(F.lit(1))})


def comment_snapshots(comments: DataFrame) -> DataFrame:
    """Current comments with how often each was fetched."""
    return latest_by(comments, "comment_id", extra={"fetches": F.count(F.lit(1))})
