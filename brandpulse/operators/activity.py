"""Author activity: rankings and sessions over the comment log.

Sessionization splits each author's timeline into fixed time buckets first.
Within a bucket, the gap to the previous comment marks session starts; only
a bucket's first comment needs the last comment of the author's previous
busy bucket, which comes from a per-(author, bucket) summary that is tiny
compared with the comments. A very active author (say a bot holding a third
of all comments) is thereby spread over many window partitions instead of
one, and the final per-session aggregate is computed partially on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800.0
BUCKET_SECONDS = 6 * 3600.0


def top_authors(per_thread: DataFrame, limit: int = 10) -> DataFrame:
    """Per community, the ``limit`` authors with most comments (then total score, then name).

    ``per_thread`` has ``community, author, comments, total_score``, in any number of rows.
    """
    per_author = per_thread.groupBy("community", "author").agg(
        F.sum("comments").alias("comments"), F.sum("total_score").alias("total_score"))
    w = Window.partitionBy("community").orderBy(F.desc("comments"), F.desc("total_score"), "author")
    return (per_author.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("community", F.col("rank").cast("int").alias("rank"), "author", "comments",
                    "total_score"))


def activity_sessions(comments: DataFrame, gap: float = SESSION_GAP_SECONDS,
                      bucket: float = BUCKET_SECONDS) -> DataFrame:
    """Sessions of each author: a new one starts at the first comment and after any
    silence of ``gap`` seconds or more. Returns author, session_start, session_end, comments."""
    c = comments.select("author", F.col("created_utc").alias("t")) \
        .withColumn("b", F.floor(F.col("t") / F.lit(bucket)))
    in_bucket = Window.partitionBy("author", "b").orderBy("t")
    c = c.withColumn("prev_t", F.lag("t").over(in_bucket))
    summary = c.groupBy("author", "b").agg(F.max("t").alias("last_t"))
    by_bucket = Window.partitionBy("author").orderBy("b")
    summary = summary.withColumn("prev_bucket_last", F.lag("last_t").over(by_bucket))
    c = c.join(summary.select("author", "b", "prev_bucket_last"), ["author", "b"])
    before = F.coalesce(F.col("prev_t"), F.col("prev_bucket_last"))
    c = c.withColumn("starts", before.isNull() | (F.col("t") - before >= F.lit(gap)))
    # Start of the session each comment belongs to, if it starts inside the bucket.
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("start_here", F.max(F.when(F.col("starts"), F.col("t"))).over(upto))
    # Sessions carried over from earlier buckets start at the last start before the bucket.
    last_start = c.groupBy("author", "b").agg(
        F.max(F.when(F.col("starts"), F.col("t"))).alias("bucket_last_start"))
    carried = last_start.withColumn(
        "carry", F.last("bucket_last_start", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    c = c.join(carried.select("author", "b", "carry"), ["author", "b"])
    c = c.withColumn("session_start", F.coalesce("start_here", "carry"))
    return c.groupBy("author", "session_start").agg(
        F.max("t").alias("session_end"), F.count(F.lit(1)).alias("comments"))
