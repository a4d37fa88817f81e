"""Forum mention collection for product watch requests.

A watch request names a keyword, the communities to search (in order; none
means ``gadgets``), a per-community post limit and the end of a 30-day window.
For each community entry the collector takes the best-scored matching posts of
the window, drops irrelevant titles, and gathers every relevant comment of the
surviving posts, at any depth.

Requests are a small configuration table; their community entries are
broadcast only after their count is checked. Posts and comments are scanned
once and reduced to their latest fetch; the top-k per entry uses a row-number
filter with a literal bound so Spark applies a per-task group limit before the
shuffle, and the surviving posts (bounded by the summed post limits) are
broadcast to the comment scan, which therefore never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.text import UNICODE_SPACE, is_relevant, utc_day_string
from brandpulse.session import checkpoint_root

DEFAULT_COMMUNITY = "gadgets"
DEFAULT_POST_LIMIT = 10
WINDOW_DAYS = 30
# Community entries and kept posts are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 1_000_000


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode space, not only ' ')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows (checked)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def request_entries(requests: DataFrame) -> DataFrame:
    """One row per community entry of every request with a non-blank keyword.

    Columns: request_id, position (1-based), entry, keyword (as typed),
    k (trimmed keyword), post_limit (null means 10), as_of.
    """
    communities = F.when(F.size("communities") > 0, F.col("communities")) \
        .otherwise(F.array(F.lit(DEFAULT_COMMUNITY)))
    kept = requests.withColumn("k", strip_spaces("keyword")).where(F.col("k") != "")
    return kept.select(
        "request_id", F.posexplode(communities).alias("pos0", "entry"), "keyword", "k",
        F.coalesce("post_limit", F.lit(DEFAULT_POST_LIMIT)).alias("post_limit"), "as_of") \
        .withColumn("position", (F.col("pos0") + 1).cast("int")).drop("pos0")


def keyword_matches(entries: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts (latest fetch) matching each entry: same community ignoring case,
    created within (as_of - 30 days, as_of], title containing the keyword ignoring case."""
    e = broadcast_if_small(entries.withColumn("community_key", F.lower("entry")))
    p = posts.select("post_id", "title", "score", "created_utc", "author",
                     F.lower("community").alias("community_key"))
    as_of = F.unix_micros(F.col("as_of")) / F.lit(1_000_000.0)
    window_start = as_of - F.lit(WINDOW_DAYS * 86400.0)
    return (p.join(e, "community_key")
            .where((F.col("created_utc") > window_start) & (F.col("created_utc") <= as_of)
                   & F.lower("title").contains(F.lower("k"))))


def limit_per_entry(matches: DataFrame, max_limit: int) -> DataFrame:
    """The first ``post_limit`` matches per entry by score descending, then post_id."""
    w = Window.partitionBy("request_id", "position").orderBy(F.desc("score"), "post_id")
    ranked = matches.withColumn("rank", F.row_number().over(w))
    # The literal bound lets Spark cut each group to max_limit rows on the map side.
    return ranked.where(F.col("rank") <= max_limit).where(F.col("rank") <= F.col("post_limit"))


def collect_mentions(requests: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Forum mentions per request entry: kept posts and their relevant comments.

    ``posts`` and ``comments`` are latest fetches. Columns: request_id,
    position, community, kind, item_id, post_id, product, text, author, score,
    created.
    """
    entries = request_entries(requests)
    max_limit = entries.agg(F.max("post_limit")).first()[0] or 0
    top = limit_per_entry(keyword_matches(entries, posts), max_limit)
    # The kept posts (at most the summed post limits) feed both the post rows and
    # the comment lookup; checkpointing them computes the ranking once.
    checkpoint_root(requests.sparkSession)
    kept = top.where(is_relevant("title")).checkpoint(eager=True)
    kept_posts = kept.select(
        "request_id", "position", F.col("entry").alias("community"), F.lit("post").alias("kind"),
        F.col("post_id").alias("item_id"), "post_id", F.col("keyword").alias("product"),
        F.col("title").alias("text"), F.coalesce("author", F.lit("N/A")).alias("author"),
        "score", utc_day_string("created_utc").alias("created"))
    threads = broadcast_if_small(kept.select("request_id", "position", "entry", "keyword", "post_id"))
    found = (comments.where(is_relevant("body"))
             .select("comment_id", "post_id", "body", "author", "score", "created_utc")
             .join(threads, "post_id"))
    kept_comments = found.select(
        "request_id", "position", F.col("entry").alias("community"), F.lit("comment").alias("kind"),
        F.col("comment_id").alias("item_id"), "post_id", F.col("keyword").alias("product"),
        F.col("body").alias("text"), F.coalesce("author", F.lit("N/A")).alias("author"),
        "score", utc_day_string("created_utc").alias("created"))
    return kept_posts.unionByName(kept_comments)


def running_counts(requests: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions sent per entry of every non-blank request and the running total
    over entries in the order given; entries without mentions report 0."""
    entries = request_entries(requests).select("request_id", "position", F.col("entry").alias("community"))
    sent = mentions.groupBy("request_id", "position").agg(F.count(F.lit(1)).alias("sent"))
    w = (Window.partitionBy("request_id").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (entries.join(sent, ["request_id", "position"], "left")
            .withColumn("sent", F.coalesce("sent", F.lit(0)).cast("bigint"))
            .withColumn("cumulative", F.sum("sent").over(w).cast("bigint"))
            .select("request_id", "position", "community", "sent", "cumulative"))


def collection_status(requests: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per request: rejected (blank keyword), empty (no mention) or ok, with counts."""
    counts = mentions.groupBy("request_id").agg(
        F.count(F.when(F.col("kind") == "post", 1)).alias("posts"),
        F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"))
    blank = strip_spaces("keyword") == ""
    out = requests.select("request_id", blank.alias("blank")).join(counts, "request_id", "left")
    posts = F.coalesce("posts", F.lit(0)).cast("bigint")
    comments_n = F.coalesce("comments", F.lit(0)).cast("bigint")
    status = (F.when(F.col("blank"), F.lit("rejected"))
              .when(posts + comments_n == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return out.select("request_id", status.alias("status"), posts.alias("posts"),
                      comments_n.alias("comments"), (posts + comments_n).alias("mentions"))


def top_posts_per_community(posts: DataFrame, limit: int = DEFAULT_POST_LIMIT) -> DataFrame:
    """The ``limit`` best-scored posts of each (lower-cased) community."""
    p = posts.withColumn("community", F.lower("community"))
    w = Window.partitionBy("community").orderBy(F.desc("score"), "post_id")
    return (p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("community", F.col("rank").cast("int").alias("rank"), "post_id", "title", "score"))
