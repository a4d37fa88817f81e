"""Jobs over the forum crawl logs (``forum_posts``, ``forum_comments``) and
the watch requests (``watch_requests``).

The crawl logs hold one row per fetch; every job first reduces them to the
latest fetch of each post or comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.stopwords import MODEL_STOP_WORDS
from brandpulse.functions.text import clean_forum, is_relevant, utc_day, utc_day_string
from brandpulse.operators import activity, collection, reports, snapshots, threads
from brandpulse.operators.scoring import add_prediction
from brandpulse.plans import topics
from brandpulse.plans.topics import fixed_model
from brandpulse.session import scratch_location, table_location
from brandpulse.sources.files import forum_csv_roundtrip
from brandpulse.sources.sinks import save_table, upsert_current
from brandpulse.sources.tables import read_table
from brandpulse.sources.topics import REDDITS, publish, to_message, topic_target

CLASS_COLUMNS = ["Negative", "Positive", "Neutral", "Irrelevant"]


POST_COLUMNS = ["community", "title", "selftext", "author", "score", "created_utc"]
COMMENT_COLUMNS = ["post_id", "parent_id", "body", "author", "score", "created_utc"]


def current_posts(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Latest fetch of every post with only ``columns``, so unread text is never scanned."""
    cols = ["post_id", "fetched_at"] + [c for c in (columns or POST_COLUMNS) if c != "post_id"]
    return snapshots.latest_posts(read_table(spark, base, "forum_posts").select(*cols))


def current_comments(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Latest fetch of every comment with only ``columns``."""
    cols = ["comment_id", "fetched_at"] + [c for c in (columns or COMMENT_COLUMNS) if c != "comment_id"]
    return snapshots.latest_comments(read_table(spark, base, "forum_comments").select(*cols))


def _with_community(spark: SparkSession, base: str, per_thread: DataFrame) -> DataFrame:
    """Rows counted per ``post_id`` with the lower-cased community of the post's latest fetch.

    Counting comes first, so a thread with a large share of all comments is a few rows here.
    """
    posts = current_posts(spark, base, ["community"]).select("post_id", F.lower("community").alias("community"))
    return per_thread.join(posts, "post_id")


def _of_crawled_posts(spark: SparkSession, base: str, per_thread: DataFrame) -> DataFrame:
    """Rows counted per ``post_id`` whose post was crawled."""
    return per_thread.join(current_posts(spark, base, ["post_id"]).select("post_id"), "post_id", "left_semi")


def latest_post_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The current row of every post, with fetch count and first fetch time, kept in one lasting table."""
    snap = snapshots.post_snapshots(read_table(spark, base, "forum_posts"))
    cols = ["post_id", "community", "title", "selftext", "author", "score", "created_utc",
            "fetched_at", "first_fetched_at", "fetches"]
    return upsert_current(snap.select(*cols), table_location(spark, "current_posts", base), "post_id")


def latest_comment_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The current row of every comment, late fetches included, with fetch count, in one lasting table."""
    snap = snapshots.comment_snapshots(read_table(spark, base, "forum_comments"))
    cols = ["comment_id", "post_id", "parent_id", "body", "author", "score", "created_utc",
            "fetched_at", "fetches"]
    return upsert_current(snap.select(*cols), table_location(spark, "current_comments", base), "comment_id")


def forum_utc_days(spark: SparkSession, base: str) -> DataFrame:
    """UTC creation day of every post and comment, independent of the session zone."""
    posts = current_posts(spark, base, ["created_utc"]).select(
        F.lit("post").alias("kind"), F.col("post_id").alias("item_id"),
                                       utc_day_string("created_utc").alias("created"))
    comments = current_comments(spark, base, ["created_utc"]).select(F.lit("comment").alias("kind"),
                                             F.col("comment_id").alias("item_id"),
                                             utc_day_string("created_utc").alias("created"))
    return posts.unionByName(comments)


def relevance_filter(spark: SparkSession, base: str) -> DataFrame:
    """Whether the collector would keep each comment (no link, emoji, GIF or deletion)."""
    return current_comments(spark, base, ["body"]).select("comment_id", is_relevant("body").alias("relevant"))


def clean_forum_text(spark: SparkSession, base: str) -> DataFrame:
    """Comment bodies cleaned with the forum profile, per stored fetch."""
    fetches = read_table(spark, base, "forum_comments").dropDuplicates(["comment_id", "fetched_at"])
    return fetches.select("comment_id", "fetched_at", clean_forum("body").alias("clean_text"))


def thread_expand(spark: SparkSession, base: str) -> DataFrame:
    """Every comment whose post was crawled, with the post's community and title."""
    return threads.thread_expand(current_comments(spark, base, ["post_id", "body", "author", "score"]),
                                 current_posts(spark, base, ["community", "title"]))


def top_posts_per_community(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """The highest-scored posts of each community over the whole crawl."""
    return collection.top_posts_per_community(current_posts(spark, base, ["community", "title", "score"]), limit)


def keyword_search_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts each watch request's search returns per community entry, before limits."""
    entries = collection.request_entries(read_table(spark, base, "watch_requests", spread_out=False))
    matches = collection.keyword_matches(entries, current_posts(spark, base, ["community", "title", "score",
                                                                       "created_utc", "author"]))
    return matches.select("request_id", "position", "post_id", "title", "score", "created_utc")


def forum_mentions(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, "watch_requests", spread_out=False)
    posts = current_posts(spark, base, ["community", "title", "score", "created_utc", "author"])
    comments = current_comments(spark, base, ["post_id", "body", "author", "score", "created_utc"])
    return collection.collect_mentions(requests, posts, comments)


def collect_forum_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Forum mentions of every watch request's product, written as a mentions table."""
    return save_table(forum_mentions(spark, base), scratch_location(spark, "forum_mentions"))


def running_ingest_count(spark: SparkSession, base: str) -> DataFrame:
    """Mentions sent per community entry and the running total per request."""
    requests = read_table(spark, base, "watch_requests", spread_out=False)
    return collection.running_counts(requests, forum_mentions(spark, base))


def collection_status(spark: SparkSession, base: str) -> DataFrame:
    """Per request: rejected, empty or ok, with post, comment and mention counts."""
    requests = read_table(spark, base, "watch_requests", spread_out=False)
    return collection.collection_status(requests, forum_mentions(spark, base))


def publish_forum_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Collected mentions as keyless JSON messages appended to the reddits topic."""
    mentions = forum_mentions(spark, base)
    messages = mentions.select(
        "request_id", "position", "item_id", F.lit(REDDITS).alias("topic"),
        to_message("product", "text", "author", "score", "created").alias("value"))
    stored = save_table(messages, scratch_location(spark, "forum_messages"))
    publish(stored, topic=REDDITS, **topic_target(spark, REDDITS))
    return stored


def forum_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """One headered CSV folder per request with mentions; returns the rows read back."""
    return forum_csv_roundtrip(forum_mentions(spark, base), scratch_location(spark, "forum_csv"))


def community_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Predicted sentiment of all posts and comments per community, with shares."""
    model = fixed_model(spark, base)
    titles = current_posts(spark, base, ["community", "title"]).select(F.lower("community").alias("community"), "title")
    comments = add_prediction(current_comments(spark, base, ["post_id", "body"]), model, "body", "forum")
    counts = [add_prediction(titles, model, "title", "forum").groupBy("community", "prediction")
              .agg(F.count(F.lit(1)).alias("items")),
              _with_community(spark, base, comments.groupBy("post_id", "prediction")
                              .agg(F.count(F.lit(1)).alias("items"))).select("community", "prediction", "items")]
    items = counts[0].unionByName(counts[1]).groupBy("community", "prediction").agg(F.sum("items").alias("items"))
    return reports.with_shares(items, "community", "items")


def thread_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled thread, its comments' split across sentiment classes."""
    scored = add_prediction(current_comments(spark, base, ["post_id", "body"]), fixed_model(spark, base), "body", "forum")
    return _of_crawled_posts(spark, base, _class_counts(scored, "post_id"))


def _class_counts(scored: DataFrame, *keys: str) -> DataFrame:
    """Comments per key in all and in each class, and positive less negative ones."""
    counts = [F.count(F.when(F.col("prediction") == c, 1)).alias(c.lower()) for c in CLASS_COLUMNS]
    return (scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("comments"), *counts)
            .withColumn("net", F.col("positive") - F.col("negative")))


def author_activity(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """The most active commenters per community with comment count and total score."""
    per_thread = (current_comments(spark, base, ["post_id", "author", "score"]).where(F.col("author").isNotNull())
                  .groupBy("post_id", "author")
                  .agg(F.count(F.lit(1)).alias("comments"), F.sum(F.col("score").cast("bigint")).alias("total_score")))
    return activity.top_authors(_with_community(spark, base, per_thread), limit)


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """Per comment author, comments written and the replies they drew at any depth, to
    rank the voices that drive discussions."""
    return threads.author_influence(current_comments(spark, base, ["parent_id", "author"]))


def author_activity_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each author's comments grouped into sessions split by 30 minutes of silence."""
    comments = current_comments(spark, base, ["author", "created_utc"]).where(F.col("author").isNotNull())
    return activity.activity_sessions(comments)


def comment_thread_depth(spark: SparkSession, base: str) -> DataFrame:
    """Depth and root post of every comment, orphans flagged."""
    return threads.resolve_depth(current_comments(spark, base, ["post_id", "parent_id"]), keep=("post_id",)) \
        .select("comment_id", "post_id", "root_post_id", "depth", "orphan")


def comment_subtree_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Direct replies and replies at any depth of every comment."""
    return threads.subtree_sizes(current_comments(spark, base, ["parent_id"]).select("comment_id", "parent_id"))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of comment scores per community.

    Comments are counted per thread and score first. Each quantile is then the first
    score whose running count reaches its rank, which is exact; null scores have none.
    """
    per_thread = (current_comments(spark, base, ["post_id", "score"]).groupBy("post_id", "score")
                  .agg(F.count(F.lit(1)).alias("n")))
    scores = _with_community(spark, base, per_thread).groupBy("community", "score").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("community")
    scored = F.when(F.col("score").isNotNull(), F.col("n"))
    ranked = (scores.withColumn("upto", F.sum(scored).over(own.orderBy("score")))
              .withColumn("scored", F.sum(scored).over(own)))
    return ranked.groupBy("community").agg(
        F.sum("n").alias("comments"),
        *(F.min(F.when(F.col("upto") >= F.ceil(F.col("scored") * F.lit(q)), F.col("score"))).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))))


def approx_top_terms(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The most used words across all comments (forum profile, stop words removed).

    Counts are exact, so they meet any approximation bound: a partial count
    per task, one shuffle of distinct terms, and a bounded top-n selection.
    """
    stop = sorted({w.lower() for w in MODEL_STOP_WORDS} | {""})
    tokens = F.split(clean_forum("body"), " ", -1)
    terms = current_comments(spark, base, ["body"]).select(F.explode(tokens).alias("term")) \
        .where(~F.col("term").isin(stop))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.desc("estimate"), "term").limit(n)


def author_sentiment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per comment author: comments and the share predicted as each class, to spot
    accounts that are consistently negative or off-topic."""
    comments = current_comments(spark, base, ["author", "body"]).where(F.col("author").isNotNull())
    scored = add_prediction(comments, fixed_model(spark, base), "body", "forum")
    shares = [(F.count(F.when(F.col("prediction") == c, 1)) / F.count(F.lit(1))).alias(
        f"{c.lower()}_share") for c in CLASS_COLUMNS]
    return scored.groupBy("author").agg(F.count(F.lit(1)).alias("comments"), *shares)


def thread_sentiment_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled thread and UTC day of comment creation, how the new comments
    split across classes, to follow a thread's mood over time."""
    comments = current_comments(spark, base, ["post_id", "body", "created_utc"]).withColumn("day", utc_day("created_utc"))
    scored = add_prediction(comments, fixed_model(spark, base), "body", "forum")
    return _of_crawled_posts(spark, base, _class_counts(scored, "post_id", "day"))


def cross_community_authors(spark: SparkSession, base: str, min_communities: int = 2) -> DataFrame:
    """Comment authors active in at least ``min_communities`` communities, with
    their comment count and the communities, to find cross-community advocates."""
    per_thread = (current_comments(spark, base, ["post_id", "author"]).where(F.col("author").isNotNull())
                  .groupBy("post_id", "author").agg(F.count(F.lit(1)).alias("comments")))
    per_author = _with_community(spark, base, per_thread).groupBy("author").agg(
        F.sum("comments").alias("comments"),
        F.array_sort(F.collect_set("community")).alias("community_list"))
    return per_author.withColumn("communities", F.size("community_list").cast("bigint")) \
        .where(F.col("communities") >= min_communities) \
        .select("author", "communities", "comments", "community_list")


def _words(text) -> "F.Column":
    """Lower-case words (letters and digits), so 'Nimbus-X2!' reads as ['nimbus', 'x2']."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _product_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct product names of the message log as lower-case words, with the first word."""
    mentions = topics.scored_mentions(topics.topic_records(spark, base), topics.fixed_model(spark, base))
    names = mentions.select(F.array_join(_words(F.col("product")), " ").alias("name")).distinct() \
        .where(F.col("name") != "").withColumn("word", F.substring_index("name", " ", 1))
    return collection.broadcast_if_small(names)


def _name_mentions(rows: DataFrame, keys: list[str], text: str, names: DataFrame) -> DataFrame:
    """(keys, product) for every product name, of any length, that occurs in ``text`` as whole words."""
    words = rows.where(F.col(text).isNotNull()).select(*keys, _words(F.col(text)).alias("w"))
    # Joined before the words are told apart, or it would be done again for every word.
    whole_texts = words.select(*keys, "w", F.concat(F.lit(" "), F.array_join("w", " "), F.lit(" ")).alias("all_words"))
    starts = whole_texts.select(*keys, "all_words", F.explode(F.array_distinct("w")).alias("word"))
    whole = F.contains("all_words", F.concat(F.lit(" "), F.col("name"), F.lit(" ")))
    return starts.join(names, "word").where(whole).select(*keys, F.col("name").alias("product")).distinct()


def comment_product_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Which products each comment (latest fetch) names, matched as whole words ignoring
    case and punctuation; product names come from the message log.

    A comment's different words are joined with the first words of the names; the
    rest of a name is compared only where its first word occurs, so no comment
    is tested against every name and a name may have any number of words.
    """
    comments = current_comments(spark, base, ["post_id", "body"])
    return _name_mentions(comments, ["comment_id", "post_id"], "body", _product_names(spark, base))


def thread_brand_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled thread, the products its title and comments name: in how many of
    the thread's items (title or comment) each appears, and its share of all such
    product mentions in the thread."""
    names = _product_names(spark, base)
    titles = _name_mentions(current_posts(spark, base, ["title"]), ["post_id"], "title", names)
    comments = _name_mentions(current_comments(spark, base, ["post_id", "body"]), ["comment_id", "post_id"], "body", names)
    in_comments = comments.groupBy("post_id", "product").agg(F.count(F.lit(1)).alias("items"))
    counts = (_of_crawled_posts(spark, base, in_comments).unionByName(titles.withColumn("items", F.lit(1)))
              .groupBy("post_id", "product").agg(F.sum("items").alias("items")))
    return reports.with_shares(counts, "post_id", "items")


def brand_sentiment_by_thread(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled thread and product named in its comments, how the comments naming
    that product split across sentiment classes, to tell praise of one brand from
    complaints about another in the same discussion."""
    scored = add_prediction(current_comments(spark, base, ["post_id", "body"]), fixed_model(spark, base), "body", "forum")
    named = _name_mentions(scored, ["comment_id", "post_id", "prediction"], "body", _product_names(spark, base))
    return _of_crawled_posts(spark, base, _class_counts(named, "post_id", "product"))
