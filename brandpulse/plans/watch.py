"""The whole watch of a product: collect its mentions, publish, score, store and report.

Scoring reads the messages back from the topic, as the production consumer does, and
reports only on those that the same run has published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.text import normalized_product
from brandpulse.operators import cards as card_ops
from brandpulse.operators import collection, reports
from brandpulse.operators.messages import FORUM_COLUMNS, TWEET_COLUMNS, score_forum_records, score_tweet_records
from brandpulse.operators.scoring import add_prediction
from brandpulse.plans import forum
from brandpulse.plans.topics import fixed_model
from brandpulse.session import scratch_location
from brandpulse.sources.pages import parse_cards
from brandpulse.sources.sinks import save_table, store_records
from brandpulse.sources.tables import read_table
from brandpulse.sources.topics import KEY_COLUMNS, REDDITS, TWEETS, send, to_message


def watch_request_report(spark: SparkSession, base: str) -> DataFrame:
    """How people feel about the product of every watch request, from its forum mentions."""
    mentions = forum.forum_mentions(spark, base).select(
        "request_id", to_message("product", "text", "author", "score", "created").alias("value"))
    sent = send(save_table(mentions, scratch_location(spark, "watch_messages")), REDDITS, ["request_id"])
    model = fixed_model(spark, base)
    scored = save_table(score_forum_records(sent, model, [*KEY_COLUMNS, "request_id"]),
                        scratch_location(spark, "watch_scored"))
    store_records(scored.select(*FORUM_COLUMNS, "request_id"), f"watched_forum-{model.fingerprint}", base)
    counts = scored.groupBy("request_id", "product", "prediction").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum(F.col("score").cast("bigint")).alias("score_sum"))
    return reports.with_shares(counts, "request_id", "mentions").select(
        "request_id", "product", "prediction", "mentions", "share", "score_sum")


def search_pages(pages: DataFrame) -> DataFrame:
    """``page_id, product`` of the pages that show a search; the product is what was searched for."""
    query = F.try_url_decode(F.try_parse_url("url", F.lit("QUERY"), F.lit("q")))
    found = pages.where(F.try_parse_url("url", F.lit("PATH")) == "/search")
    return found.select("page_id", normalized_product(query).alias("product")).where(F.col("product").isNotNull())


def tweet_search_report(spark: SparkSession, base: str) -> DataFrame:
    """How people feel about every product searched for, from the tweets that its search pages show."""
    pages = read_table(spark, base, "timeline_pages")
    searches = search_pages(pages)
    cards = parse_cards(pages.join(searches, "page_id", "left_semi")).join(searches, "page_id")
    tweets = card_ops.collect_tweets(cards, within=("product",)).withColumn("text", F.col("content"))
    messages = save_table(tweets.select(to_message("product", "text").alias("value")),
                          scratch_location(spark, "search_messages"))
    model = fixed_model(spark, base)
    scored = save_table(score_tweet_records(send(messages, TWEETS, []), model), scratch_location(spark, "search_scored"))
    store_records(scored.select(*TWEET_COLUMNS), f"searched_tweets-{model.fingerprint}", base)
    counts = scored.groupBy("product", "prediction").agg(F.count(F.lit(1)).alias("tweets"))
    return reports.with_shares(counts, "product", "tweets")


def unanswered_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Negative comments in the threads about a watched product that nobody has replied to.

    Threads are all posts that a request's search finds. Any comment whose parent is the
    complaint answers it, wherever it is filed.
    """
    entries = collection.request_entries(read_table(spark, base, "watch_requests", spread_out=False))
    posts = forum.current_posts(spark, base, ["community", "title", "score", "created_utc", "author"])
    threads = collection.keyword_matches(entries, posts).select("request_id", "post_id").distinct()
    threads = collection.broadcast_if_small(save_table(threads, scratch_location(spark, "watched_threads")))
    comments = forum.current_comments(spark, base, ["post_id", "body", "author", "score", "created_utc"])
    watched = comments.join(threads, "post_id")
    negative = add_prediction(watched, fixed_model(spark, base), "body", "forum").where(F.col("prediction") == "Negative")
    parents = forum.current_comments(spark, base, ["parent_id"]).where(F.col("parent_id").startswith("t1_"))
    answered = parents.select(F.substring("parent_id", 4, 1 << 30).alias("comment_id")).distinct()
    return negative.join(answered, "comment_id", "left_anti").select(
        "request_id", "comment_id", "post_id", "author", "body", "score", "created_utc")
