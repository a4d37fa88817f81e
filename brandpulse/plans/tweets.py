"""Jobs over the stored timeline pages (``timeline_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.counts import display_count
from brandpulse.functions.text import utc_day
from brandpulse.operators import cards as card_ops
from brandpulse.operators.scoring import add_prediction
from brandpulse.plans.topics import fixed_model
from brandpulse.session import scratch_location
from brandpulse.sources import files
from brandpulse.sources.pages import parse_cards, parse_page_items, parse_profiles
from brandpulse.sources.sinks import save_table
from brandpulse.sources.tables import read_table
from brandpulse.sources.topics import TWEETS, publish, to_message, topic_target

SELECTORS = ("user:@techguru", "hashtag:nimbus", "query:nimbus x2")
TOP_K = 5
# Tweets a timeline collection aims for per selector.
TWEET_QUOTA = 50


def _cards(spark: SparkSession, base: str) -> DataFrame:
    return parse_cards(read_table(spark, base, "timeline_pages"))


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return parse_profiles(read_table(spark, base, "timeline_pages"))


def _tweets(spark: SparkSession, base: str) -> DataFrame:
    return card_ops.collect_tweets(_cards(spark, base))


def split_cards(spark: SparkSession, base: str) -> DataFrame:
    """Every tweet card of every page, with whether it has a time and how many text blocks."""
    return _cards(spark, base).select("page_id", "position", "has_time", "text_blocks")


def card_identity(spark: SparkSession, base: str) -> DataFrame:
    """Who posted each card and when."""
    return _cards(spark, base).select("page_id", "position", "user", "handle", "date_time",
                                      "verified", "profile_img")


def card_content(spark: SparkSession, base: str) -> DataFrame:
    """Each card's tweet text from its first text block."""
    return _cards(spark, base).select("page_id", "position", "content")


def card_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Each card's reply, repost, like and view counts as displayed."""
    return _cards(spark, base).select("page_id", "position", "reply_cnt", "retweet_cnt",
                                      "like_cnt", "analytics_cnt")


def card_engagement_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Displayed engagement counts as 64-bit numbers."""
    return _cards(spark, base).select(
        "page_id", "position", display_count("reply_cnt").alias("replies"),
        display_count("retweet_cnt").alias("retweets"), display_count("like_cnt").alias("likes"),
        display_count("analytics_cnt").alias("views"))


def card_entities(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags, mentions and escaped emoji of each card."""
    return _cards(spark, base).select("page_id", "position", "tags", "mentions", "emojis")


def card_permalink(spark: SparkSession, base: str) -> DataFrame:
    """Each card's absolute permanent link and tweet id."""
    return _cards(spark, base).select("page_id", "position", "tweet_link", "tweet_id")


def extract_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Author hover cards: handle, user id, following and follower counts."""
    return _profiles(spark, base).select("page_id", "position", "handle", "user_id",
                                         "following_cnt", "followers_cnt")


def valid_card_filter(spark: SparkSession, base: str) -> DataFrame:
    """Whether each card is a usable tweet, and the first failing check if not."""
    return card_ops.validity(_cards(spark, base)).select("page_id", "position", "kept", "reason")


def dedup_cards(spark: SparkSession, base: str) -> DataFrame:
    """The first sighting of every tweet across all pages, with its sighting count."""
    return card_ops.first_sightings(_cards(spark, base)).select(
        "page_id", "position", "tweet_id", "sightings")


def collect_timeline_tweets(spark: SparkSession, base: str) -> DataFrame:
    """The tweet table: valid cards, each tweet once; stored."""
    tweets = _tweets(spark, base).select(*card_ops.TWEET_COLUMNS)
    return save_table(tweets, scratch_location(spark, "tweets"))


def _cards_and_profiles(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return parse_page_items(read_table(spark, base, "timeline_pages"))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    cards, profiles = _cards_and_profiles(spark, base)
    return card_ops.enrich_authors(card_ops.collect_tweets(cards), profiles)


def author_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Collected tweets with their author's latest profile; tweets without one are dropped."""
    enriched = _enriched(spark, base)
    return enriched.select("page_id", "position", "handle", "tweet_id", "user_id",
                           "following_cnt", "followers_cnt")


def timeline_select(spark: SparkSession, base: str, selectors=SELECTORS) -> DataFrame:
    """Collected tweets chosen by author handle, by hashtag and by search query."""
    tweets = _tweets(spark, base)
    parts = [card_ops.select_timeline(tweets, s) for s in selectors]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("selector", "tweet_id", "page_id", "position", "handle", "content")


def timeline_top_k(spark: SparkSession, base: str, n: int = TOP_K) -> DataFrame:
    """Per author, the latest and the most-liked tweets."""
    return card_ops.top_per_author(_tweets(spark, base), n)


def hashtag_trends(spark: SparkSession, base: str) -> DataFrame:
    """Tweets per UTC day and normalized hashtag."""
    tweets = _tweets(spark, base)
    ts = card_ops.tweet_time("date_time")
    tagged = tweets.select(utc_day(F.unix_micros(ts) / F.lit(1_000_000)).alias("day"),
                           F.explode(F.array_distinct(F.transform("tags", card_ops.strip_hashes)))
                           .alias("tag"))
    return tagged.where(F.col("day").isNotNull()).groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("tweets"))


def engagement_by_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Likes and reposts of collected tweets per predicted sentiment."""
    tweets = add_prediction(_tweets(spark, base), fixed_model(spark, base), "content", "tweet")
    t = tweets.select("prediction", display_count("like_cnt").alias("likes"),
                      display_count("retweet_cnt").alias("retweets"))
    return t.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.coalesce(F.sum("likes"), F.lit(0).cast("bigint")).alias("total_likes"),
        F.coalesce(F.sum("retweets"), F.lit(0).cast("bigint")).alias("total_retweets"),
        F.try_divide(F.sum("likes").cast("double"), F.count("likes")).alias("avg_likes"))


def author_tweet_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per handle: tweets collected, verified badge, activity span and total likes."""
    tweets = _tweets(spark, base)
    return tweets.groupBy("handle").agg(
        F.count(F.lit(1)).alias("tweets"), F.bool_or("verified").alias("verified"),
        F.min(card_ops.tweet_time("date_time")).alias("first_seen"),
        F.max(card_ops.tweet_time("date_time")).alias("last_seen"),
        F.coalesce(F.sum(display_count("like_cnt")), F.lit(0).cast("bigint")).alias("total_likes"))


def publish_timeline_tweets(spark: SparkSession, base: str, product: str | None = None) -> DataFrame:
    """Collected tweets as {product, text} messages appended to the tweets topic."""
    tweets = _tweets(spark, base).withColumn("product", F.lit(product).cast("string")) \
        .withColumn("text", F.col("content"))
    messages = tweets.select("tweet_id", "page_id", "position", F.lit(TWEETS).alias("topic"),
                             to_message("product", "text").alias("value"))
    stored = save_table(messages, scratch_location(spark, "tweet_messages"))
    publish(stored, topic=TWEETS, **topic_target(spark, TWEETS))
    return stored


def tweet_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The tweet table with author details exported as a headered CSV and read back."""
    enriched = _enriched(spark, base)
    return files.tweet_csv_export(enriched, scratch_location(spark, "tweet_csv"), details=True)


def timeline_collection_status(spark: SparkSession, base: str, selectors=SELECTORS,
                               quota: int = TWEET_QUOTA) -> DataFrame:
    """Per timeline selector: tweets collected and whether the quota was reached.

    Every selector gets a row, also one that matched nothing.
    """
    wanted = spark.createDataFrame([(s,) for s in selectors], "selector string")
    counts = timeline_select(spark, base, selectors).groupBy("selector").agg(
        F.count(F.lit(1)).alias("tweets"))
    return wanted.join(counts, "selector", "left").select(
        "selector", F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"),
        (F.coalesce("tweets", F.lit(0)) >= quota).alias("reached_quota"),
        F.lit(quota).alias("quota"))
