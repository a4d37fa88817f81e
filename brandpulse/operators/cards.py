"""Operators over parsed tweet cards: validity, first sightings, author details,
timeline selectors and rankings.

First sightings and latest profiles are ``min``/``max`` of a struct ordered by
(fetch time, page, position) in a grouped aggregate that Spark computes
partially on every map task (sort-based, since the buffer is a struct, so it
spills rather than fails), so a tweet seen on very many pages is reduced before
the shuffle. Per-author rankings use a
row-number filter with a literal bound, which Spark turns into a per-task
group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.counts import display_count

TWEET_COLUMNS = ["page_id", "position", "user", "handle", "date_time", "verified", "content",
                 "reply_cnt", "retweet_cnt", "like_cnt", "analytics_cnt", "tags", "mentions",
                 "emojis", "profile_img", "tweet_link", "tweet_id", "user_id", "following_cnt",
                 "followers_cnt"]


def validity(cards: DataFrame) -> DataFrame:
    """``kept`` and the first failing check as ``reason`` (no_name, no_handle, no_time)."""
    reason = (F.when(F.col("user").isNull(), F.lit("no_name"))
              .when(F.col("handle").isNull(), F.lit("no_handle"))
              .when(F.col("date_time").isNull(), F.lit("no_time")))
    return cards.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def dedup_key(cards: DataFrame) -> Column:
    """The tweet id, or page and position when the card has no id."""
    return F.when(F.col("tweet_id") != "", F.concat(F.lit("id:"), F.col("tweet_id"))) \
        .otherwise(F.concat(F.lit("card:"), F.col("page_id").cast("string"), F.lit(":"),
                            F.col("position").cast("string")))


def first_sightings(cards: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One card per tweet: earliest page fetch, then smallest page id, then position.

    With ``within``, one for each different value of these columns. Adds
    ``sightings``, the number of cards sharing the key.
    """
    keyed = cards.withColumn("__key", dedup_key(cards))
    order = ["fetched_at", "page_id", "position"]
    rest = [c for c in cards.columns if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__first")
    grouped = keyed.groupBy("__key", *(F.col(c).alias(f"__{c}") for c in within)).agg(first, F.count(F.lit(1)).alias("sightings"))
    return grouped.select(*[F.col("__first")[c].alias(c) for c in cards.columns], "sightings")


def collect_tweets(cards: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The tweet table: valid cards, each tweet once (``within`` as in ``first_sightings``), without author details."""
    valid = validity(cards).where(F.col("kept")).drop("kept", "reason")
    tweets = first_sightings(valid, within)
    return tweets.select(
        *within,
        *[c for c in TWEET_COLUMNS if c not in ("user_id", "following_cnt", "followers_cnt")],
        "fetched_at",
        F.lit(None).cast("string").alias("user_id"), F.lit("0").alias("following_cnt"),
        F.lit("0").alias("followers_cnt"))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per handle, the profile from the latest page fetch, then largest page id and position."""
    latest = F.max(F.struct("fetched_at", "page_id", "position", "user_id", "following_cnt",
                            "followers_cnt")).alias("p")
    return profiles.where(F.col("handle").isNotNull()).groupBy("handle").agg(latest).select(
        "handle", "p.user_id", "p.following_cnt", "p.followers_cnt")


def enrich_authors(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tweets with their author's profile; tweets whose handle has none are dropped."""
    base = tweets.drop("user_id", "following_cnt", "followers_cnt")
    return base.join(latest_profiles(profiles), "handle")


def strip_hashes(tag: Column) -> Column:
    return F.lower(F.regexp_replace(tag, "#", ""))


def select_timeline(tweets: DataFrame, selector: str) -> DataFrame:
    """Tweets chosen by ``user:<handle>``, ``hashtag:<tag>``, ``query:<text>`` or ``all``."""
    if selector == "all":
        return tweets.withColumn("selector", F.lit(selector))
    mode, _, value = selector.partition(":")
    if not value:
        raise ValueError(f"empty selector {selector!r}")
    if mode == "user":
        cond = F.col("handle") == F.lit(value)
    elif mode == "hashtag":
        wanted = value.replace("#", "").lower()
        cond = F.exists("tags", lambda t: strip_hashes(t) == F.lit(wanted))
    elif mode == "query":
        cond = F.lower("content").contains(F.lit(value.lower()))
    else:
        raise ValueError(f"unknown selector {selector!r}; use user:, hashtag: or query:")
    return tweets.where(cond).withColumn("selector", F.lit(selector))


def tweet_time(date_time: Column | str) -> Column:
    """An ISO-8601 instant as a timestamp (null when unreadable)."""
    c = F.col(date_time) if isinstance(date_time, str) else date_time
    return c.try_cast("timestamp")


def timeline(tweets: DataFrame, selector: str = "all", tab: str = "latest",
             n: int | None = 50) -> DataFrame:
    """One timeline as its tab shows it: the selected tweets, newest first
    (``latest``) or most liked first (``top``), ties by tweet id, the first ``n``
    of them (``None`` keeps all). A bounded ``n`` is a top-k, not a full sort."""
    if tab not in ("latest", "top"):
        raise ValueError(f"unknown tab {tab!r}; use 'latest' or 'top'")
    chosen = select_timeline(tweets, selector)
    if tab == "latest":
        order = [F.desc_nulls_last(tweet_time("date_time")), F.col("tweet_id")]
    else:
        order = [F.desc(F.coalesce(display_count("like_cnt"), F.lit(0).cast("bigint"))), F.col("tweet_id")]
    ranked = chosen.orderBy(*order)
    return ranked if n is None else ranked.limit(n)


def top_per_author(tweets: DataFrame, n: int) -> DataFrame:
    """Per handle, the ``n`` latest tweets (tab 'latest') and the ``n`` most liked ('top')."""
    t = tweets.withColumn("likes", F.coalesce(display_count("like_cnt"), F.lit(0).cast("bigint"))) \
        .withColumn("ts", tweet_time("date_time"))
    latest_w = Window.partitionBy("handle").orderBy(F.desc_nulls_last("ts"), "tweet_id")
    top_w = Window.partitionBy("handle").orderBy(F.desc("likes"), "tweet_id")
    cols = ["handle", "tab", F.col("rank").cast("int").alias("rank"), "tweet_id", "date_time", "likes"]
    latest = t.withColumn("rank", F.row_number().over(latest_w)).where(F.col("rank") <= n) \
        .withColumn("tab", F.lit("latest")).select(*cols)
    top = t.withColumn("rank", F.row_number().over(top_w)).where(F.col("rank") <= n) \
        .withColumn("tab", F.lit("top")).select(*cols)
    return latest.unionByName(top)
