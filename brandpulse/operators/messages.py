"""Scoring of topic messages: decode, clean, predict.

Both consumers are narrow transformations of the topic records, so a batch or
a streaming source can feed them unchanged:

* tweets: ``product`` as decoded, ``text`` cleaned with the tweet profile, and
  the prediction; the stored text is the cleaned one.
* forum:  the five decoded fields with the original text, and the prediction
  made from the text cleaned with the forum profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_forum, clean_tweet, normalized_product, parse_day
from brandpulse.operators.scoring import LinearModel, add_prediction, predict_cleaned
from brandpulse.sources.topics import KEY_COLUMNS, REDDITS, TWEETS, decode_forum, decode_tweets

TWEET_COLUMNS = KEY_COLUMNS + ["product", "text", "prediction"]
FORUM_COLUMNS = KEY_COLUMNS + ["product", "text", "author", "score", "created", "prediction"]


def score_tweet_records(records: DataFrame, model: LinearModel,
                        keep: list[str] | None = None) -> DataFrame:
    """Scored tweets-topic records: key, product, cleaned text, prediction."""
    keep = keep if keep is not None else KEY_COLUMNS
    decoded = decode_tweets(records.where(F.col("topic") == TWEETS), keep)
    cleaned = decoded.withColumn("text", clean_tweet("text"))
    return add_prediction(cleaned, model, "text", "tweet").select(
        *keep, "product", "text", "prediction")


def score_forum_records(records: DataFrame, model: LinearModel, keep: list[str] | None = None,
                        with_margins: bool = False) -> DataFrame:
    """Scored reddits-topic records: key, the five fields with original text, prediction."""
    keep = keep if keep is not None else KEY_COLUMNS
    decoded = decode_forum(records.where(F.col("topic") == REDDITS), keep)
    return add_prediction(decoded, model, "text", "forum", with_margins=with_margins)


def decode_messages(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``topic`` and the decoded fields of both topics' records.

    A tweet message's fields are a subset of a forum message's, so both topics
    are decoded with the forum schema in a single pass over the log.
    """
    both = records.where(F.col("topic").isin(TWEETS, REDDITS))
    return decode_forum(both, list(dict.fromkeys(keep + ["topic"])))


def score_messages(decoded: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``cleaned``, the text cleaned with its own topic's profile, and its ``prediction``."""
    cleaned = F.when(F.col("topic") == TWEETS, clean_tweet("text")).otherwise(clean_forum("text"))
    return predict_cleaned(decoded.withColumn("cleaned", cleaned), model, F.col("cleaned"))


def scored_mentions(records: DataFrame, model: LinearModel,
                    keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Both topics scored, as ``product`` (normalized, blank dropped) and ``prediction``,
    and, if asked for, the original ``text`` and ``cleaned``, the text that was scored.
    """
    keep = keep if keep is not None else []
    decoded = decode_messages(records, keep).withColumn("product", normalized_product("product")) \
        .where(F.col("product").isNotNull())
    return score_messages(decoded, model).select(
        *keep, "product", "prediction", *(["text", "cleaned"] if with_text else []))


def scored_forum_days(records: DataFrame, model: LinearModel) -> DataFrame:
    """Scored forum mentions with a normalized product and a valid ``day``."""
    forum = score_forum_records(records, model)
    return (forum.select(normalized_product("product").alias("product"),
                         parse_day("created").alias("day"), "score", "prediction", "author")
            .where(F.col("product").isNotNull() & F.col("day").isNotNull()))
