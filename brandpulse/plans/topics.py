"""Jobs over the message log (``topic_records``) and the fixed weight table.

Each job takes the session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_tweet, normalized_product, parse_day, utc_day
from brandpulse.operators import reports
from brandpulse.operators.messages import (
    FORUM_COLUMNS, TWEET_COLUMNS, score_forum_records, score_tweet_records, scored_forum_days,
    scored_mentions)
from brandpulse.operators.scoring import LinearModel, StoredModel, add_prediction, load_weights, tokens_expr
from brandpulse.session import brokers, scratch_location, table_location
from brandpulse.sources.sinks import append_new_records, merge_records, store_records
from brandpulse.sources.tables import read_table, table_path
from brandpulse.sources.topics import (
    KEY_COLUMNS, REDDITS, TWEETS, decode_forum, decode_tweets, json_fields, json_string,
    message_errors, payload_text, read_topic)

LOOKUP_PRODUCT = "Nimbus X2"


def fixed_model(spark: SparkSession, base: str) -> LinearModel | StoredModel:
    """The fixed scoring model stored as ``sentiment_weights``."""
    return load_weights(read_table(spark, base, "sentiment_weights", spread_out=False))


def topic_records(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    """All messages so far: of the live topics if the session names brokers, else of the stored log."""
    if brokers(spark):
        return read_topic(spark, brokers(spark), topic, "kafka")
    return read_topic(spark, table_path(base, "topic_records"), topic)


def decode_tweet_messages(spark: SparkSession, base: str) -> DataFrame:
    """Tweets-topic payloads decoded to product and text; every record kept."""
    return decode_tweets(topic_records(spark, base, TWEETS))


def decode_forum_messages(spark: SparkSession, base: str) -> DataFrame:
    """Reddits-topic payloads decoded to the five forum fields; every record kept."""
    return decode_forum(topic_records(spark, base, REDDITS))


def clean_tweet_text(spark: SparkSession, base: str) -> DataFrame:
    """Decoded tweet texts cleaned with the tweet profile."""
    decoded = decode_tweets(topic_records(spark, base, TWEETS))
    return decoded.select(*KEY_COLUMNS, clean_tweet("text").alias("clean_text"))


def score_tweet_topic(spark: SparkSession, base: str) -> DataFrame:
    """Score the tweets topic with the fixed model and store the result.

    The store is keyed by (topic, partition, offset): a rerun over the same
    offsets appends nothing. Every model has a store of its own.
    """
    model = fixed_model(spark, base)
    scored = score_tweet_records(topic_records(spark, base, TWEETS), model)
    stored = store_records(scored.select(*TWEET_COLUMNS), f"scored_tweets-{model.fingerprint}", base)
    return stored.select(*TWEET_COLUMNS)


def score_forum_topic(spark: SparkSession, base: str) -> DataFrame:
    """Score the reddits topic with the fixed model, keeping the original fields, and store it."""
    model = fixed_model(spark, base)
    scored = score_forum_records(topic_records(spark, base, REDDITS), model)
    stored = store_records(scored.select(*FORUM_COLUMNS), f"scored_forum-{model.fingerprint}", base)
    return stored.select(*FORUM_COLUMNS)


def product_sentiment_report(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per product and sentiment class with each class's share of the product."""
    mentions = scored_mentions(topic_records(spark, base), fixed_model(spark, base))
    return reports.sentiment_by_product(mentions).select("product", "prediction", "mentions", "share")


def daily_sentiment_report(spark: SparkSession, base: str) -> DataFrame:
    """Forum mentions and summed votes per product, day and class."""
    daily = scored_forum_days(topic_records(spark, base, REDDITS), fixed_model(spark, base))
    return reports.sentiment_by_day(daily).select("product", "day", "prediction", "mentions",
                                                  "score_sum")


def product_lookup(spark: SparkSession, base: str, product: str = LOOKUP_PRODUCT) -> DataFrame:
    """Scored mentions of one product from both topics, matched ignoring case and spaces."""
    records = topic_records(spark, base)
    model = fixed_model(spark, base)
    tweets = score_tweet_records(records, model).select(
        *KEY_COLUMNS, "product", "text", F.lit(None).cast("string").alias("author"),
        F.lit(None).cast("int").alias("score"), F.lit(None).cast("string").alias("created"),
        "prediction")
    forum = score_forum_records(records, model).select(*FORUM_COLUMNS)
    wanted = normalized_product(F.lit(product))
    return tweets.unionByName(forum).where(normalized_product("product") == wanted)


def predict_sentiment_margins(spark: SparkSession, base: str) -> DataFrame:
    """Per-class margins, softmax probabilities and the winning class per forum message."""
    scored = score_forum_records(topic_records(spark, base, REDDITS), fixed_model(spark, base),
                                 with_margins=True)
    return scored.select(*KEY_COLUMNS, "margins", "probabilities", "prediction_index", "prediction")


def count_vectorize(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each fixed-model vocabulary term per forum message."""
    model = fixed_model(spark, base)
    decoded = decode_forum(topic_records(spark, base, REDDITS))
    return model.term_counts(decoded, KEY_COLUMNS, tokens_expr("text", "forum"))


def validate_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages a consumer cannot use, with the reason, stored in a quarantine table."""
    rejected = message_errors(topic_records(spark, base))
    return append_new_records(rejected, table_location(spark, "quarantine", base)).select(
        *KEY_COLUMNS, "reason", "value_text")


def recover_misread_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Tweets whose text is under another key than ``text``, found, scored and stored.

    The live collector names it ``tweet``, some producers ``Text``. A rerun stores none twice.
    """
    named = json_fields(["id", "user", "product", "text", "tweet"])
    records = topic_records(spark, base, TWEETS).select(*KEY_COLUMNS, named.alias("m"), json_fields(["Text"]).alias("other"))
    strings = records.select(*KEY_COLUMNS, *(json_string(F.col("m")[f]).alias(n) for f, n in (
        ("id", "tweet_id"), ("user", "user"), ("product", "product"), ("text", "read"), ("tweet", "tweet"))),
        json_string(F.col("other.Text")).alias("other"))
    # An array of one text or none: a filter would be moved to the scan and parse every payload again.
    found = F.when(F.col("read").isNull(), F.array_compact(F.array(F.coalesce("tweet", "other"))))
    missed = strings.select(*KEY_COLUMNS, "tweet_id", "user", "product", F.explode(found).alias("text"))
    model = fixed_model(spark, base)
    scored = add_prediction(missed.withColumn("text", clean_tweet("text")), model, "text", "tweet")
    columns = [*KEY_COLUMNS, "tweet_id", "user", "product", "text", "prediction"]
    return store_records(scored.select(*columns), f"recovered_tweets-{model.fingerprint}", base).select(*columns)


def duplicate_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Payloads sent more than once to a topic, with their count and first sighting."""
    records = topic_records(spark, base).where(F.col("value").isNotNull())
    groups = (records.groupBy("topic", "value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
                   F.max("timestamp").alias("last_timestamp"))
              .where(F.col("copies") >= 2))
    return groups.select("topic", payload_text("value").alias("value_text"), "copies",
                         F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset"),
                         F.col("first.timestamp").alias("first_timestamp"), "last_timestamp")


def rolling_sentiment_7d(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day rolling forum mention volume and negative share per product."""
    daily = scored_forum_days(topic_records(spark, base, REDDITS), fixed_model(spark, base))
    return reports.rolling_sentiment(daily, days=7)


def sentiment_anomaly_days(spark: SparkSession, base: str) -> DataFrame:
    """Product days whose negative share jumps above the preceding two weeks."""
    daily = scored_forum_days(topic_records(spark, base, REDDITS), fixed_model(spark, base))
    return reports.negative_share_anomalies(daily)


def approx_distinct_authors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct forum authors per product and day."""
    decoded = decode_forum(topic_records(spark, base, REDDITS))
    rows = decoded.select(normalized_product("product").alias("product"),
                          parse_day("created").alias("day"), "author")
    rows = rows.where(F.col("product").isNotNull() & F.col("day").isNotNull()
                      & F.col("author").isNotNull() & (F.col("author") != "N/A"))
    return rows.groupBy("product", "day").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("authors_estimate"))


def upsert_scored_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Merge three overlapping load batches of scored forum messages into one table.

    Batches: offsets below each partition's median, offsets at or above it,
    then the whole topic again. Offsets run from 0 without gaps, so a
    partition's median is the midpoint of its smallest and largest offset,
    computed with a two-value aggregate rather than a sort.
    """
    records = topic_records(spark, base, REDDITS)
    medians = records.groupBy("topic", "partition").agg(
        ((F.min("offset") + F.max("offset")) / 2).alias("median"))
    # One row per topic partition: the count is the topic's partition count.
    marked = records.join(F.broadcast(medians), ["topic", "partition"])
    model = fixed_model(spark, base)
    batches = [marked.where(F.col("offset") < F.col("median")),
               marked.where(F.col("offset") >= F.col("median")),
               records]
    table = scratch_location(spark, "upsert_scored_mentions")
    merged = None
    for batch in batches:
        scored = score_forum_records(batch.select(*records.columns), model).select(*FORUM_COLUMNS)
        merged = merge_records(scored, table)
    return merged.select(*FORUM_COLUMNS)


def product_share_of_voice(spark: SparkSession, base: str) -> DataFrame:
    """Each product's share of all mentions per UTC day of producer time, with its
    negative share; both topics, blank products left out."""
    mentions = scored_mentions(topic_records(spark, base), fixed_model(spark, base), ["timestamp"])
    daily = mentions.select(utc_day(F.unix_micros("timestamp") / F.lit(1_000_000)).alias("day"),
                            "product", "prediction") \
        .groupBy("day", "product").agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count(F.when(F.col("prediction") == "Negative", 1)).alias("negative"))
    shared = reports.with_shares(daily, "day", "mentions")
    return shared.select("day", "product", "mentions", F.col("share").alias("share_of_voice"),
                         (F.col("negative") / F.col("mentions")).alias("negative_share"))


def product_mention_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Per product and UTC day of producer time: mentions, the previous calendar
    day's mentions (0 when none) and the change, to flag sudden bursts."""
    mentions = scored_mentions(topic_records(spark, base), fixed_model(spark, base), ["timestamp"])
    daily = mentions.select(utc_day(F.unix_micros("timestamp") / F.lit(1_000_000)).alias("day"),
                            "product").groupBy("product", "day").agg(F.count(F.lit(1)).alias("mentions")) \
        .withColumn("day_num", F.unix_date("day"))
    previous = Window.partitionBy("product").orderBy("day_num").rangeBetween(-1, -1)
    prior = F.coalesce(F.sum("mentions").over(previous), F.lit(0)).cast("bigint")
    return daily.select("product", "day", "mentions", prior.alias("previous_mentions")) \
        .withColumn("change", F.col("mentions") - F.col("previous_mentions")) \
        .withColumn("growth", F.try_divide(F.col("change").cast("double"), F.col("previous_mentions")))
