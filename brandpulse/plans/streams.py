"""Streaming jobs over the stored message log and pages.

Each job keeps its checkpoint and sink in stable folders derived from the
input folder, so running a job again resumes where the last run stopped and
adds nothing for input already processed. The folders carry the session's
layout version, which changes whenever a job's state or output schema does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import reports
from brandpulse.operators.messages import FORUM_COLUMNS, TWEET_COLUMNS
from brandpulse.plans.topics import fixed_model
from brandpulse.session import table_location
from brandpulse.sources.pages import parse_cards
from brandpulse.sources.topics import KAFKA_SCHEMA, read_topic
from brandpulse.streaming import jobs


def _topic_source(spark: SparkSession, base: str, kafka_servers: str | None) -> DataFrame:
    """The message stream: Kafka when servers are given, else the stored log under ``base``."""
    if kafka_servers:
        return jobs.kafka_stream(spark, kafka_servers, "tweets,reddits")
    return jobs.topic_stream(spark, base)


def _stored_messages(spark: SparkSession, base: str, kafka_servers: str | None) -> DataFrame:
    """The messages of ``_topic_source`` so far, as a bounded table."""
    if kafka_servers:
        return read_topic(spark, kafka_servers, "tweets,reddits", "kafka")
    return spark.read.schema(KAFKA_SCHEMA).parquet(f"{base.rstrip('/')}/topic_records*.parquet")


def _locations(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    root = table_location(spark, f"stream-{name}", base)
    return f"{root}/sink", f"{root}/checkpoint"


def _scored_source(spark: SparkSession, base: str, kafka_servers: str | None, model) -> DataFrame:
    """Both topics' mentions as a stream of ``timestamp, product, prediction``.

    A model that can't score within a stream scores into files first, which are streamed then.
    """
    source = _topic_source(spark, base, kafka_servers)
    if model.per_row:
        return jobs.scored_products(source, model, ["timestamp"])
    sink, checkpoint = _locations(spark, f"scored_products-{model.fingerprint}", base)
    jobs.score_to_files(source, model, lambda records: jobs.scored_products(records, model, ["timestamp"]), sink, checkpoint)
    return spark.readStream.schema("timestamp timestamp, product string, prediction string").parquet(sink)


def stream_score_tweets(spark: SparkSession, base: str, kafka_servers: str | None = None) -> DataFrame:
    """Score new tweets-topic messages into a checkpointed file sink."""
    model = fixed_model(spark, base)
    sink, checkpoint = _locations(spark, f"scored_tweets-{model.fingerprint}", base)
    jobs.score_to_files(_topic_source(spark, base, kafka_servers), model,
                        lambda records: jobs.score_tweets_stream(records, model).select(*TWEET_COLUMNS), sink, checkpoint)
    return spark.read.parquet(sink).select(*TWEET_COLUMNS)


def stream_score_forum(spark: SparkSession, base: str, kafka_servers: str | None = None) -> DataFrame:
    """Score new reddits-topic messages into a file sink partitioned by created day."""
    model = fixed_model(spark, base)
    sink, checkpoint = _locations(spark, f"scored_forum-{model.fingerprint}", base)
    jobs.score_to_files(_topic_source(spark, base, kafka_servers), model,
                        lambda records: jobs.score_forum_stream(records, model).select(*FORUM_COLUMNS, "created_day"),
                        sink, checkpoint, partition_by=["created_day"])
    return spark.read.parquet(sink).select(*FORUM_COLUMNS)


def stream_sentiment_report(spark: SparkSession, base: str, kafka_servers: str | None = None) -> DataFrame:
    """Per-product sentiment totals kept up to date from the message stream."""
    model = fixed_model(spark, base)
    changelog, checkpoint = _locations(spark, f"product_totals-{model.fingerprint}", base)
    totals = jobs.product_totals(_scored_source(spark, base, kafka_servers, model))
    jobs.update_changelog(totals, changelog, checkpoint)
    current = jobs.current_values(spark.read.parquet(changelog), ["product", "prediction"])
    return reports.with_shares(current, "product", "mentions")


def windowed_sentiment_counts(spark: SparkSession, base: str, kafka_servers: str | None = None) -> DataFrame:
    """Hourly mention counts per product and class by producer time, late data included.

    A window goes to the sink once, when the watermark has closed it. Windows still
    open, the last few days, are counted from the messages themselves.
    """
    model = fixed_model(spark, base)
    sink, checkpoint = _locations(spark, f"closed_hours-{model.fingerprint}", base)
    counts = jobs.hourly_counts(_scored_source(spark, base, kafka_servers, model))
    jobs.append_to_files(counts, sink, checkpoint)
    closed = spark.read.schema(counts.schema).parquet(sink)
    # The watermark closes windows in order, so all up to the last one in the sink are there.
    until = closed.agg(F.max("window_end")).first()[0]
    recent = _stored_messages(spark, base, kafka_servers)
    if until is not None:
        recent = recent.where(F.col("timestamp") >= F.lit(until))
    return closed.unionByName(jobs.hourly_counts(jobs.scored_products(recent, model, ["timestamp"])))


def stream_message_dedup(spark: SparkSession, base: str, kafka_servers: str | None = None) -> DataFrame:
    """Topic records without copies re-sent shortly after the original, with bounded state."""
    sink, checkpoint = _locations(spark, "message_dedup", base)
    jobs.append_to_files(jobs.dedup_messages(_topic_source(spark, base, kafka_servers)), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_dedup_cards(spark: SparkSession, base: str) -> DataFrame:
    """Tweet cards of streamed pages without tweets already seen within 7 days."""
    sink, checkpoint = _locations(spark, "card_dedup", base)
    pages = jobs.file_stream(spark, base, "timeline_pages*.parquet", jobs.PAGE_SCHEMA)
    jobs.append_to_files(jobs.dedup_cards(parse_cards(pages)), sink, checkpoint)
    return spark.read.parquet(sink)
