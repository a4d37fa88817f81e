"""Streams fed in pieces, with a restart between them, end equal to the batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brandpulse.plans import streams, topics
from brandpulse.plans.topics import fixed_model
from compare import spark_rows


@pytest.fixture()
def feed(sf001, tmp_path):
    """A folder with the weights and the topic log cut into three files by offset."""
    pq.write_table(pq.read_table(os.path.join(sf001, "sentiment_weights.parquet")),
                   tmp_path / "sentiment_weights.parquet")
    log = pq.read_table(os.path.join(sf001, "topic_records.parquet")).to_pandas()
    # Cut every topic partition where its producer time first passes a cut time, as a
    # consumer reading all partitions side by side would receive the log.
    times = log["timestamp"].sort_values()
    cut_times = [times.iloc[len(times) // 3], times.iloc[2 * len(times) // 3]]
    part_of = log["offset"] * 0
    for t in cut_times:
        first = log[log["timestamp"] >= t].groupby(["topic", "partition"])["offset"].min()
        bound = log.join(first.rename("bound"), on=["topic", "partition"])["bound"]
        part_of = part_of + (log["offset"] >= bound.fillna(1 << 62)).astype(int)
    parts = [pa.Table.from_pandas(log[part_of == i], preserve_index=False) for i in range(3)]

    def add(i):
        pq.write_table(parts[i], tmp_path / f"topic_records-{i}.parquet")
    return str(tmp_path), add


def test_stream_scoring_survives_restarts(spark, sf001, feed):
    folder, add = feed
    add(0)
    first = streams.stream_score_tweets(spark, folder).count()
    add(1)
    add(2)
    out = streams.stream_score_tweets(spark, folder)
    again = streams.stream_score_tweets(spark, folder)
    batch = topics.score_tweet_topic(spark, sf001)
    assert 0 < first < out.count()
    assert out.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    assert spark_rows(out) == spark_rows(batch) == spark_rows(again)


def test_stream_forum_and_report_equal_batch(spark, sf001, feed):
    folder, add = feed
    add(0)
    streams.stream_score_forum(spark, folder)
    streams.stream_sentiment_report(spark, folder)
    add(1)
    add(2)
    assert spark_rows(streams.stream_score_forum(spark, folder)) == spark_rows(
        topics.score_forum_topic(spark, sf001))
    assert spark_rows(streams.stream_sentiment_report(spark, folder), 9) == spark_rows(
        topics.product_sentiment_report(spark, sf001), 9)


def test_windowed_counts_equal_batch(spark, sf001, feed):
    folder, add = feed
    add(0)
    add(1)
    streams.windowed_sentiment_counts(spark, folder)
    add(2)
    got = streams.windowed_sentiment_counts(spark, folder)
    from brandpulse.streaming.jobs import scored_products
    records = topics.topic_records(spark, sf001)
    scored = scored_products(records, fixed_model(spark, sf001), ["timestamp"])
    want = scored.groupBy(F.window("timestamp", "1 hour"), "product", "prediction").count().select(
        F.col("window.start"), F.col("window.end"), "product", "prediction", "count")
    assert spark_rows(got) == spark_rows(want)
    sink = spark.read.parquet(streams._locations(spark, f"closed_hours-{fixed_model(spark, sf001).fingerprint}", folder)[0])
    assert sink.count() == sink.select("window_start", "product", "prediction").distinct().count() > 0
    assert sink.count() < want.count()


def test_message_dedup_rules(spark, sf001, feed):
    folder, add = feed
    for i in range(3):
        add(i)
    out = streams.stream_message_dedup(spark, folder)
    records = topics.topic_records(spark, sf001)
    assert out.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    want = records.where(F.col("value").isNotNull()).select("topic", "value").distinct()
    assert want.exceptAll(out.where(F.col("value").isNotNull()).select("topic", "value").distinct()).count() == 0
    assert out.where(F.col("value").isNull()).count() == records.where(F.col("value").isNull()).count()
    pairs = out.alias("a").join(out.alias("b"), ["topic", "value"]).where(
        (F.col("a.offset") != F.col("b.offset")) | (F.col("a.partition") != F.col("b.partition")))
    close = pairs.where(F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp")) < 3600 * 10**6)
    assert close.count() == 0
