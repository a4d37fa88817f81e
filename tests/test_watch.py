"""Publishing, reading back and storing through live or stored topics, and the reports built on it."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from brandpulse import session
from brandpulse.operators import scoring
from brandpulse.operators.cards import collect_tweets
from brandpulse.plans import streams, topics, watch
from brandpulse.sources import topics as source
from brandpulse.sources.pages import parse_cards
from brandpulse.sources.sinks import store_records
from brandpulse.sources.tables import read_table
from compare import spark_rows

# Payloads made up for this test: text after the object, repeated keys, values of other types.
PAYLOADS = ['{"text":"x"}', '{"text":"x"}] xyz', '{"text":"x"}} xyz', '{"text":"x"} xyz', '{"text":"x"},{"text":"y"}',
            '{"text":"a","text":"b"}', '{"text":7}', '{"text":{"a":1}}', '{"text":"]"}', '{"text":NaN}', '[{"text":"x"}]', None,
            '{"text":"x","score":"5"}', '{"text":"x","score":5}', '{"text":"x","created":"2024-02-30"}']


def records(spark, payloads, topic="reddits"):
    rows = [(None, None if p is None else p.encode(), topic, 0, i, datetime(2024, 1, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, source.KAFKA_SCHEMA)


def test_payloads_are_read_strictly_and_alike(spark):
    rows = records(spark, PAYLOADS)
    texts = [r.text for r in source.decode_forum(rows).orderBy("offset").collect()]
    assert texts == ["x", None, None, None, None, "b", None, None, "]", None, None, None, "x", "x", "x"]
    reasons = {r.offset: r.reason for r in source.message_errors(rows).collect()}
    bad = dict.fromkeys((1, 2, 3, 4, 9, 10), "bad_json")
    assert reasons == bad | {6: "missing_text", 7: "missing_text", 11: "null_value", 12: "bad_score", 14: "bad_created"}


class Reader:
    """Stands in for a session's reader and writes down what it is asked."""

    def __init__(self):
        self.read, self.asked = self, {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        return self.asked


def test_live_topics_are_read_with_the_brokers_options(spark, monkeypatch):
    whole = source.read_topic(Reader(), "one:9092", None, "kafka", {"failOnDataLoss": "false"})
    assert whole == {"format": "kafka", "kafka.bootstrap.servers": "one:9092", "subscribe": "tweets,reddits",
                     "startingOffsets": "earliest", "endingOffsets": "latest", "failOnDataLoss": "false"}
    since = source.read_topic(Reader(), "one:9092", "tweets", "kafka", since=datetime(2024, 1, 1, tzinfo=timezone.utc))
    assert since["startingTimestamp"] == "1704067200000" and since["includeHeaders"] == "true"
    assert "startingOffsets" not in since
    monkeypatch.setattr(topics, "read_topic", lambda *args: args[1:])
    spark.conf.set(session.BROKERS_CONF, "one:9092")
    try:
        assert topics.topic_records(spark, "/tables", "reddits") == ("one:9092", "reddits", "kafka")
        assert source.topic_target(spark, "reddits") == {"target": "one:9092", "fmt": "kafka"}
    finally:
        spark.conf.unset(session.BROKERS_CONF)


def test_store_passes_options_to_reader_and_writer(spark, tmp_path):
    """A separator that only matches if both sides get it; rows stored before are not added again."""
    settings = {session.STORE_CONF: "csv", session.STORE_OPTION_PREFIX + "sep": "|",
                session.STORE_OPTION_PREFIX + "header": "true", session.OUTPUT_CONF: str(tmp_path)}
    rows = records(spark, PAYLOADS).select("topic", "partition", "offset", F.lit("a,b").alias("text"))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        store_records(rows.where("offset < 5"), "kept", "/tables")
        stored = store_records(rows, "kept", "/tables")
        assert stored.schema.simpleString() == rows.schema.simpleString()
        assert spark_rows(stored) == spark_rows(rows)
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_only_own_messages_come_back(spark, tmp_path):
    spark.conf.set(session.OUTPUT_CONF, str(tmp_path))
    try:
        messages = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "request_id long, value string")
        source.publish(messages, str(tmp_path / "topics" / "reddits"), "reddits")
        for _ in range(2):
            back = source.send(messages, "reddits", ["request_id"])
            assert sorted((r.request_id, bytes(r.value).decode()) for r in back.collect()) == [(1, "a"), (2, "b"), (2, "b")]
        assert spark.read.parquet(str(tmp_path / "topics" / "reddits")).count() == 9
    finally:
        spark.conf.unset(session.OUTPUT_CONF)


def test_second_watch_gives_the_same_report(spark, sf0001):
    assert spark_rows(watch.watch_request_report(spark, sf0001)) == spark_rows(watch.watch_request_report(spark, sf0001))


def test_tweet_search_report_matches_brute_force(spark, sf001):
    pages = read_table(spark, sf001, "timeline_pages")
    searched = defaultdict(list)
    for page in pages.select("page_id", "url").collect():
        url = urlsplit(page.url)
        product = parse_qs(url.query).get("q", [""])[0].strip().lower()
        if url.path == "/search" and product:
            searched[product].append(page.page_id)
    model = topics.fixed_model(spark, sf001)
    want = {}
    for product, ids in searched.items():
        own = collect_tweets(parse_cards(pages.where(F.col("page_id").isin(ids))))
        found = Counter(r.prediction for r in scoring.add_prediction(own, model, "content", "tweet").collect())
        want |= {(product, p): n for p, n in found.items()}
    got = watch.tweet_search_report(spark, sf001).collect()
    assert len(searched) > 1 and {(r.product, r.prediction): r.tweets for r in got} == want
    totals = Counter()
    for r in got:
        totals[r.product] += r.share
    assert all(abs(t - 1) < 1e-9 for t in totals.values())


@pytest.mark.parametrize("job", [
    topics.count_vectorize, topics.product_sentiment_report, streams.stream_score_tweets, streams.stream_score_forum,
    streams.stream_sentiment_report, streams.windowed_sentiment_counts])
def test_weight_tables_beyond_the_limit_give_the_same(spark, sf0001, monkeypatch, job):
    want = spark_rows(job(spark, sf0001))
    monkeypatch.setattr(topics, "load_weights", lambda table: scoring.load_weights(table, 2))
    assert isinstance(topics.fixed_model(spark, sf0001), scoring.StoredModel)
    assert spark_rows(job(spark, sf0001)) == want
