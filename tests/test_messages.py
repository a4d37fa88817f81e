"""Decoding, validation and scoring of hand-made topic messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brandpulse.operators.messages import score_forum_records, score_tweet_records
from brandpulse.operators.scoring import LinearModel, add_prediction, score_by_join, tokens_expr
from brandpulse.sources.topics import KAFKA_SCHEMA, decode_forum, decode_tweets, message_errors

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up messages covering valid, malformed and oddly typed payloads.
TWEETS = [
    '{"product": "Nimbus X2", "text": "awful great"}',
    '{bad',
    None,
    '{"id": "1", "user": "u", "tweet": "t"}',
    '{"product": "p", "Text": "great"}',
    '{"product": "nan", "text": NaN}',
    '{"product": " Nimbus x2 ", "text": ""}',
]
FORUM = [
    '{"product": "p", "text": "okay", "author": "a", "score": 7, "created": "2024-01-02"}',
    '{"product": "p", "text": "okay", "author": "a", "score": "7", "created": "2024-01-02"}',
    '{"product": "p", "text": "okay", "author": "a", "score": 1.5, "created": "2024-01-02"}',
    '{"product": "p", "text": "okay", "author": "a", "score": 3000000000, "created": "2024-02-30"}',
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(None, None if v is None else v.encode(), "tweets", 0, i, T0, 0) for i, v in enumerate(TWEETS)]
    rows += [(None, v.encode(), "reddits", 1, i, T0, 0) for i, v in enumerate(FORUM)]
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    # The fixed test model: weight 2 for one cue word per class, Neutral intercept 0.5.
    rows = [(0, "Negative", "awful", 2.0), (1, "Positive", "great", 2.0), (2, "Neutral", "okay", 2.0),
            (3, "Irrelevant", "unrelated", 2.0), (0, "Negative", None, 0.0), (1, "Positive", None, 0.0),
            (2, "Neutral", None, 0.5), (3, "Irrelevant", None, 0.0), (1, "Positive", "not", 9.0)]
    return LinearModel.from_table(spark.createDataFrame(
        rows, "class_index int, class_name string, term string, weight double"))


def test_every_record_decodes_to_one_row(records):
    tweets = {r.offset: (r.product, r.text) for r in decode_tweets(records.where("topic='tweets'")).collect()}
    assert tweets == {0: ("Nimbus X2", "awful great"), 1: (None, None), 2: (None, None), 3: (None, None),
                      4: ("p", None), 5: (None, None), 6: (" Nimbus x2 ", "")}
    forum = {r.offset: (r.text, r.score, r.created)
             for r in decode_forum(records.where("topic='reddits'")).collect()}
    assert forum == {0: ("okay", 7, "2024-01-02"), 1: ("okay", None, "2024-01-02"),
                     2: ("okay", None, "2024-01-02"), 3: ("okay", None, "2024-02-30")}


def test_validation_reasons(records):
    got = {(r.topic, r.offset): r.reason for r in message_errors(records).collect()}
    assert got == {("tweets", 1): "bad_json", ("tweets", 2): "null_value", ("tweets", 3): "missing_text",
                   ("tweets", 4): "missing_text", ("tweets", 5): "bad_json",
                   ("reddits", 1): "bad_score", ("reddits", 2): "bad_score", ("reddits", 3): "bad_score"}


def test_scoring_ties_and_stop_words(records, model):
    got = {r.offset: (r.text, r.prediction) for r in score_tweet_records(records, model).collect()}
    # 'awful great' ties Negative and Positive; the lower index wins. Empty text is Neutral.
    assert got[0] == ("awful great", "Negative")
    assert got[2] == ("", "Neutral")
    assert got[6] == ("", "Neutral")
    forum = {r.offset: r.prediction for r in score_forum_records(records, model).collect()}
    assert set(forum.values()) == {"Neutral"}


def test_stop_words_never_score(spark, model):
    df = spark.createDataFrame([("not not great",), ("NOT",)], "text string")
    got = [r.prediction for r in add_prediction(df, model, "text", "tweet").collect()]
    assert got == ["Positive", "Neutral"]


def test_join_scoring_equals_inline_scoring(spark, sf001):
    from brandpulse.plans.topics import decode_forum_messages
    from brandpulse.sources.tables import read_table
    weights = read_table(spark, sf001, "sentiment_weights")
    model = LinearModel.from_table(weights)
    decoded = decode_forum_messages(spark, sf001)
    keys = ["topic", "partition", "offset"]
    tokens = decoded.select(*keys, tokens_expr("text", "forum").alias("tokens"))
    joined = score_by_join(tokens, keys, "tokens", weights)
    inline = tokens.select(*keys, model.margins(F.col("tokens")).alias("m"))
    both = joined.join(inline, keys)
    bad = both.where(F.exists(F.arrays_zip("margins", "m"),
                              lambda z: F.abs(z["margins"] - z["m"]) > 1e-9)).count()
    assert both.count() == decoded.count() and bad == 0


def test_scoring_plan_has_no_shuffle_or_python(spark, sf001):
    from brandpulse.plans.topics import fixed_model, topic_records
    scored = score_forum_records(topic_records(spark, sf001), fixed_model(spark, sf001))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    # Only the round-robin spread of a one-file scan may appear; no operator needs a shuffle.
    assert "ENSURE_REQUIREMENTS" not in plan and "hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_invalid_utf8_is_replaced(spark):
    # Made-up payloads with bytes that are not UTF-8.
    rows = [(None, b'{"product": "a\xff", "text": "b"}', "tweets", 0, 0, T0, 0),
            (None, b"\xff\xfe", "tweets", 0, 1, T0, 0)]
    df = spark.createDataFrame(rows, KAFKA_SCHEMA)
    decoded = {r.offset: (r.product, r.text) for r in decode_tweets(df).collect()}
    assert decoded == {0: ("a�", "b"), 1: (None, None)}
    errors = {r.offset: (r.reason, r.value_text) for r in message_errors(df).collect()}
    assert errors == {1: ("bad_json", "��")}


def test_literal_and_dictionary_scoring_agree_exactly(spark, sf001):
    from brandpulse.operators.scoring import _dictionary_margins
    from brandpulse.plans.topics import decode_forum_messages, fixed_model
    model = fixed_model(spark, sf001)
    tokens = decode_forum_messages(spark, sf001).select(tokens_expr("text", "forum").alias("t"))
    both = tokens.select(model.margins_of_hits(model.vocabulary_hits(F.col("t"))).alias("a"),
                         _dictionary_margins(model)(F.col("t")).alias("b"))
    rows = both.collect()
    assert rows and all(r.a == r.b for r in rows)


def test_weight_tables_of_any_size_score_alike(spark, sf001, tmp_path):
    from brandpulse.plans import topics
    # Made-up terms that no message uses bring the table above what is collected.
    weights = spark.read.parquet(f"{sf001}/sentiment_weights.parquet")
    unused = spark.range(200_001).select(F.lit(0).alias("class_index"), F.concat(F.lit("unused-term-"), "id").alias("term"),
                                         F.lit(0.5).alias("weight"))
    weights.unionByName(unused, allowMissingColumns=True).write.parquet(str(tmp_path / "sentiment_weights.parquet"))
    spark.read.parquet(f"{sf001}/topic_records.parquet").write.parquet(str(tmp_path / "topic_records.parquet"))
    for job in (topics.product_sentiment_report, topics.predict_sentiment_margins):
        got, want = job(spark, str(tmp_path)), job(spark, sf001)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
