"""Exports, published messages and stored models read back to what produced them."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brandpulse.operators.scoring import LinearModel, argmax
from brandpulse.plans import forum, streams, training, tweets

# The messages as their consumers declare them.
TWEET_MESSAGE = "product string, text string"
FORUM_MESSAGE = "product string, text string, author string, score int, created string"


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_forum_csv_export_round_trips(spark, sf001):
    mentions = forum.forum_mentions(spark, sf001)
    back = forum.forum_csv_export(spark, sf001)
    want = mentions.select("request_id", F.col("author").alias("Author"), F.col("text").alias("Title"),
                           F.col("score").alias("Score"), F.col("created").alias("Date"),
                           F.col("product").alias("Product"))
    assert _bag(back, want.columns) == _bag(want, want.columns)


def test_published_forum_messages_parse_back(spark, sf001):
    mentions = forum.forum_mentions(spark, sf001)
    messages = forum.publish_forum_mentions(spark, sf001)
    parsed = messages.select("request_id", "position", "item_id",
                             F.from_json("value", FORUM_MESSAGE).alias("m")).select(
        "request_id", "position", "item_id", "m.*")
    cols = ["request_id", "position", "item_id", "product", "text", "author", "score", "created"]
    assert _bag(parsed, cols) == _bag(mentions, cols)
    first = json.loads(messages.first().value)
    assert list(first) == ["product", "text", "author", "score", "created"]


def test_published_tweets_parse_back(spark, sf001):
    table = tweets._tweets(spark, sf001)
    messages = tweets.publish_timeline_tweets(spark, sf001)
    parsed = messages.select("page_id", "position", F.from_json("value", TWEET_MESSAGE).alias("m"))
    assert _bag(parsed.select("page_id", "position", "m.text"), ["page_id", "position", "text"]) == \
        _bag(table.select("page_id", "position", F.col("content").alias("text")), ["page_id", "position", "text"])
    assert all(json.loads(r.value)["product"] is None for r in messages.collect())


def test_backfill_order_and_nulls(spark, sf001):
    rows = training._labelled(spark, sf001).where("split = 'validation'").collect()
    rows.sort(key=lambda r: (r.tweet_id, r.text is not None, r.text or "", r.product is not None, r.product or ""))
    got = training.backfill_tweet_topic(spark, sf001).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 51))
    for r, src in zip(got, rows[:50]):
        assert json.loads(r.value) == {"product": src.product, "text": src.text}
        assert "NaN" not in r.value and '"nan"' not in r.value.lower() or src.product == "nan"


def test_cleaning_stage_equals_forum_profile(spark, sf001):
    stage = forum.clean_forum_text(spark, sf001)
    saved = training.persist_cleaning_stage(spark, sf001)
    assert saved.where(F.col("profile") != "forum").count() == 0
    assert _bag(saved, ["comment_id", "fetched_at", "clean_text"]) == \
        _bag(stage, ["comment_id", "fetched_at", "clean_text"])


def test_trained_scoring_agrees_with_exported_weights(spark, sf001):
    scored = training.score_forum_with_trained_model(spark, sf001)
    weights = spark.read.parquet(f"{training.model_location(spark, sf001)}/weights")
    model = LinearModel.from_table(weights, stop_words=())
    pipeline = training.load_model(spark, sf001)
    tokens = pipeline.transform(scored.select("topic", "partition", "offset", "text"))
    check = tokens.withColumn("w", model.class_name(argmax(model.margins(F.col("filtered"))))) \
        .select("topic", "partition", "offset", "w").join(scored, ["topic", "partition", "offset"])
    assert check.where(F.col("w") != F.col("prediction")).count() == 0
    assert scored.select("prediction").distinct().where(
        ~F.col("prediction").isin("Negative", "Positive", "Neutral", "Irrelevant")).count() == 0


def test_selectors_and_enrichment(spark, sf001):
    table = tweets._tweets(spark, sf001).collect()
    got = defaultdict(set)
    for r in tweets.timeline_select(spark, sf001).collect():
        got[r.selector].add((r.page_id, r.position))
    want = {
        "user:@techguru": {(r.page_id, r.position) for r in table if r.handle == "@techguru"},
        "hashtag:nimbus": {(r.page_id, r.position) for r in table
                           if any(t.replace("#", "").lower() == "nimbus" for t in r.tags)},
        "query:nimbus x2": {(r.page_id, r.position) for r in table if "nimbus x2" in r.content.lower()},
    }
    assert {k: v for k, v in want.items() if v} == dict(got)
    profiles = tweets._profiles(spark, sf001).collect()
    latest = {}
    for p in profiles:
        if p.handle is None:
            continue
        key = (p.fetched_at, p.page_id, p.position)
        if p.handle not in latest or key > latest[p.handle][0]:
            latest[p.handle] = (key, p)
    enriched = {(r.page_id, r.position): r for r in tweets.author_enrich(spark, sf001).collect()}
    assert set(enriched) == {(r.page_id, r.position) for r in table if r.handle in latest}
    for (page, pos), r in enriched.items():
        p = latest[r.handle][1]
        assert (r.user_id, r.following_cnt, r.followers_cnt) == (p.user_id, p.following_cnt, p.followers_cnt)


def test_card_stream_dedup_rules(spark, sf001, tmp_path):
    import os
    import pyarrow.parquet as pq
    # Pages arrive in the order they were fetched, in two polls.
    pages = pq.read_table(os.path.join(sf001, "timeline_pages.parquet")).sort_by("fetched_at")
    half = pages.num_rows // 2
    pq.write_table(pages.slice(0, half), tmp_path / "timeline_pages-0.parquet")
    streams.stream_dedup_cards(spark, str(tmp_path))
    pq.write_table(pages.slice(half), tmp_path / "timeline_pages-1.parquet")
    out = streams.stream_dedup_cards(spark, str(tmp_path)).collect()
    cards = tweets._cards(spark, sf001).collect()
    real = {(c.page_id, c.position): (c.tweet_id, c.fetched_at) for c in cards}
    assert all(real[(r.page_id, r.position)] == (r.tweet_id, r.fetched_at) for r in out)
    assert len({(r.page_id, r.position) for r in out}) == len(out)
    assert {c.tweet_id for c in cards if c.tweet_id} <= {r.tweet_id for r in out}
    by_id = defaultdict(list)
    for r in out:
        if r.tweet_id:
            by_id[r.tweet_id].append(r.fetched_at)
    week = dt.timedelta(days=7)
    for times in by_id.values():
        times.sort()
        assert all(b - a >= week for a, b in zip(times, times[1:]))
    assert sum(1 for r in out if not r.tweet_id) == sum(1 for c in cards if not c.tweet_id)


def test_tweet_csv_export_round_trips(spark, sf001):
    from brandpulse.operators import cards as card_ops
    from brandpulse.sources.files import tweet_csv_frame
    enriched = card_ops.enrich_authors(tweets._tweets(spark, sf001), tweets._profiles(spark, sf001))
    want = tweet_csv_frame(enriched, details=True)
    back = tweets.tweet_csv_export(spark, sf001)
    assert back.columns == want.columns and len(back.columns) == 18
    assert _bag(back, back.columns) == _bag(want, want.columns)
    row = back.first()
    assert row["Tweet ID"].startswith("tweet_id:") and json.loads(row["Tags"]) is not None


def test_timeline_collection_status(spark, sf001):
    selected = Counter(r.selector for r in tweets.timeline_select(spark, sf001).collect())
    got = {r.selector: (r.tweets, r.reached_quota) for r in
           tweets.timeline_collection_status(spark, sf001, ("user:@techguru", "query:no such words")).collect()}
    assert got == {"user:@techguru": (selected["user:@techguru"], selected["user:@techguru"] >= 50),
                   "query:no such words": (0, False)}
