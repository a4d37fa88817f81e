"""Jobs without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brandpulse.functions.counts import display_count
from brandpulse.functions.stopwords import MODEL_STOP_WORDS
from brandpulse.models import training as model_training
from brandpulse.plans import forum, topics, training, tweets

STOP = {w.lower() for w in MODEL_STOP_WORDS}


def test_distinct_authors_within_five_percent(spark, sf001):
    from brandpulse.operators.messages import scored_forum_days
    est = {(r.product, r.day): r.authors_estimate for r in topics.approx_distinct_authors(spark, sf001).collect()}
    days = scored_forum_days(topics.topic_records(spark, sf001, "reddits"), topics.fixed_model(spark, sf001))
    exact = {(r.product, r.day): r.n for r in days.where(F.col("author").isNotNull() & (F.col("author") != "N/A"))
             .groupBy("product", "day").agg(F.countDistinct("author").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_score_quantiles_rank_bounds(spark, sf001):
    posts = forum.current_posts(spark, sf001, ["community"]).select("post_id", F.lower("community").alias("community"))
    rows = forum.current_comments(spark, sf001, ["post_id", "score"]).join(posts, "post_id").collect()
    scores = defaultdict(list)
    for r in rows:
        scores[r.community].append(r.score)
    for r in forum.approx_score_quantiles(spark, sf001).collect():
        s = sorted(scores[r.community])
        n = len(s)
        assert r.comments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_terms_error_bounds(spark, sf001):
    from brandpulse.functions.text import clean_forum
    texts = forum.current_comments(spark, sf001, ["body"]).select(clean_forum("body").alias("c")).collect()
    counts = Counter(t for r in texts for t in r.c.split(" ") if t and t not in STOP)
    n_tokens = sum(counts.values())
    got = {r.term: r.estimate for r in forum.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(abs(got[t] - counts[t]) <= 0.001 * n_tokens for t in got)
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert all(t in got for t, c in counts.items() if c > hundredth + 0.002 * n_tokens)


def test_margins_and_probabilities(spark, sf001):
    margins = topics.predict_sentiment_margins(spark, sf001)
    scored = {(r.partition, r.offset): r.prediction for r in topics.score_forum_topic(spark, sf001).collect()}
    for r in margins.collect():
        assert abs(sum(r.probabilities) - 1) < 1e-9
        assert r.prediction_index == r.margins.index(max(r.margins))
        assert scored[(r.partition, r.offset)] == r.prediction


def _java_split(text: str) -> list[str]:
    parts = re.split(r"[\t\n\x0b\x0c\r ]", text.lower())
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    return [] if parts == [""] and text != "" else parts


def test_tokens_and_stop_words(spark, sf001):
    tokens = training.tokenize_text(spark, sf001).collect()
    assert tokens and all(r.tokens == _java_split(r.clean_text) for r in tokens)
    for r in training.remove_stop_words(spark, sf001).collect():
        assert r.filtered == [t for t in r.tokens if t.lower() not in STOP]


def test_vocabulary_and_top_terms_per_class(spark, sf001):
    prepared, _ = model_training.prepare_sets(training._labelled(spark, sf001))
    rows = model_training.tokenize(prepared.where("split = 'train'")).select("label", "filtered").collect()
    occ, docs = Counter(), Counter()
    per_label = defaultdict(Counter)
    for r in rows:
        occ.update(r.filtered)
        docs.update(set(r.filtered))
        per_label[r.label].update(t for t in r.filtered if t != "")
    cands = sorted((t for t in occ if docs[t] >= 5), key=lambda t: (-occ[t], t))[:10000]
    vocab = training.fit_vocabulary(spark, sf001).orderBy("term_index").collect()
    assert [(r.term, r.doc_freq, r.term_count) for r in vocab] == [(t, docs[t], occ[t]) for t in cands]
    top = training.top_terms_per_class(spark, sf001).collect()
    for label, counter in per_label.items():
        want = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        got = sorted((r.rank, r.term, r.occurrences) for r in top if r.label == label)
        assert [(t, c) for _, t, c in got] == want


def test_tweet_reports(spark, sf001):
    table = tweets._tweets(spark, sf001).withColumn("likes", display_count("like_cnt")) \
        .withColumn("ts", F.col("date_time").try_cast("timestamp")).collect()
    by_handle = defaultdict(list)
    for r in table:
        by_handle[r.handle].append(r)
    summary = {r.handle: r for r in tweets.author_tweet_summary(spark, sf001).collect()}
    assert set(summary) == set(by_handle)
    for h, rs in by_handle.items():
        s = summary[h]
        assert s.tweets == len(rs) and s.verified == any(r.verified for r in rs)
        assert s.total_likes == sum(r.likes for r in rs if r.likes is not None)
        assert s.first_seen == min(r.ts for r in rs) and s.last_seen == max(r.ts for r in rs)
    top = tweets.timeline_top_k(spark, sf001).collect()
    for h, rs in by_handle.items():
        latest = sorted(rs, key=lambda r: (-r.ts.timestamp(), r.tweet_id))[:5]
        liked = sorted(rs, key=lambda r: (-(r.likes or 0), r.tweet_id))[:5]
        got_l = [r.tweet_id for r in sorted((x for x in top if x.handle == h and x.tab == "latest"), key=lambda x: x.rank)]
        got_t = [r.tweet_id for r in sorted((x for x in top if x.handle == h and x.tab == "top"), key=lambda x: x.rank)]
        assert got_l == [r.tweet_id for r in latest] and got_t == [r.tweet_id for r in liked]
    trends = Counter()
    for r in table:
        for tag in {t.replace("#", "").lower() for t in r.tags}:
            trends[(r.ts.date(), tag)] += 1
    got = {(r.day, r.tag): r.tweets for r in tweets.hashtag_trends(spark, sf001).collect()}
    assert got == dict(trends)


def test_engagement_by_sentiment_adds_up_the_scored_tweets(spark, sf001):
    from brandpulse.operators.scoring import add_prediction
    scored = add_prediction(tweets._tweets(spark, sf001), topics.fixed_model(spark, sf001), "content", "tweet")
    groups = defaultdict(list)
    for r in scored.select("prediction", display_count("like_cnt").alias("likes"),
                           display_count("retweet_cnt").alias("retweets")).collect():
        groups[r.prediction].append(r)
    got = {r.prediction: tuple(r)[1:] for r in tweets.engagement_by_sentiment(spark, sf001).collect()}
    assert set(got) == set(groups) and got
    for name, rows in groups.items():
        likes = [r.likes for r in rows if r.likes is not None]
        shared = sum(r.retweets or 0 for r in rows)
        assert got[name] == (len(rows), sum(likes), shared, sum(likes) / len(likes) if likes else None)
