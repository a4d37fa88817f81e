"""Forum collection on a hand-made thread, and thread walking on small trees."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brandpulse.operators import activity, collection, threads

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
T = AS_OF.timestamp() - 86400
FETCH = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def thread(spark):
    posts = spark.createDataFrame([
        ("p1", "gadgets", "phone www.x.io", "a1", 9, T, FETCH),
        ("p2", "Gadgets", "my Phone", "a2", 5, T, FETCH),
        ("p3", "gadgets", "old phone", "a3", 1, T, FETCH),
    ], "post_id string, community string, title string, author string, score int, created_utc double, "
       "fetched_at timestamp")
    comments = spark.createDataFrame([
        ("c1", "p1", "t3_p1", "nice", "u1", 1, T, FETCH),
        ("c2", "p2", "t3_p2", "[deleted]", "u2", 0, T, FETCH),
        ("c3", "p2", "t1_c2", "agreed", None, -2, T, FETCH),
        ("c4", "p2", "t3_p2", "agreed", "u4", 3, T, FETCH),
    ], "comment_id string, post_id string, parent_id string, body string, author string, score int, "
       "created_utc double, fetched_at timestamp")
    requests = spark.createDataFrame(
        [(1, "phone", ["gadgets"], 2, AS_OF), (2, "  ", None, None, AS_OF)],
        "request_id long, keyword string, communities array<string>, post_limit int, as_of timestamp")
    return posts, comments, requests


def test_collect_mentions_thread_case(thread):
    posts, comments, requests = thread
    got = collection.collect_mentions(requests, posts, comments).collect()
    assert sorted((r.item_id, r.author) for r in got) == [("c3", "N/A"), ("c4", "u4"), ("p2", "a2")]
    status = {r.request_id: r.status for r in collection.collection_status(
        requests, collection.collect_mentions(requests, posts, comments)).collect()}
    assert status == {1: "ok", 2: "rejected"}


def test_window_bounds(spark, thread):
    posts, comments, requests = thread
    late = requests.withColumn("as_of", F.lit(dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)))
    assert collection.collect_mentions(late, posts, comments).count() == 0


def _tree(spark, links):
    return spark.createDataFrame(links, "comment_id string, parent_id string")


def test_depth_with_orphans_and_cycles(spark):
    links = [("a", "t3_P"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_c"), ("e", "t1_missing"),
             ("f", "t1_e"), ("x", "t1_y"), ("y", "t1_x"), ("z", "t1_y"), ("g", "t3_Q")]
    got = {r.comment_id: (r.root_post_id, r.depth, r.orphan)
           for r in threads.resolve_depth(_tree(spark, links)).collect()}
    assert got == {"a": ("P", 1, False), "b": ("P", 2, False), "c": ("P", 3, False), "d": ("P", 4, False),
                   "e": (None, None, True), "f": (None, None, True), "x": (None, None, True),
                   "y": (None, None, True), "z": (None, None, True), "g": ("Q", 1, False)}


def test_subtree_sizes_match_brute_force(spark, sf001):
    from brandpulse.operators.snapshots import latest_comments
    from brandpulse.sources.tables import read_table
    comments = latest_comments(read_table(spark, sf001, "forum_comments")).select("comment_id", "parent_id")
    got = {r.comment_id: (r.replies, r.descendants) for r in threads.subtree_sizes(comments).collect()}
    parent = {}
    for r in comments.collect():
        if r.parent_id.startswith("t1_"):
            parent[r.comment_id] = r.parent_id[3:]
    ids = set(got)
    replies = {i: 0 for i in ids}
    desc = {i: 0 for i in ids}
    for child, p in parent.items():
        if p in ids:
            replies[p] += 1
        seen = set()
        while p in ids and p not in seen:
            seen.add(p)
            desc[p] += 1
            p = parent.get(p)
    assert got == {i: (replies[i], desc[i]) for i in ids}


def test_subtree_sizes_of_long_chains_and_cycles(spark):
    # Made-up threads: 1,000 replies in a chain, and a cycle of three with a chain and a lone reply below it.
    rows = [("c0", "t3_p", "a")] + [(f"c{i}", f"t1_c{i - 1}", "b") for i in range(1, 1000)]
    rows += [("x", "t1_z", "u"), ("y", "t1_x", "u"), ("z", "t1_y", None), ("t0", "t1_y", "v"), ("s", "t1_x", "v")]
    rows += [(f"t{i}", f"t1_t{i - 1}", "v") for i in range(1, 20)] + [("self", "t1_self", "w"), ("o", "t1_gone", "w")]
    comments = spark.createDataFrame(rows, "comment_id string, parent_id string, author string")
    got = {r.comment_id: (r.replies, r.descendants) for r in threads.subtree_sizes(comments).collect()}
    want = {f"c{i}": (int(i < 999), 999 - i) for i in range(1000)} | {f"t{i}": (int(i < 19), 19 - i) for i in range(20)}
    want |= {"x": (2, 24), "y": (2, 24), "z": (1, 24), "s": (0, 0), "self": (1, 1), "o": (0, 0)}
    assert got == want
    drawn = {r.author: (r.comments, r.replies_drawn) for r in threads.author_influence(comments).collect()}
    assert drawn == {"a": (1, 999), "b": (999, sum(range(999))), "u": (2, 48), "v": (21, sum(range(20))), "w": (2, 1)}


def test_the_join_of_a_hot_thread_is_split(spark, sf001):
    from brandpulse.plans import forum
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "50",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = forum.thread_expand(spark, sf001)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_sessions_match_brute_force_across_buckets(spark):
    # Made-up activity: a long run of comments 20 minutes apart crosses many buckets.
    rows = [("bot", 1000.0 + 1200 * i) for i in range(40)] + [("bot", 1000.0 + 1200 * 39 + 1800)]
    rows += [("u", 5.0), ("u", 1805.0), ("u", 1806.0), ("w", 7.0)]
    df = spark.createDataFrame(rows, "author string, created_utc double")
    got = sorted(tuple(r) for r in activity.activity_sessions(df, bucket=3600.0).collect())
    assert got == [("bot", 1000.0, 1000.0 + 1200 * 39, 40),
                   ("bot", 1000.0 + 1200 * 39 + 1800, 1000.0 + 1200 * 39 + 1800, 1),
                   ("u", 5.0, 5.0, 1), ("u", 1805.0, 1806.0, 2), ("w", 7.0, 7.0, 1)]


def test_hot_key_split_equals_plain_join(spark, sf001):
    from brandpulse.operators.joins import hot_keys, skew_safe_join
    from brandpulse.plans.forum import current_comments, current_posts
    comments = current_comments(spark, sf001, ["post_id", "body"])
    posts = current_posts(spark, sf001, ["community"]).select("post_id", "community")
    assert "1093ci" in hot_keys(comments, "post_id")
    for how in ("inner", "left_semi"):
        split = skew_safe_join(comments, posts, "post_id", how, force_split=True)
        plain = comments.join(posts, "post_id", how)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_comment_product_mentions_match_brute_force(spark, sf001):
    import re
    from brandpulse.plans import forum, topics
    mentions = topics.scored_mentions(topics.topic_records(spark, sf001), topics.fixed_model(spark, sf001))
    names = set()
    for r in mentions.select("product").distinct().collect():
        words = [w for w in re.split(r"[^\w]+|_", r.product.lower()) if w]
        if words:
            names.add(" ".join(words))
    want = set()
    for r in forum.current_comments(spark, sf001, ["post_id", "body"]).collect():
        if r.body is None:
            continue
        words = " ".join(["", *(w for w in re.split(r"[^\w]+|_", r.body.lower()) if w), ""])
        want |= {(r.comment_id, r.post_id, name) for name in names if f" {name} " in words}
    got = {tuple(r) for r in forum.comment_product_mentions(spark, sf001).collect()}
    assert got == want and got


def test_thread_brand_attribution_matches_brute_force(spark, sf001):
    import re
    from collections import Counter
    from brandpulse.plans import forum
    names = {r.product for r in forum.comment_product_mentions(spark, sf001).select("product").distinct().collect()}
    names |= {r.name for r in forum._product_names(spark, sf001).collect()}

    def found(text):
        words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
        return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)} & names

    posts = {r.post_id: r.title for r in forum.current_posts(spark, sf001, ["title"]).collect()}
    counts = Counter()
    for pid, title in posts.items():
        for p in found(title):
            counts[(pid, p)] += 1
    for r in forum.current_comments(spark, sf001, ["post_id", "body"]).collect():
        if r.post_id in posts:
            for p in found(r.body):
                counts[(r.post_id, p)] += 1
    totals = Counter()
    for (pid, _), n in counts.items():
        totals[pid] += n
    got = {(r.post_id, r.product): (r.items, round(r.share, 9))
           for r in forum.thread_brand_attribution(spark, sf001).collect()}
    assert got == {k: (n, round(n / totals[k[0]], 9)) for k, n in counts.items()}


def test_brand_sentiment_by_thread_composes_mentions_and_predictions(spark, sf001):
    from collections import Counter
    from brandpulse.operators.scoring import add_prediction
    from brandpulse.plans import forum
    from brandpulse.plans.topics import fixed_model
    mentions = forum.comment_product_mentions(spark, sf001).collect()
    comments = forum.current_comments(spark, sf001, ["post_id", "body"])
    predicted = {r.comment_id: r.prediction for r in add_prediction(
        comments.select("comment_id", "body"), fixed_model(spark, sf001), "body", "forum").collect()}
    posts = {r.post_id for r in forum.current_posts(spark, sf001, ["post_id"]).collect()}
    want = Counter()
    for m in mentions:
        if m.post_id in posts:
            want[(m.post_id, m.product, predicted[m.comment_id])] += 1
    got = Counter()
    for r in forum.brand_sentiment_by_thread(spark, sf001).collect():
        for cls in ("Negative", "Positive", "Neutral", "Irrelevant"):
            if r[cls.lower()]:
                got[(r.post_id, r.product, cls)] += r[cls.lower()]
        assert r.comments == r.negative + r.positive + r.neutral + r.irrelevant
        assert r.net == r.positive - r.negative
    assert got == want and got
