"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from brandpulse.plans import forum, products, topics, tweets


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_cuts_groups_before_the_shuffle(spark, sf001):
    plan = _plan(forum.top_posts_per_community(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(tweets.timeline_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_collection_broadcasts_the_bounded_post_list(spark, sf001):
    plan = _plan(forum.forum_mentions(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flagship_scans_the_log_once(spark, sf001):
    plan = _plan(topics.product_sentiment_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = topics.decode_forum_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,reddits)]" in plan
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_opinion_changes_parses_no_message_in_a_filter(spark, sf001):
    plan = products.opinion_changes(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter " in line]
    assert "from_json" in plan and filters and not any("from_json" in line for line in filters)
