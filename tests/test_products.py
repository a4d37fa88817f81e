"""Audience overlap, reach and model tuning against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.ml import PipelineModel

from brandpulse.operators import overlap, scoring
from brandpulse.operators.cards import collect_tweets
from brandpulse.plans import products, topics, training
from brandpulse.sources.pages import parse_cards
from brandpulse.sources.tables import read_table


def test_members_of_very_many_groups(spark):
    """One made-up member is in 300 groups; the others are in a few, some repeatedly."""
    rows = [(f"g{i:03}", "busy") for i in range(300)] + [(f"g{i % 7:03}", f"m{i % 40}") for i in range(400)] * 2
    groups, members = defaultdict(set), defaultdict(set)
    for group, member in rows:
        groups[member].add(group)
        members[group].add(member)
    shared = Counter(pair for own in groups.values() for pair in combinations(sorted(own), 2))
    want = {(a, b, len(members[a]), len(members[b]), n) for (a, b), n in shared.items()}
    table = spark.createDataFrame(rows, "product string, author string")
    for wide in (4, 256):
        found = overlap.shared_members(table, "product", "author", wide)
        assert {(r.group_a, r.group_b, r.members_a, r.members_b, r.shared) for r in found.collect()} == want


def test_names_inside_words_and_short_names(spark):
    texts = spark.createDataFrame([(1, "my nimbusx2000 is ok"), (2, ""), (3, None), (4, "ééok nimbus nimbus"), (4, "ééok nimbus nimbus")],
                                  "id long, text string")
    names = spark.createDataFrame([("nimbus",), ("nimbusx2",), ("ok",), ("é",), ("nimbus pro",)], "name string")
    found = overlap.containing(texts, "text", ["id"], names)
    assert sorted((r.id, r.name) for r in found.collect()) == sorted(
        [(1, "nimbus"), (1, "nimbusx2"), (1, "ok")] + 2 * [(4, "nimbus"), (4, "ok"), (4, "é")])


def test_product_tweet_reach_matches_brute_force(spark, sf001):
    names = {(r.product or "").strip().lower() for r in read_table(spark, sf001, "labelled_tweets").select("product").distinct().collect()}
    tweets = collect_tweets(parse_cards(read_table(spark, sf001, "timeline_pages")))
    scored = scoring.add_prediction(tweets, topics.fixed_model(spark, sf001), "content", "tweet")
    views = scored.select("content", "prediction", products.display_count("analytics_cnt").alias("views")).collect()
    count, seen, total = Counter(), Counter(), Counter()
    for row in views:
        for name in names - {""}:
            if name in (row.content or "").lower():
                count[name, row.prediction] += 1
                seen[name, row.prediction] += row.views or 0
                total[name] += row.views or 0
    got = {(r.product, r.prediction): (r.tweets, r.views, r.view_share) for r in products.product_tweet_reach(spark, sf001).collect()}
    assert got and got == {k: (n, seen[k], seen[k] / total[k[0]] if total[k[0]] else None) for k, n in count.items()}


def test_tuned_model_is_measured_and_saved(spark, sf001):
    rows = training.tune_sentiment_model(spark, sf001, (0.0, 0.1)).collect()
    best = [r for r in rows if r.selected]
    assert [r.reg_param for r in rows] == [0.0, 0.1] and len(best) == 1
    assert best[0].mean_accuracy == max(r.mean_accuracy for r in rows) <= 1
    valid = read_table(spark, sf001, "labelled_tweets").where("split = 'validation' and text is not null").select("label", "text")
    labels = Counter(r.label for r in valid.collect())
    assert best[0].validation_accuracy >= max(labels.values()) / sum(labels.values()) + 0.15
    saved = PipelineModel.load(training.model_location(spark, sf001, "tuned_sentiment_model") + "/pipeline")
    right = saved.transform(valid).where("label = predicted_label").count()
    assert abs(right / valid.count() - best[0].validation_accuracy) < 1e-9
