"""Corrected shares, opinion phases, complaint issues and the switch to a new model, against brute force."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from brandpulse.operators.correction import likeliest_shares, mistake_rates
from brandpulse.operators.phases import split_phases
from brandpulse.operators.reports import sentiment_by_product
from brandpulse.operators.scoring import LinearModel, argmax
from brandpulse.models import training as models
from brandpulse.plans import products, topics, training
from brandpulse.sources.sinks import latest_folder
from brandpulse.sources.topics import KAFKA_SCHEMA


def short_of_best(counted, shares, rates) -> float:
    """An upper bound of what the log likelihood lacks to its maximum, which is concave in the shares."""
    return float(((counted / (shares @ rates)) @ rates.T).max() - 1)


def test_likeliest_shares_are_optimal():
    random = np.random.default_rng(3)
    for rates in (mistake_rates({}, list("abcd")), mistake_rates({("a", "a"): 10**6, ("b", "a"): 10**6, ("c", "c"): 5}, list("abcd")),
                  *(random.dirichlet([0.3] * 4, 4) * 0.999 + 0.00025 for _ in range(20))):
        counted = np.vstack([np.eye(4), random.dirichlet([0.5] * 4, 30), [[1 - 1e-7, 1e-7, 0, 0]]])
        shares = likeliest_shares(counted, rates)
        assert shares.min() >= 0 and np.allclose(shares.sum(axis=1), 1)
        assert max(short_of_best(c, s, rates) for c, s in zip(counted, shares)) < 1e-6


def test_corrected_shares_of_stored_messages(spark, sf001):
    rows = products.corrected_sentiment_shares(spark, sf001).collect()
    matrix = Counter({(r.label, r.prediction): r.rows for r in training.confusion_matrix_fixed(spark, sf001).collect()})
    counts = {(r.product, r.prediction): r.mentions for r in topics.product_sentiment_report(spark, sf001).collect()}
    names = sorted({r.class_name for r in rows})
    rates = np.array([[(matrix[a, b] + 1) / (sum(matrix[a, c] for c in names) + 4) for b in names] for a in names])
    own = defaultdict(dict)
    for r in rows:
        own[r.product][r.class_name] = r
    assert len(rows) == 4 * len(own) and set(own) == {p for p, _ in counts}
    for product, found in own.items():
        told = np.array([counts.get((product, n), 0) for n in names], float)
        assert [found[n].mentions for n in names] == told.tolist()
        assert [found[n].counted_share for n in names] == pytest.approx(told / told.sum())
        assert short_of_best(told / told.sum(), np.array([found[n].corrected_share for n in names]), rates) < 1e-6


def brute_phases(mentions: list[int], negative: list[int]) -> list[int]:
    def score(a: int, b: int) -> float:
        m, x = sum(mentions[a:b]), sum(negative[a:b])
        return sum(p * math.log(p / m) for p in (x, m - x) if p) - math.log(sum(mentions))

    days = len(mentions)
    found = []
    for n in range(days):
        for cuts in combinations(range(1, days), n):
            ends = [0, *cuts, days]
            found.append((sum(score(a, b) for a, b in zip(ends, ends[1:])), len(cuts), [0, *cuts]))
    top = max(f[0] for f in found)
    return min((f[1:] for f in found if f[0] > top - 1e-9))[1]


def test_phases_match_every_division():
    random = np.random.default_rng(5)
    for trial in range(150):
        days = int(random.integers(1, 10))
        mentions = random.integers(1, (2, 5, 60)[trial % 3], days)
        negative = (mentions * random.choice([0.0, 0.5, 1.0], days)).astype(int)
        assert split_phases(mentions, negative) == brute_phases(mentions.tolist(), negative.tolist())
    # Two turns that are worth the same: the earlier one starts the second phase.
    assert split_phases(np.array([9, 1, 9]), np.array([9, 0, 0])) == [0, 1]


def test_phases_cover_every_mention(spark, sf001):
    daily = defaultdict(Counter)
    for r in topics.daily_sentiment_report(spark, sf001).collect():
        daily[r.product][r.day] += r.mentions
    phases = defaultdict(list)
    for r in products.opinion_phases(spark, sf001).collect():
        phases[r.product].append(r)
        assert r.mentions == sum(n for d, n in daily[r.product].items() if r.phase_start <= d <= r.phase_end)
    assert {p: sum(r.mentions for r in rows) for p, rows in phases.items()} == {p: sum(d.values()) for p, d in daily.items()}


def test_complaints_are_nearest_to_their_own_issue(spark, sf001):
    found = products.complaint_issues(spark, sf001)
    rows = {(r.topic, r.partition, r.offset): r.issue for r in found.collect()}
    again = {(r.topic, r.partition, r.offset): r.issue for r in products.complaint_issues(spark, sf001).collect()}
    assert rows == again
    folder = latest_folder(spark, "complaint_issue_terms", sf001)
    words = {(r.topic, r.partition, r.offset): Counter(r.words)
             for r in spark.read.parquet(folder.replace("/issues", "/complaints")).collect()} if folder else {}
    assert set(words) == set(rows)
    means, sizes = defaultdict(Counter), Counter(i for i in rows.values() if i is not None)
    units = {}
    for key, counts in words.items():
        assert (rows[key] is None) == (not counts)
        if counts:
            length = math.sqrt(sum(n * n for n in counts.values()))
            units[key] = {w: n / length for w, n in counts.items()}
            for w, n in units[key].items():
                means[rows[key]][w] += n
    assert sorted(sizes) == list(range(20)) and max(sizes.values()) <= len(units) / 2
    norms = {i: math.sqrt(sum(n * n for n in m.values())) for i, m in means.items()}
    near = sum(max({i: sum(n * m[w] for w, n in unit.items()) / norms[i] for i, m in means.items()}.values()) - 1e-9
               <= sum(n * means[rows[key]][w] for w, n in unit.items()) / norms[rows[key]] for key, unit in units.items())
    assert near >= 0.95 * len(units)
    stored = spark.read.parquet(folder).collect()
    assert sum(r.complaints for r in stored) == len(units) and all(r.terms for r in stored)


def test_model_switch_counts_and_decision(spark, sf001):
    rows = training.model_switch_report(spark, sf001).collect()
    per_class, shares = Counter(), Counter()
    for r in rows:
        per_class[r.product, r.current_prediction] += r.mentions
        shares[r.product, r.current_prediction] += r.share
    assert per_class == {(r.product, r.prediction): r.mentions for r in topics.product_sentiment_report(spark, sf001).collect()}
    assert all(s == pytest.approx(1) for s in shares.values())
    # The exported weights of the candidate give the same classes.
    weights = spark.read.parquet(training.model_location(spark, sf001, "candidate_model") + "/weights")
    linear = LinearModel.from_table(weights)
    texts = topics.scored_mentions(topics.topic_records(spark, sf001), topics.fixed_model(spark, sf001), with_text=True)
    cleaned = texts.selectExpr("product", "coalesce(text, '') as text").withColumn("clean_text", models.clean_training("text"))
    judged = models.tokenize(cleaned).withColumn("prediction", linear.class_name(argmax(linear.margins(models.F.col("filtered")))))
    want = {(r.product, r.prediction): r.mentions for r in sentiment_by_product(judged).collect()}
    got = Counter()
    for r in rows:
        got[r.product, r.new_prediction] += r.mentions
    assert got == want
    accuracy = {name: {r.metric: r.value for r in job(spark, sf001).collect()}["accuracy"] for name, job in (
        ("new", training.evaluate_sentiment_model), ("fixed", training.evaluate_fixed_model))}
    used = training.weights_in_use(spark, sf001).count()
    fixed = training.read_table(spark, sf001, "sentiment_weights").count()
    assert used == (weights.count() if accuracy["new"] > accuracy["fixed"] else fixed)


def test_opinion_changes_leaves_out_unusable_mentions(spark, tmp_path):
    """Made-up messages: repeated ones, some without an author, product, valid day or opinion, and one author with two opinions."""
    weights = [(i, name, None, 0.5 * (name == "Neutral")) for i, name in enumerate(["Negative", "Positive", "Neutral", "Irrelevant"])]
    weights += [(0, "Negative", "awful", 2.0), (1, "Positive", "great", 2.0), (3, "Irrelevant", "unrelated", 2.0)]
    spark.createDataFrame(weights, "class_index int, class_name string, term string, weight double").write.parquet(
        f"{tmp_path}/sentiment_weights.parquet")
    said = [("Nimbus", "awful", "ann", "2024-01-02"), (" nimbus ", "great", "ann", "2024-01-01"), ("nimbus", "unrelated", "ann", "2024-01-03"),
            ("nimbus", "great", "ann", "2024-02-30"), ("nimbus", "awful", "bob", "2024-01-01"), ("nimbus", "unrelated", "bob", "2024-01-02"),
            *((product, text, author, "2024-01-01") for text in ("awful", "great")
              for product, author in (("nimbus", None), ("nimbus", "N/A"), (None, "cat"), (" ", "cat"))),
            ("orion", None, "", "2024-01-01"), ("orion", "great", "", "2024-01-01")]
    values = [json.dumps(dict(zip(("product", "text", "author", "created"), row))).encode() for row in said] + [None, None, b"{"]
    # All are sent twice, the second time in reverse order.
    rows = [(None, v, "reddits", 0, i, datetime(2024, 1, 1), 0) for i, v in enumerate(values + values[::-1])]
    spark.createDataFrame(rows, KAFKA_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    found = {tuple(r) for r in products.opinion_changes(spark, str(tmp_path)).collect()}
    assert found == {("nimbus", "Positive", "Negative", 1, 1.0), ("orion", "Neutral", "Positive", 1, 1.0)}
