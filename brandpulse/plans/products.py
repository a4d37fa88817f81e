"""Reports that compare products: their audiences, reach, complaints, and the words in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.counts import display_count
from brandpulse.functions.text import (
    clean_forum, clean_tweet, normalized_product, parse_day, split_spaces, trimmed_product, utc_day)
from brandpulse.models import issues
from brandpulse.operators import overlap
from brandpulse.operators.cards import collect_tweets
from brandpulse.operators.collection import broadcast_if_small
from brandpulse.operators.correction import corrected_shares, mistake_rates
from brandpulse.operators.messages import (
    decode_messages, score_forum_records, score_messages, scored_forum_days, scored_mentions)
from brandpulse.operators.phases import share_phases
from brandpulse.operators.scoring import add_prediction, filter_stop_words
from brandpulse.plans.topics import fixed_model, topic_records
from brandpulse.plans.training import confusion_matrix_fixed, fit_vocabulary
from brandpulse.session import scratch_location
from brandpulse.sources.sinks import note_latest, save_table
from brandpulse.sources.pages import parse_cards
from brandpulse.sources.tables import read_table
from brandpulse.sources.topics import KEY_COLUMNS, REDDITS, TWEETS, decode_forum

MIN_COMPLAINTS = 5
ISSUES = 20


def product_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that the same forum authors write about, with how much their audiences overlap."""
    rows = decode_forum(topic_records(spark, base, REDDITS)).select(normalized_product("product").alias("product"), "author")
    rows = rows.where(F.col("product").isNotNull() & F.col("author").isNotNull() & (F.col("author") != "N/A"))
    found = overlap.shared_members(rows, "product", "author")
    either = F.col("members_a") + F.col("members_b") - F.col("shared")
    return found.select(F.col("group_a").alias("product_a"), F.col("group_b").alias("product_b"),
                        F.col("members_a").alias("authors_a"), F.col("members_b").alias("authors_b"),
                        F.col("shared").alias("shared_authors"), (F.col("shared") / either).alias("overlap"))


def product_complaint_terms(spark: SparkSession, base: str, least: int = MIN_COMPLAINTS) -> DataFrame:
    """Per product, terms of at least ``least`` negative mentions and how typical they are of complaints.

    ``lift`` is the term's share of the product's negative mentions over its share of all of them.
    """
    scored = scored_mentions(topic_records(spark, base), fixed_model(spark, base), with_text=True)
    terms = F.array_remove(F.array_distinct(filter_stop_words(split_spaces("cleaned"))), "")
    # The null term stands for the mention itself, so the totals come from the same count.
    each = scored.select("product", (F.col("prediction") == "Negative").alias("negative"),
                         F.explode(F.concat(F.array(F.lit(None).cast("string")), terms)).alias("term"))
    counts = each.groupBy("product", "term").agg(
        F.count(F.when(F.col("negative"), 1)).alias("negative_mentions"), F.count(F.lit(1)).alias("mentions"))
    own = Window.partitionBy("product")

    def total(column: str):
        return F.max(F.when(F.col("term").isNull(), F.col(column))).over(own)

    lift = (F.col("negative_mentions") / F.col("all_negative")) / (F.col("mentions") / F.col("all_mentions"))
    return (counts.where((F.col("negative_mentions") >= least) | F.col("term").isNull())
            .withColumn("all_negative", total("negative_mentions")).withColumn("all_mentions", total("mentions"))
            .where(F.col("term").isNotNull())
            .select("product", "term", "negative_mentions", "mentions", lift.alias("lift")))


def product_tweet_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per product and predicted sentiment, the collected tweets that name the product and their views."""
    names = read_table(spark, base, "labelled_tweets").select(normalized_product("product").alias("name")) \
        .where(F.col("name").isNotNull()).distinct()
    scored = add_prediction(collect_tweets(parse_cards(read_table(spark, base, "timeline_pages"))), fixed_model(spark, base), "content", "tweet")
    rows = scored.select("prediction", display_count("analytics_cnt").alias("views"),
                         F.lower("content").alias("text"))
    named = overlap.containing(rows, "text", ["prediction", "views"], names)
    counts = named.groupBy(F.col("name").alias("product"), "prediction").agg(
        F.count(F.lit(1)).alias("tweets"), F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"))
    total = F.sum("views").over(Window.partitionBy("product"))
    return counts.withColumn("view_share", F.try_divide(F.col("views").cast("double"), total))


def vocabulary_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and UTC day, how many words of its messages the trained model's vocabulary knows."""
    # At most as many terms as the vocabulary's size allows.
    known = broadcast_if_small(fit_vocabulary(spark, base).select("term", F.lit(True).alias("known")))
    records = topic_records(spark, base).withColumn("day", utc_day(F.unix_micros("timestamp") / F.lit(1_000_000)))
    decoded = decode_forum(records, ["topic", "day"])
    cleaned = F.when(F.col("topic") == TWEETS, clean_tweet("text")).otherwise(clean_forum("text"))
    tokens = F.array_remove(filter_stop_words(split_spaces(cleaned)), "")
    # A message without tokens keeps one row, whose place is null.
    each = decoded.select("topic", "day", F.posexplode_outer(tokens).alias("place", "term")).join(known, "term", "left")
    counts = each.groupBy("topic", "day").agg(
        F.count(F.when(F.coalesce("place", F.lit(0)) == 0, 1)).alias("messages"), F.count("place").alias("tokens"),
        F.count("known").alias("known_tokens"))
    return counts.withColumn("coverage", F.try_divide(F.col("known_tokens").cast("double"), F.col("tokens")))


def opinion_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per product, how opinions of authors who wrote about it more than once changed from first to latest mention.

    A message that was sent again counts once, as its earliest copy.
    """
    log = topic_records(spark, base, REDDITS).where(F.col("value").isNotNull())
    sent = log.groupBy("topic", "value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("sent"))
    scored = score_forum_records(sent, fixed_model(spark, base), ["sent"]).select(
        normalized_product("product").alias("product"), "author", "prediction",
        F.struct(parse_day("created").alias("day"), "sent").alias("at"))
    told = (F.col("product").isNotNull() & (F.col("author") != "N/A") & F.col("at.day").isNotNull()
            & (F.col("prediction") != "Irrelevant"))
    # Other mentions lose their author and are not counted. A filter on them would be moved to
    # the scan, as all of this comes from the value, and parse every copy again for each condition.
    authors = scored.withColumn("author", F.when(told, F.col("author"))).groupBy("product", "author").agg(
        F.count("author").alias("n"), F.min(F.struct("at", "prediction")).alias("first"),
        F.max(F.struct("at", "prediction")).alias("latest")).where("n > 1")
    counts = authors.groupBy("product", F.col("first.prediction").alias("first_prediction"),
                             F.col("latest.prediction").alias("latest_prediction")).agg(F.count(F.lit(1)).alias("authors"))
    total = F.sum("authors").over(Window.partitionBy("product", "first_prediction"))
    return counts.withColumn("share", F.col("authors") / total)


def corrected_sentiment_shares(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment shares per product, as counted and corrected for the mistakes the model makes on labelled rows."""
    model = fixed_model(spark, base)
    names = list(model.class_names)
    seen = {(r.label, r.prediction): r.rows for r in confusion_matrix_fixed(spark, base).collect()}
    mentions = scored_mentions(topic_records(spark, base), model).groupBy("product").agg(
        F.array(*[F.count(F.when(F.col("prediction") == n, 1)) for n in names]).alias("counts"))
    both = mentions.withColumn("corrected", corrected_shares(F.col("counts"), mistake_rates(seen, names)))
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    classes = F.arrays_zip(F.array(*map(F.lit, names)).alias("name"), "counts", "corrected")
    return both.select("product", total.alias("total"), F.inline(classes)).select(
        "product", F.col("name").alias("class_name"), F.col("counts").alias("mentions"),
        (F.col("counts") / F.col("total")).alias("counted_share"), F.col("corrected").alias("corrected_share"))


def opinion_phases(spark: SparkSession, base: str) -> DataFrame:
    """Per product, the periods in which its share of negative forum mentions was steady."""
    days = scored_forum_days(topic_records(spark, base, REDDITS), fixed_model(spark, base))
    return share_phases(days.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("mentions"), F.count(F.when(F.col("prediction") == "Negative", 1)).alias("negative")))


def complaint_issues(spark: SparkSession, base: str, count: int = ISSUES) -> DataFrame:
    """Every negative message with the issue it is about, one of ``count`` found by the words of all of them.

    A table of the issues is stored as well: their most typical terms, and their complaints
    per product. Its folder is noted as the latest ``complaint_issue_terms``.
    """
    decoded = decode_messages(topic_records(spark, base), KEY_COLUMNS)
    negative = score_messages(decoded, fixed_model(spark, base)).where(F.col("prediction") == "Negative")
    words = F.array_remove(filter_stop_words(split_spaces("cleaned")), "")
    folder = scratch_location(spark, "complaint_issues")
    complaints = save_table(negative.select(*KEY_COLUMNS, trimmed_product("product").alias("product"), words.alias("words")),
                            f"{folder}/complaints")
    found = issues.add_issue(complaints, "words", issues.fit_issues(complaints, "words", count))
    sizes = found.where("issue is not null").groupBy("issue", "product").agg(F.count(F.lit(1)).alias("complaints"))
    sizes.join(issues.typical_terms(found, "words"), "issue", "left").write.parquet(f"{folder}/issues")
    note_latest(spark, "complaint_issue_terms", base, f"{folder}/issues")
    return found.select(*KEY_COLUMNS, "product", "issue")
