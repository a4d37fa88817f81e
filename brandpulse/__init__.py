"""brandpulse: brand-sentiment analytics as Spark DataFrame jobs.

The package turns forum crawl logs, a Kafka-shaped message log and stored
timeline pages into product mentions, cleans their text, scores them with a
linear four-class sentiment model (Negative, Positive, Neutral, Irrelevant),
trains and evaluates such models with Spark ML, and reports sentiment per
product, community and day, in batch or with Structured Streaming.

Layout:

* ``functions``  column expressions: text cleaning, stop words, counts, days
* ``sources``    readers and writers: tables, topics, CSV, HTML pages
* ``operators``  DataFrame to DataFrame operators (snapshots, threads, cards,
                 collection, scoring, reports, approximate statistics)
* ``models``     Spark ML training, evaluation and the saveable cleaning stage
* ``streaming``  Structured Streaming jobs over the topic and page logs
* ``plans``      end-to-end jobs of ``(spark, base_dir)`` over stored tables
"""

__all__ = ["functions", "sources", "operators", "models", "streaming", "plans"]
