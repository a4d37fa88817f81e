"""Session settings and shared storage locations.

Jobs that cut lineage or keep state write to the shared folder named by
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder unless the session runs in local mode and names no folder at all.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Names the layout of stored results and stream state; a change of what a job
# stores or of a stream's plan gets a new version, so old state is never reused.
LAYOUT_VERSION = "6"
OUTPUT_CONF = "spark.brandpulse.output.dir"
# Brokers of the live message topics; unset, jobs read and write stored copies.
BROKERS_CONF = "spark.brandpulse.kafka.servers"
# Connector of the result store (parquet unless set), the option that names a table there, and
# one setting per connection option below the prefix.
STORE_CONF = "spark.brandpulse.store.format"
STORE_TABLE_CONF = "spark.brandpulse.store.tableOption"
STORE_OPTION_PREFIX = "spark.brandpulse.store.option."

_local_fallback: dict[str, str] = {}


def build_session(app_name: str = "brandpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew joins on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Stored pages can be large: hand them to the parser a few hundred at a time.
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``. A local-mode session without one gets a
    fresh folder of its own; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        key = spark.sparkContext.applicationId
        if key not in _local_fallback:
            _local_fallback[key] = tempfile.mkdtemp(prefix="brandpulse-ckpt-")
        root = _local_fallback[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they write: ``spark.brandpulse.output.dir``,
    else a ``brandpulse`` folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/brandpulse"


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for the table ``name`` derived from the input ``source``.

    The same input always maps to the same folder, so a rerun finds what an
    earlier run stored and idempotent writers can skip rows already there.
    """
    if "://" not in source:
        source = os.path.abspath(source)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/tables/v{LAYOUT_VERSION}/{name}-{digest}"


def topic_location(spark: SparkSession, topic: str) -> str:
    """The one folder that holds the stored messages of ``topic``; jobs append to it."""
    return f"{output_root(spark)}/topics/{topic}"


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job (never reused, never cleared by path)."""
    return f"{output_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def brokers(spark: SparkSession) -> str | None:
    """Addresses of the live topics' brokers, if the session names any."""
    return spark.conf.get(BROKERS_CONF, None) or None


def store_options(spark: SparkSession) -> dict[str, str]:
    """Connection options of the result store, as the session's settings give them."""
    return {k[len(STORE_OPTION_PREFIX):]: v for k, v in spark.conf.getAll.items() if k.startswith(STORE_OPTION_PREFIX)}
