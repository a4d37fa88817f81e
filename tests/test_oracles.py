"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from brandpulse.plans import forum, products, streams, topics, training, tweets, watch
from brandpulse.plans.reference_sql import REFERENCE_SQL
from compare import diff, duck, spark_rows, sql_rows

JOBS = {}
for module in (topics, forum, training, tweets, streams, watch, products):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert set(JOBS) == set(REFERENCE_SQL)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, data, name):
    base = os.path.join(data_root, data)
    df = JOBS[name](spark, base)
    got = spark_rows(df, 6)
    want = sql_rows(duck(base), REFERENCE_SQL[name], df.columns, 6)
    assert got == want, diff(got, want)
