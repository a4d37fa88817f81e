"""Message validation against a plain-Python reading of every stored record."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from brandpulse.plans.topics import topic_records
from brandpulse.sources.topics import message_errors


def _reject_constant(name):
    raise ValueError(name)


def expected_reason(topic: str, value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"), parse_constant=_reject_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if not isinstance(obj.get("text"), str):
        return "missing_text"
    if topic == "reddits":
        score = obj.get("score")
        if score is not None and not (type(score) is int and -2**31 <= score < 2**31):
            return "bad_score"
        created = obj.get("created")
        if created is not None:
            ok = isinstance(created, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", created)
            if ok:
                try:
                    dt.date.fromisoformat(created)
                except ValueError:
                    ok = False
            if not ok:
                return "bad_created"
    return None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reasons_match_python_json(spark, data_root, data):
    base = os.path.join(data_root, data)
    records = topic_records(spark, base)
    want = {}
    for r in records.select("topic", "partition", "offset", "value").collect():
        reason = expected_reason(r.topic, None if r.value is None else bytes(r.value))
        if reason:
            want[(r.topic, r.partition, r.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in message_errors(records).collect()}
    assert got == want
