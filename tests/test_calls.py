"""API calls against one pass over each URL's events."""

from collections import defaultdict
from datetime import timedelta

import pytest

from sheetload.operators import calls

from .conftest import data_dir


@pytest.mark.parametrize("span", [60, 3600])
def test_calls_equal_one_pass_over_each_url(spark, monkeypatch, span):
    monkeypatch.setattr(calls, "SPAN_SECONDS", span)
    events = spark.read.parquet(data_dir("sf0.001") + "/http_events.parquet")
    by_url = defaultdict(dict)
    for e in events.filter("contains(url, '/api/')").collect():
        by_url[e.url][e.ts, e.event_id] = e
    expected = set()
    for found in by_url.values():
        ordered = [found[k] for k in sorted(found)]
        for e, after in zip(ordered, [*ordered[1:], None]):
            if e.kind == "request":
                answered = after and after.kind == "response" and after.ts - e.ts <= timedelta(seconds=60)
                expected.add((e.event_id, e.ts, e.method, e.url, e.payload, *(
                    (after.event_id, after.status, (after.ts - e.ts) // timedelta(microseconds=1)) if answered else (None,) * 3)))
    rows = [tuple(r) for r in calls.api_calls(events).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and any(r[5] for r in rows)
