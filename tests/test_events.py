"""Capture operators on small event tables built here, plus brute-force checks."""

from datetime import datetime, timedelta, timezone

import pytest

from sheetload.functions.jsonbody import _shape
from sheetload.operators import events as E

from .conftest import data_dir

SCHEMA = ("event_id bigint, ts timestamp, kind string, method string, url string, payload string, "
          "status int, body string")
T = datetime(2026, 1, 5, tzinfo=timezone.utc)


@pytest.mark.parametrize("body,accepted", [
    ("null", True), ("5", True), ('{"a":1,"a":2}', True), ("NaN", True), (' [1, 2] ', True),
    ("", False), ("<html></html>", False), ('{"a": 1', False), ('{"a": 1} x', False), (None, False),
])
def test_json_acceptance(body, accepted):
    assert _shape(body)[0] is accepted


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_url_filter_and_bodies(spark):
    # made-up traffic for the test; the token values are not real
    rows = [
        (1, T, "response", "GET", "/x?next=/api/a", None, 200, '{"access_token": null}'),
        (2, T, "response", "GET", "/API/a", None, 200, "{}"),
        (3, T, "response", "GET", "/api", None, 200, "{}"),
        (4, T, "response", "GET", "/api/b", None, 500, '{"error": "x"}'),
        (5, T + timedelta(seconds=1), "response", "GET", "/api/b", None, 200, "<html>"),
        (6, T, "response", "GET", "/api/c", None, 200, '{"a": {"access_token": "made-up"}}'),
        (7, T, "response", "GET", "/api/c", None, 200, '["access_token"]'),
        (6, T, "response", "GET", "/api/c", None, 200, '{"a": {"access_token": "made-up"}}'),
    ]
    ev = _events(spark, rows)
    log = {r["event_id"] for r in E.response_log(ev).collect()}
    assert log == {1, 4, 6, 7}
    latest = {r["url"]: r["event_id"] for r in E.latest_body_per_url(ev).collect()}
    assert latest["/api/b"] == 4
    alerts = [r["event_id"] for r in E.token_response_alerts(ev).collect()]
    assert alerts == [1]
    assert "body" not in E.token_response_alerts(ev).columns


def test_late_events_compete_by_time(spark):
    rows = [
        (1, T + timedelta(minutes=5), "response", "GET", "/api/a", None, 200, '{"v": 1}'),
        (2, T, "response", "GET", "/api/a", None, 200, '{"v": 0}'),
    ]
    latest = E.latest_body_per_url(_events(spark, rows)).first()
    assert latest["event_id"] == 1


def test_late_event_report_matches_brute_force(spark):
    path = data_dir("sf0.01") + "/http_events.parquet"
    ev = spark.read.parquet(path)
    got = {r["event_id"]: r["lag_us"] for r in E.late_event_report(E.with_delivery_order(ev), block_rows=997).collect()}
    import pyarrow.parquet as pq
    table = pq.read_table(path, columns=["event_id", "ts"]).to_pylist()
    seen, best, expected = set(), None, {}
    for r in table:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        if best is not None and best > r["ts"]:
            expected[r["event_id"]] = int((best - r["ts"]) / timedelta(microseconds=1))
        best = r["ts"] if best is None or r["ts"] > best else best
    assert got == expected
