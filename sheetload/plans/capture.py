"""Capture jobs over one input location's ``http_events`` table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..operators import calls
from ..operators import events as E
from ..session import new_work_dir, written
from ..sources import tables
from .publish import TableStore


def _events(spark: SparkSession, location: str) -> DataFrame:
    return tables.http_events(spark, location)


def append_json_lines(records: DataFrame, folder: str) -> DataFrame:
    """Append records to a JSON-lines log, nulls included; return the whole log."""
    records.write.mode("append").option("ignoreNullFields", "false").json(folder)
    return records.sparkSession.read.schema(records.schema).json(folder)


def capture_request_log(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Append the API requests to the log ``<root>/request_log``; return the log."""
    root = root or new_work_dir(spark, "capture")
    return append_json_lines(E.request_log(_events(spark, location)), posixpath.join(root, "request_log"))


def capture_response_log(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Append the JSON responses to ``<root>/response_log``; return the log.

    The newest body of each URL is published as a version of the table
    ``<root>/bodies``. The events are read and their bodies parsed once, for both.
    """
    root = root or new_work_dir(spark, "capture")
    accepted = written(E.accepted_responses(_events(spark, location)).drop("shape"), "accepted")
    TableStore(spark, posixpath.join(root, "bodies")).publish(E.newest_per_url(accepted))
    return append_json_lines(E.distinct_events(E.response_records(accepted)), posixpath.join(root, "response_log"))


def url_key(spark: SparkSession, location: str) -> DataFrame:
    return E.url_keys(_events(spark, location))


def latest_body_per_url(spark: SparkSession, location: str) -> DataFrame:
    return E.latest_body_per_url(_events(spark, location))


def api_calls(spark: SparkSession, location: str) -> DataFrame:
    """Every API request with the response it got, if any."""
    return calls.api_calls(_events(spark, location))


def captured_list_records(spark: SparkSession, location: str) -> DataFrame:
    """The records that the captured list pages show, from the newest body of each page."""
    return E.list_records(E.latest_body_per_url(_events(spark, location)))


def api_body_structure(spark: SparkSession, location: str) -> DataFrame:
    """What each API endpoint returns, from all captured JSON bodies."""
    return E.body_structure(_events(spark, location))


def token_response_alerts(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Append an alert for each response with an access token to ``<root>/token_alerts``, without the token."""
    folder = posixpath.join(root or new_work_dir(spark, "capture"), "token_alerts")
    E.token_response_alerts(_events(spark, location)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def flag_json_key(spark: SparkSession, location: str, key: str = "error") -> DataFrame:
    return E.responses_with_key(_events(spark, location), key)


def response_status_summary(spark: SparkSession, location: str) -> DataFrame:
    return E.response_status_summary(_events(spark, location))


def late_event_report(spark: SparkSession, location: str) -> DataFrame:
    ordered = E.with_delivery_order(tables.http_events(spark, location))
    return E.late_event_report(ordered)


def duplicate_event_report(spark: SparkSession, location: str) -> DataFrame:
    return E.duplicate_event_report(_events(spark, location))


def approx_distinct_api_urls(spark: SparkSession, location: str) -> DataFrame:
    return E.approx_distinct_api_urls(_events(spark, location))


def approx_body_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return E.approx_body_size_quantiles(_events(spark, location))


def approx_top_endpoints(spark: SparkSession, location: str) -> DataFrame:
    return E.top_endpoints(_events(spark, location))


# DuckDB statements that state what some of these jobs return, over the same
# tables registered as views under their names; the test suite compares.
URL_KEY_SQL = "SELECT DISTINCT url, md5(url) AS url_key FROM http_events"

CAPTURE_REQUEST_LOG_SQL = """
SELECT DISTINCT event_id,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       method, url, payload
FROM http_events
WHERE kind = 'request' AND contains(url, '/api/')
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH variants AS (SELECT event_id, count(*) AS n FROM (SELECT DISTINCT * FROM http_events) GROUP BY event_id)
SELECT e.event_id, e.deliveries, v.n = 1 AS identical
FROM (SELECT event_id, count(*)::BIGINT AS deliveries FROM http_events GROUP BY event_id HAVING count(*) >= 2) e
JOIN variants v USING (event_id)
"""

APPROX_TOP_ENDPOINTS_SQL = """
SELECT split_part(url, '?', 1) AS endpoint, count(*)::BIGINT AS requests
FROM (SELECT DISTINCT event_id, url FROM http_events WHERE kind = 'request' AND contains(url, '/api/'))
GROUP BY 1 ORDER BY requests DESC, endpoint LIMIT 10
"""
