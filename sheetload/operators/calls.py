"""Calls to the API: each captured request with the response it got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import urls as U
from .events import distinct_events

# A response that comes later answers nothing.
PATIENCE_SECONDS = 60
# Events of one URL are ordered within spans of this length, so that a URL that
# is polled all day is the work of many tasks. Not shorter than the patience.
SPAN_SECONDS = 3600


def api_calls(events: DataFrame) -> DataFrame:
    """One row per API request: event_id, ts, method, url, payload, response_id, status and duration_us.

    The response is the event that directly follows the request among those of
    its URL, by time and then by id, if it is one and comes soon enough; else
    the last three columns are null. Repeated deliveries count once, and the
    order of delivery doesn't matter.
    """
    rows = distinct_events(events.filter(U.is_api_url(F.col("url"))).select(
        "event_id", "ts", "kind", "method", "url", "payload", "status"))
    rows = rows.withColumn("span", F.floor(F.unix_micros("ts") / (SPAN_SECONDS * 1_000_000)))
    event = F.struct("ts", "event_id", "kind", "status")
    within = Window.partitionBy("url", "span").orderBy("ts", "event_id")
    # The event after the last of a span is the first of the next; in a span further on it would be too late.
    following = rows.groupBy("url", (F.col("span") - 1).alias("span")).agg(F.min(event).alias("later"))
    paired = rows.withColumn("after", F.lead(event).over(within)).filter(F.col("kind") == "request").join(
        following, ["url", "span"], "left")
    after = F.coalesce("after", "later")
    duration = F.unix_micros(after["ts"]) - F.unix_micros("ts")
    answered = (after["kind"] == "response") & (duration <= PATIENCE_SECONDS * 1_000_000)
    return paired.select("event_id", "ts", "method", "url", "payload", F.when(answered, after["event_id"]).alias("response_id"),
                         F.when(answered, after["status"]).alias("status"), F.when(answered, duration).alias("duration_us"))
