"""Captured HTTP traffic: request and response logs, body store, alerts.

Input rows follow the capture schema ``event_id, ts, kind, method, url,
payload, status, body``. A redelivered event repeats its ``event_id`` with
identical values, so "one row per event" is a ``dropDuplicates`` on
``event_id`` (a partially aggregated shuffle). Bodies are judged or measured
before that and do not take part in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import jsonbody as J
from ..functions import urls as U

# Rows per block of the delivery sequence in the late-event scan: a running
# maximum is computed inside blocks (bounded work per task) and carried
# across blocks through a table of one row per block.
DELIVERY_BLOCK_ROWS = 1 << 20


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event. Drop what isn't needed before, as the rest is shuffled."""
    return events.dropDuplicates(["event_id"])


def api_requests(events: DataFrame) -> DataFrame:
    """API requests as they were delivered, so a redelivered one comes again."""
    return events.filter((F.col("kind") == "request") & U.is_api_url(F.col("url")))


def api_responses(events: DataFrame) -> DataFrame:
    """API responses (any status) as they were delivered, with their body's JSON shape."""
    rows = events.filter((F.col("kind") == "response") & U.is_api_url(F.col("url")))
    return rows.withColumn("shape", J.json_shape(F.col("body")))


def accepted_responses(events: DataFrame) -> DataFrame:
    """API responses whose body is one complete JSON value, as they were delivered."""
    return api_responses(events).filter(F.col("shape.accepted"))


def request_records(requests: DataFrame) -> DataFrame:
    """Request log records: event_id, timestamp (UTC text), method, url, payload."""
    return requests.select("event_id", U.utc_text(F.col("ts")).alias("timestamp"), "method", "url", "payload")


def response_records(accepted: DataFrame) -> DataFrame:
    """Response log records: event_id, timestamp (UTC text), url, status and the file named by the URL's key."""
    return accepted.select(
        "event_id", U.utc_text(F.col("ts")).alias("timestamp"), "url", "status",
        F.concat(U.url_key(F.col("url")), F.lit(".json")).alias("file"),
    )


def request_log(events: DataFrame) -> DataFrame:
    """One request log record for each API request."""
    return distinct_events(request_records(api_requests(events)))


def response_log(events: DataFrame) -> DataFrame:
    """One response log record for each API response with a JSON body."""
    return distinct_events(response_records(accepted_responses(events)))


def url_keys(events: DataFrame) -> DataFrame:
    return events.select("url").distinct().select("url", U.url_key(F.col("url")).alias("url_key"))


def newest_per_url(candidates: DataFrame) -> DataFrame:
    """Per URL, the candidate with the greatest (ts, event_id).

    A grouped ``max_by``, so a hot URL collapses map-side and an older event
    delivered late never wins over a newer one.
    """
    return (
        candidates.groupBy("url")
        .agg(F.max_by(F.struct("event_id", "ts", "status", "body"), F.struct("ts", "event_id")).alias("b"))
        .select(U.url_key(F.col("url")).alias("url_key"), "url", "b.event_id", "b.ts", "b.status", "b.body")
    )


def latest_body_per_url(events: DataFrame) -> DataFrame:
    """The newest JSON body of each API URL; a repeated delivery changes nothing."""
    return newest_per_url(accepted_responses(events))


def list_records(bodies: DataFrame) -> DataFrame:
    """The items that the bodies of list pages hold, one row per item object.

    ``bodies`` has ``url`` and ``body``. Returns url, position in the list,
    resource (the list's name, from the URL), code, name and balance.
    """
    return bodies.select("url", F.explode(J.list_items(F.col("body"))).alias("item")).select(
        "url", "item.position", U.resource(F.col("url")).alias("resource"), "item.code", "item.name", "item.balance")


def body_structure(events: DataFrame) -> DataFrame:
    """What each endpoint's JSON bodies hold: every member at any depth, its types and how often it occurs.

    ``path`` leads from the whole body (empty) to a value, by ``.name`` for a
    member and ``[]`` for any element of an array. ``bodies`` counts the
    bodies with such a value, ``occurrences`` the values.
    """
    responses = events.filter((F.col("kind") == "response") & U.is_api_url(F.col("url")))
    found = responses.select("event_id", U.endpoint_template(F.col("url")).alias("endpoint"), J.json_members(F.col("body")).alias("members"))
    return (
        distinct_events(found).select("endpoint", F.explode("members").alias("m"))
        .groupBy("endpoint", "m.path", "m.type")
        .agg(F.count(F.lit(1)).alias("bodies"), F.sum("m.occurrences").alias("occurrences"))
    )


def responses_with_key(events: DataFrame, key: str) -> DataFrame:
    """Accepted responses whose object body has the top-level member ``key``.

    Only event_id, ts, url and status are returned, never the member's value.
    """
    rows = accepted_responses(events).filter(J.has_top_level_key(F.col("shape.keys"), key))
    return distinct_events(rows.select("event_id", "ts", "url", "status"))


def token_response_alerts(events: DataFrame) -> DataFrame:
    return responses_with_key(events, "access_token")


def response_status_summary(events: DataFrame) -> DataFrame:
    rows = distinct_events(api_responses(events).select("event_id", "url", "status", "shape.accepted"))
    return rows.groupBy(U.endpoint(F.col("url")).alias("endpoint"), "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("accepted")).alias("kept"),
    ).withColumn("dropped", F.col("responses") - F.col("kept"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Events delivered more than once, and whether all copies are identical."""
    whole = F.struct(*[F.col(c) for c in events.columns])
    return (
        events.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
        .filter(F.col("deliveries") >= 2)
        .select("event_id", "deliveries", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def with_delivery_order(events: DataFrame) -> DataFrame:
    """Add the delivery position of each row of a file-backed capture table.

    Delivery order is file order, then row order inside the file, taken from
    the Parquet reader's row index so that it is data, not partition luck.
    """
    return events.select(
        "*",
        F.col("_metadata.file_path").alias("delivered_file"),
        F.col("_metadata.row_index").alias("delivered_row"),
    )


def late_event_report(events: DataFrame, block_rows: int = DELIVERY_BLOCK_ROWS) -> DataFrame:
    """Events delivered after an event with a later timestamp, with the lag.

    ``events`` needs ``delivered_file`` and ``delivered_row``
    (:func:`with_delivery_order`). Repeated deliveries count at their first
    position. The running maximum of earlier timestamps is computed per block
    of the sequence, then combined with a prefix maximum over blocks.
    """
    first = events.groupBy("event_id").agg(
        F.min(F.struct("delivered_file", "delivered_row", "ts")).alias("d")
    ).select(
        "event_id", F.col("d.delivered_file").alias("f"), F.col("d.delivered_row").alias("r"),
        F.col("d.ts").alias("ts"),
    ).withColumn("blk", F.floor(F.col("r") / F.lit(block_rows)))
    blocks = first.groupBy("f", "blk").agg(F.max("ts").alias("block_max"))
    before = Window.orderBy("f", "blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("f", "blk", F.max("block_max").over(before).alias("prior_blocks_max"))
    inside = Window.partitionBy("f", "blk").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    scanned = first.withColumn("prior_in_block", F.max("ts").over(inside)).join(blocks, ["f", "blk"])
    prior = F.greatest(F.col("prior_in_block"), F.col("prior_blocks_max"))
    return (
        scanned.withColumn("prior", prior)
        .filter(F.col("prior") > F.col("ts"))
        .select("event_id", "ts", (F.unix_micros("prior") - F.unix_micros("ts")).alias("lag_us"))
    )


# -- estimates ------------------------------------------------------------------

THETA_LG_NOMINAL = 14


def approx_distinct_api_urls(events: DataFrame) -> DataFrame:
    """Distinct accepted API URLs per UTC day, by mergeable theta sketches.

    Exact below 2**14 URLs a day, about 0.8% relative error above.
    """
    rows = accepted_responses(events)
    return rows.groupBy(U.utc_day(F.col("ts")).alias("day")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("url", THETA_LG_NOMINAL)).cast("bigint").alias("urls")
    )


def approx_body_size_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile body size (UTF-8 bytes) per endpoint."""
    rows = events.filter(
        (F.col("kind") == "response") & U.is_api_url(F.col("url")) & F.col("body").isNotNull()
    )
    sizes = distinct_events(rows.select("event_id", U.endpoint(F.col("url")).alias("endpoint"),
                                        F.octet_length("body").cast("bigint").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return sizes.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("responses"), q.alias("q")
    ).select("endpoint", "responses", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def top_endpoints(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested API endpoints with their request counts.

    Counting is a two-phase aggregation (per-task partial counts, then a
    shuffle of one row per endpoint and task), so a hot endpoint costs one
    row per task; the final top-k keeps only ``k`` rows per partition.
    """
    rows = distinct_events(api_requests(events).select("event_id", U.endpoint(F.col("url")).alias("endpoint")))
    counts = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.orderBy(F.col("requests").desc(), F.col("endpoint")).limit(k)
