"""Capture logs maintained from the live HTTP-event stream.

The stream is read with Structured Streaming. Bodies are judged first; then
the ids of all events seen are kept as state on disk, so a redelivered event
goes no further, whenever it comes. What is left reaches the sinks in
micro-batches (``foreachBatch``), whose writes replace themselves if a batch
runs again (see :mod:`.sinks`). The end result equals the batch job on the
same events whatever the batch boundaries, restarts and delays.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..functions import jsonbody as J
from ..functions import urls as U
from ..operators import events as E
from ..session import new_work_dir
from ..sources import tables
from .sinks import AppendLog, MergedRuns, disk_state

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("timestamp", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("payload", T.StringType()),
])
RESPONSE_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("timestamp", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("file", T.StringType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
])
BODY_SCHEMA = T.StructType([
    T.StructField("url_key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
])


def capture_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``http_events`` of a location as a file stream (new files, in order)."""
    path = tables.table_path(location, "http_events")
    schema = tables.http_events(spark, location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


class CaptureSinks:
    """The request log, response log, body store and token alerts of one capture."""

    def __init__(self, spark: SparkSession, root: str, request_log: bool = True,
                 response_log: bool = True, bodies: bool = True, alerts: bool = True):
        self.spark = spark
        self.root = root
        self.requests = AppendLog(spark, posixpath.join(root, "requests"), REQUEST_LOG_SCHEMA) if request_log else None
        self.responses = AppendLog(spark, posixpath.join(root, "responses"), RESPONSE_LOG_SCHEMA) if response_log else None
        self.alerts = AppendLog(spark, posixpath.join(root, "token_alerts"), ALERT_SCHEMA, fmt="parquet") if alerts else None
        self.bodies = MergedRuns(spark, posixpath.join(root, "bodies"), BODY_SCHEMA, E.newest_per_url) if bodies else None

    def new_events(self, stream: DataFrame) -> DataFrame:
        """What the sinks take of ``stream``, each event once; a body only if it is stored."""
        request, judged = F.col("kind") == "request", self.responses or self.alerts or self.bodies
        kinds = [kind for kind, wanted in (("request", self.requests), ("response", judged)) if wanted]
        events = stream.filter(F.col("kind").isin(kinds) & U.is_api_url(F.col("url")))
        token = F.lit(None).cast("boolean")
        if judged:
            events = events.withColumn("shape", J.json_shape(F.when(~request, F.col("body")))).filter(request | F.col("shape.accepted"))
            token = J.has_top_level_key(F.col("shape.keys"), "access_token")
        return E.distinct_events(events.select(
            "event_id", "ts", "kind", "method", "url", "status", F.when(request, F.col("payload")).alias("payload"),
            F.when(~request, F.col("body") if self.bodies else F.lit(None).cast("string")).alias("body"), token.alias("token")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of :meth:`new_events`."""
        events = batch.persist()
        try:
            responses = events.filter(F.col("kind") == "response")
            if self.requests:
                self.requests.append(E.request_records(events.filter(F.col("kind") == "request")), batch_id)
            if self.responses:
                self.responses.append(E.response_records(responses), batch_id)
            if self.alerts:
                self.alerts.append(responses.filter("token"), batch_id)
            if self.bodies:
                self.bodies.add(E.newest_per_url(responses), batch_id)
        finally:
            events.unpersist()

    # Views of what the stream has written so far.
    def request_log(self) -> DataFrame:
        return self.requests.read()

    def response_log(self) -> DataFrame:
        return self.responses.read()

    def token_alerts(self) -> DataFrame:
        return self.alerts.read()

    def latest_bodies(self) -> DataFrame:
        return self.bodies.read()


def run_capture(stream: DataFrame, sinks: CaptureSinks, checkpoint: str, available_now: bool = True):
    """Start the capture query; with ``available_now`` wait until it drains."""
    writer = sinks.new_events(stream).writeStream.foreachBatch(sinks.process).option("checkpointLocation", checkpoint)
    with disk_state(sinks.spark):
        if not available_now:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


def _run(spark: SparkSession, location: str, **which) -> CaptureSinks:
    root = new_work_dir(spark, "capture")
    sinks = CaptureSinks(spark, root, **which)
    run_capture(capture_stream(spark, location), sinks, posixpath.join(root, "_checkpoint"))
    return sinks


def stream_request_log(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, response_log=False, bodies=False, alerts=False).request_log()


def stream_response_log(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, request_log=False, alerts=False).response_log()


def stream_latest_bodies(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, request_log=False, response_log=False, alerts=False).latest_bodies()


def stream_token_alerts(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, request_log=False, response_log=False, bodies=False).token_alerts()
