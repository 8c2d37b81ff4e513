"""Streams equal their batch jobs whatever the micro-batch boundaries."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetload.operators import events as E
from sheetload.streaming.capture import CaptureSinks, run_capture
from sheetload.streaming.sinks import MergedRuns

from .conftest import data_dir


def _split_capture(src: str, folder: str, parts: int) -> None:
    """Write the capture table as ``parts`` files in delivery order."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_capture_stream_equals_batch_across_restarts(spark, scratch):
    src = data_dir("sf0.001") + "/http_events.parquet"
    folder = os.path.join(scratch, "events")
    _split_capture(src, folder, 6)
    schema = spark.read.parquet(src).schema
    root = os.path.join(scratch, "capture")
    ckpt = os.path.join(root, "_checkpoint")
    sinks = CaptureSinks(spark, root)

    # first run sees the first files only, then a restart picks up the rest
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    for name in sorted(os.listdir(folder))[:3]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(first)
    run_capture(stream, sinks, ckpt)
    for name in sorted(os.listdir(folder))[3:]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(first)
    run_capture(stream, sinks, ckpt)

    batch = spark.read.parquet(src)
    assert _bag(sinks.request_log()) == _bag(E.request_log(batch))
    assert _bag(sinks.response_log()) == _bag(E.response_log(batch))
    assert _bag(sinks.token_alerts()) == _bag(E.token_response_alerts(batch))
    assert _bag(sinks.latest_bodies()) == _bag(E.latest_body_per_url(batch))


def test_replayed_and_redelivered_events_are_written_once(spark, scratch):
    src = data_dir("sf0.001") + "/http_events.parquet"
    batch = spark.read.parquet(src)
    sinks = CaptureSinks(spark, os.path.join(scratch, "capture"))
    new = sinks.new_events(batch)
    sinks.process(new, 0)
    sinks.process(new, 0)
    assert _bag(sinks.request_log()) == _bag(E.request_log(batch))

    folder, root = os.path.join(scratch, "events"), os.path.join(scratch, "again")
    os.makedirs(folder)
    sinks = CaptureSinks(spark, root)
    for name in ("first", "second"):  # everything is delivered again after a restart
        shutil.copy(src, os.path.join(folder, f"{name}.parquet"))
        run_capture(spark.readStream.schema(batch.schema).parquet(folder), sinks, os.path.join(root, "_checkpoint"))
    assert _bag(sinks.request_log()) == _bag(E.request_log(batch))
    assert _bag(sinks.response_log()) == _bag(E.response_log(batch))
    assert _bag(sinks.token_alerts()) == _bag(E.token_response_alerts(batch))


def test_many_batches_leave_few_runs(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = MergedRuns(spark, os.path.join(scratch, "runs"), schema, lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    for i in range(21):
        table.add(spark.createDataFrame([(i % 3, i), (3, -i)], schema), i)
    assert table.runs() == [(0, 16), (16, 20), (20, 21)]
    assert _bag(table.read()) == [(0, 18), (1, 19), (2, 20), (3, 0)]
    assert table.runs(before=18) == [(0, 16), (16, 17), (17, 18)]
    table.add(spark.createDataFrame([(0, 100)], schema), 19)  # the batch runs again and brings something else
    assert _bag(table.read(before=20)) == [(0, 100), (1, 16), (2, 17), (3, 0)]
