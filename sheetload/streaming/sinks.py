"""Exactly-once sinks for ``foreachBatch`` micro-batches.

Each micro-batch writes into folders of its own, named by its number, and
overwrites them if it runs again after a failure. So a replayed batch replaces
its own output instead of adding to it.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keyed state lives on the executors' disks and in the checkpoint, not in memory.
_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk."""
    before = {key: spark.conf.get(key, None) for key in _DISK_STATE}
    try:
        for key, value in _DISK_STATE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class AppendLog:
    """Append-only records, one folder for each batch.

    ``fmt`` is ``json`` (UTF-8 JSON lines, null fields kept) or ``parquet``.
    The records must not repeat what earlier batches brought: the stream that
    feeds the log keeps the ids it has seen as state.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, fmt: str = "json"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fmt = fmt

    def read(self) -> DataFrame:
        """All records written so far."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.fmt).schema(self.schema).load(posixpath.join(self.root, "batch_id=*"))

    def append(self, records: DataFrame, batch_id: int) -> None:
        writer = records.select(*self.schema.fieldNames()).write.mode("overwrite").format(self.fmt)
        if self.fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.save(posixpath.join(self.root, f"batch_id={batch_id}"))


class MergedRuns:
    """A table to which each batch adds rows, kept in few runs however many batches there are.

    ``merge`` turns rows of several runs into what they amount to; the order
    and grouping of merges must not matter. Whenever ``FAN`` runs of one
    length are complete they are merged into one, so after n batches a reader
    meets some ``FAN * log(n)`` runs, and each row has been rewritten
    ``log(n)`` times. Merged runs stay in place for readers that began before.
    """

    FAN = 4

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.merge = merge

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """``(first, end)`` of the longest complete runs, of batches below ``before``."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        spans = [(int(m[1]), int(m[2])) for m in (re.fullmatch(r"run-(\d+)-(\d+)", name) for name in names) if m]
        found, at = [], 0
        for first, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            if first >= at and (before is None or end <= before) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(posixpath.join(self._folder(first, end), "_SUCCESS"))):
                found.append((first, end))
                at = end
        return found

    def _folder(self, first: int, end: int) -> str:
        return posixpath.join(self.root, f"run-{first}-{end}")

    def _rows(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._folder(*run) for run in runs))

    def read(self, before: int | None = None) -> DataFrame:
        """What all batches, or those below ``before``, amount to."""
        runs = self.runs(before)
        return self._rows(runs) if len(runs) == 1 else self.merge(self._rows(runs))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        end, span = batch_id + 1, self.FAN
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch_id, end))
        while end % span == 0:
            size = span // self.FAN
            parts = [(first, first + size) for first in range(end - span, end, size)]
            parts = [run for run in parts if path_exists(self.spark, posixpath.join(self._folder(*run), "_SUCCESS"))]
            merged = self.merge(self._rows(parts)).select(*self.schema.fieldNames())
            merged.write.mode("overwrite").parquet(self._folder(end - span, end))
            span *= self.FAN
