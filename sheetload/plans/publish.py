"""All-or-nothing table publishing on plain Parquet folders.

A table location holds one folder per version (``v=<tag>``). A version is
written completely first; only then does a small ``_PUBLISHED`` marker
(holding the version's metadata as JSON) appear in it. Readers take the
greatest published version, so a failed or running write is never seen,
and the previous version stays readable. Assumes one writer per table.

Versions that differ little need no copy each. A version may hold only the rows
that its load changed and name the earlier versions that it builds on, or hold
no rows of its own but name a history (``<root>/history``) and the batch to
read it at.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..operators.changes import latest
from ..operators.versions import as_of

MARKER = "_PUBLISHED"


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [st.getPath().getName() for st in self.fs.listStatus(self.path(p)) if st.isDirectory()]

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def rename(self, old: str, new: str) -> None:
        if not self.fs.rename(self.path(old), self.path(new)):
            raise OSError(f"cannot rename {old} to {new}")

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def new_version_tag() -> str:
    """A tag that sorts after every earlier tag of this writer."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A versioned Parquet table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _dir(self, tag: str) -> str:
        return posixpath.join(self.root, f"v={tag}")

    def published(self) -> list[str]:
        tags = [d[2:] for d in self._fs.list_dirs(self.root) if d.startswith("v=")]
        return sorted(t for t in tags if self._fs.exists(posixpath.join(self._dir(t), MARKER)))

    def current(self) -> str | None:
        tags = sorted((d[2:] for d in self._fs.list_dirs(self.root) if d.startswith("v=")), reverse=True)
        return next((t for t in tags if self._fs.exists(posixpath.join(self._dir(t), MARKER))), None)

    def find(self, predicate) -> str | None:
        """The newest published version whose metadata satisfies ``predicate``."""
        for tag in reversed(self.published()):
            if predicate(self.metadata(tag)):
                return tag
        return None

    def metadata(self, tag: str) -> dict:
        return json.loads(self._fs.read_text(posixpath.join(self._dir(tag), MARKER)) or "{}")

    def publish(self, df: DataFrame, metadata: dict | None = None, tag: str | None = None) -> str:
        """Write ``df`` as a new version and publish it once complete.

        The rows are counted as they are written; the count is in the metadata.
        """
        tag = tag or new_version_tag()
        rows = self._write(df, tag)
        self._mark(tag, {**(metadata or {}), "rows": rows, "schema": df.schema.jsonValue()})
        return tag

    def _write(self, df: DataFrame, tag: str) -> int:
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(self._dir(tag))
        return written.get.get("rows", 0)

    def takes_changes(self, tag: str | None, schema: StructType, keys: Sequence[str]) -> bool:
        """Whether a load by ``keys`` may publish only its changes to version ``tag``.

        Not once the changes since the last whole copy outnumber the table's
        rows: a new copy then costs no more than they did, and reading stays cheap.
        """
        last = self.metadata(tag) if tag else {}
        if "schema" not in last or "v" in schema.names or last.get("keys", list(keys)) != list(keys):
            return False
        stored = StructType.fromJson(last["schema"])
        return [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema] and last.get("changed", 0) <= last["rows"]

    def parts(self, tag: str) -> DataFrame:
        """The rows of all versions that a version is made of; ``v`` is the version that wrote a row."""
        metadata = self.metadata(tag)
        schema = StructType.fromJson(metadata["schema"]).add("v", "string")
        folders = [self._dir(t) for t in metadata.get("parts", [tag])]
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)

    def publish_changes(self, before: str, changes: DataFrame, keys: Sequence[str], metadata: Callable[[], dict]) -> str:
        """Publish version ``before`` with ``changes``, which replace all of its rows that have their ``keys``.

        ``metadata`` is asked for once the rows are written; its ``report`` tells how many of them are ``inserted``.
        """
        tag, last = new_version_tag(), self.metadata(before)
        changed, own = last.get("changed", 0) + self._write(changes, tag), metadata()
        self._mark(tag, {**own, "rows": last["rows"] + own["report"]["inserted"], "schema": last["schema"], "keys": list(keys),
                         "parts": [*last.get("parts", [before]), tag], "changed": changed})
        return tag

    def _mark(self, tag: str, metadata: dict) -> None:
        # Written beside its place first: a reader never meets half a marker.
        marker = posixpath.join(self._dir(tag), MARKER)
        self._fs.write_text(marker + "_NEW", json.dumps(metadata, default=str))
        self._fs.rename(marker + "_NEW", marker)

    def publish_days(self, versions: DataFrame, days: Sequence[date]) -> None:
        """Publish the state after each of the ascending ``days``, tagged with it, from one copy of all row versions.

        ``versions`` is a result of :func:`~sheetload.operators.versions.upsert_versions` with days as batches.
        """
        history = TableStore(self.spark, posixpath.join(self.root, "history"))
        kept = history.publish(versions)
        # A row counts from the day that wrote it until the day that overwrote it.
        changes = history.read(kept).select(F.explode(F.array(
            F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("rows")),
            F.struct(F.coalesce("valid_to", F.lit(date.max)).alias("day"), F.lit(-1).alias("rows")))).alias("x"))
        change = {r["day"]: r["rows"] for r in changes.groupBy("x.day").agg(F.sum("x.rows").alias("rows")).collect()}
        rows = change.get(None, 0)
        for day in days:
            rows += change.get(day, 0)
            self._mark(new_version_tag(), {"day": day.isoformat(), "history": kept, "rows": rows})

    def row_count(self, tag: str | None = None) -> int:
        """Rows of a version, the newest by default, as counted when it was written."""
        return self.metadata(tag or self.current())["rows"]

    def read(self, tag: str | None = None) -> DataFrame:
        tag = tag or self.current()
        if tag is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        metadata = self.metadata(tag)
        if "history" in metadata:
            versions = TableStore(self.spark, posixpath.join(self.root, "history")).read(metadata["history"])
            return as_of(versions, F.lit(date.fromisoformat(metadata["day"])))
        if "parts" in metadata:
            return latest(self.parts(tag), metadata["keys"])
        return self.spark.read.parquet(self._dir(tag))
