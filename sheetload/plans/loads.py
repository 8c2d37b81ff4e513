"""Loading report exports into warehouse tables.

:class:`LoadInputs` holds one run's inputs and the cleaned sheet rows every
target shares; :func:`load_result` applies a layout's mode to its stored
table; :func:`load_table` publishes one target and reports its counts;
:func:`load_all` does so for every layout, isolating failures.
"""

from __future__ import annotations

import posixpath
import traceback
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from .. import presets
from ..operators import changes as C
from ..operators import grid as G
from ..operators import merge as M
from ..session import written
from ..sources import landing, tables
from ..spec import LoadSpec
from .publish import TableStore, new_version_tag

# The load time used when a caller gives none: the day after the exports end.
DEFAULT_NOW = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

REPORT_SCHEMA = (
    "label string, mode string, status string, rows_read bigint, inserted bigint, "
    "updated bigint, upserted bigint, unapplied bigint, files bigint, rejected bigint, error string"
)
# Targets whose Spark jobs run side by side.
LOADS_AT_ONCE = 4
COUNT_COLUMNS = ("rows_read", "inserted", "updated", "upserted", "unapplied")


def now_literal(now: datetime | None) -> Column:
    return F.lit(now or DEFAULT_NOW).cast("timestamp")


@dataclass
class LoadInputs:
    """The inputs of one load run and the cleaning they share.

    ``grid`` and ``landed`` are the sheet grid and landing listing; ``stored``
    returns a target's stored table. The cleaned rows of every listed report
    file are computed once and written to the shared work folder by report,
    so validation and each target read their own part.
    """

    spark: SparkSession
    grid: DataFrame
    landed: DataFrame
    stored: Callable[[str], DataFrame]
    specs: Sequence[LoadSpec] = presets.ALL_SPECS
    recipes: dict = field(default_factory=dict)
    typed: dict[str, DataFrame] = field(default_factory=dict)  # typed rows that are at hand already, by label

    @classmethod
    def at(cls, spark: SparkSession, location: str, **kw) -> "LoadInputs":
        return cls(
            spark=spark,
            grid=tables.report_grid(spark, location),
            landed=tables.landed_files(spark, location),
            stored=lambda label: tables.stored_table(spark, location, label),
            **kw,
        )

    @cached_property
    def facts(self) -> DataFrame:
        """Layout and shape of every listed report file (one row per file)."""
        return written(G.file_facts(self.grid, self.landed, self.specs), "file-facts")

    @cached_property
    def cleaned(self) -> DataFrame:
        return written(G.cleaned_rows(self.grid, self.landed, self.specs, self.facts), "cleaned", "label")

    @cached_property
    def validation(self) -> DataFrame:
        return written(G.validate_report_files(self.grid, self.landed, self.specs, self.cleaned, self.facts),
                       "validation")

    @cached_property
    def clean(self) -> DataFrame:
        return G.clean_report_grid(self.grid, self.landed, self.specs, self.cleaned, self.validation)

    @cached_property
    def statuses(self) -> dict[str, dict]:
        return file_status(self)

    @cached_property
    def outcomes(self) -> DataFrame:
        return file_report(self)

    def source_rows(self, spec: LoadSpec, lineage: bool = True) -> DataFrame:
        """Typed incoming rows of a layout, from its selected, valid files."""
        rows = self.typed.get(spec.label)
        if rows is None:
            rows = G.typed_rows(self.clean, spec, lineage=True)
        recipe = self.recipes.get(spec.label)
        if recipe is not None:
            rows = recipe(rows)
        return rows if lineage else rows.drop("source_file", "row_no")

    def stored_typed(self, spec: LoadSpec, store: TableStore | None = None) -> DataFrame:
        """The table a load starts from: the newest version in ``store``, else the stored table."""
        tag = store.current() if store is not None else None
        df = store.read(tag) if tag else self.stored(spec.label)
        types = spec.struct_type()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types.fields])


def load_result(target: DataFrame, source: DataFrame, spec: LoadSpec,
                now: datetime | None = None) -> DataFrame:
    """The table a load leaves: the layout's mode applied to the stored table."""
    stamp = now_literal(now) if spec.stamped else None
    if spec.mode == "truncate":
        return M.replace_table(target, source)
    if spec.mode == "conflict":
        return M.merge_on_conflict(target, source, spec.key, spec.non_key, stamp)
    return M.upsert(target, source, spec.key, spec.non_key, stamp)


def load_counts(target: DataFrame, source: DataFrame, spec: LoadSpec) -> DataFrame:
    """One row: source rows read and how the mode routes them.

    Counts are incoming rows, duplicates each counted: ``truncate`` inserts
    all, ``conflict`` upserts all, ``upsert`` splits them into inserted and
    updated, of which ``unapplied`` have a null key part.
    """
    zero = F.lit(0).cast("bigint")
    if spec.mode == "upsert":
        routed = M.route_rows(source.select(*spec.key), target, spec.key)
        agg = routed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~F.col("stored")).alias("inserted"),
            F.count_if(F.col("stored")).alias("updated"),
            F.count_if(F.col("stored") & M.has_null_part(spec.key)).alias("unapplied"),
        )
        return agg.select(
            F.lit(spec.label).alias("label"), F.lit(spec.mode).alias("mode"),
            "rows_read", "inserted", "updated", zero.alias("upserted"), "unapplied",
        )
    n = source.agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit(spec.label).alias("label"), F.lit(spec.mode).alias("mode"),
        F.col("n").alias("rows_read"),
        (F.col("n") if spec.mode == "truncate" else zero).alias("inserted"),
        zero.alias("updated"),
        (F.col("n") if spec.mode == "conflict" else zero).alias("upserted"),
        zero.alias("unapplied"),
    )


def file_status(inputs: LoadInputs) -> dict[str, dict]:
    """Per label: whether any folder has its file, accepted and rejected files."""
    return daily_file_status(inputs, F.lit(None))[None]


def daily_file_status(inputs: LoadInputs, day: Column) -> dict[object, dict[str, dict]]:
    """:func:`file_status` of the files of each ``day``, an expression over their ``path``.

    A handful of rows (one per day and layout), gathered for the load reports.
    """
    manifest = landing.source_manifest(inputs.landed, inputs.specs)
    present = manifest.filter(F.col("status") == "present").select("path", "name")
    verdicts = present.join(inputs.validation.select("path", "status", "label"), "path", "left")
    per_name = verdicts.groupBy(day.cast("date").alias("day"), "name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("status") == "valid").alias("files"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    out = defaultdict(lambda: {spec.label: {"present": 0, "files": 0, "rejected": 0} for spec in inputs.specs})
    for r in per_name.collect():
        for spec in inputs.specs:
            if spec.file_name == r["name"]:
                out[r["day"]][spec.label] = {c: r[c] for c in ("present", "files", "rejected")}
    return out


def _report_row(spec: LoadSpec, status: str, counts: dict | None, files: int, rejected: int,
                error: str | None) -> dict:
    row = {"label": spec.label, "mode": spec.mode, "status": status}
    for c in COUNT_COLUMNS:
        row[c] = int((counts or {}).get(c, 0) or 0)
    row.update(files=int(files), rejected=int(rejected), error=error)
    return row


def load_table(inputs: LoadInputs, spec: LoadSpec, store: TableStore, now: datetime | None = None,
               status: dict | None = None, run_id: str | None = None) -> dict:
    """Load one target: publish its new version and return its report row.

    The load builds on the version that ``store`` holds, if any. A failure
    leaves the published table as it was and is reported, not raised.
    """
    status = status if status is not None else inputs.statuses[spec.label]
    if status["present"] == 0:
        return _report_row(spec, "skipped", None, 0, 0, None)
    if status["files"] == 0:
        return _report_row(spec, "failed", None, 0, status["rejected"],
                           "all selected files were rejected")
    try:
        before = store.current() if spec.mode == "upsert" else None
        if store.takes_changes(before, spec.struct_type(), spec.key):
            return _load_changes(inputs, spec, store, before, now, status, run_id)
        source = inputs.source_rows(spec)
        if spec.label not in inputs.typed or spec.label in inputs.recipes:
            # Written, as routing, counting and merging each read the typed rows.
            source = written(source, "incoming")
        target = inputs.stored_typed(spec, store)
        result = load_result(target, source, spec, now)
        counts = load_counts(target, source, spec).first().asDict()
        row = _report_row(spec, "loaded", counts, status["files"], status["rejected"], None)
        store.publish(result, {"run_id": run_id, "report": row})
        return row
    except Exception as exc:  # isolate the table; the report carries the error
        return _report_row(spec, "failed", None, status["files"], status["rejected"], _described(exc))


def _load_changes(inputs: LoadInputs, spec: LoadSpec, store: TableStore, before: str, now: datetime | None,
                  status: dict, run_id: str | None) -> dict:
    """Upsert into version ``before`` of ``store``, writing only the rows that change."""
    seen, stored = Observation(), F.col("__copies").isNotNull()
    routed = C.with_copies(inputs.source_rows(spec), store.parts(before), spec.key).observe(
        seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(~stored).alias("inserted"), F.count_if(stored).alias("updated"),
        F.count_if(stored & M.has_null_part(spec.key)).alias("unapplied"))
    changes = C.upsert_changes(routed, spec.key, spec.non_key, now_literal(now) if spec.stamped else None)

    row = {}

    def metadata() -> dict:
        row.update(_report_row(spec, "loaded", seen.get, status["files"], status["rejected"], None))
        return {"run_id": run_id, "report": row}

    store.publish_changes(before, changes.select(*spec.output_columns()), spec.key, metadata)
    return row


def _described(exc: Exception) -> str:
    traceback.print_exc()
    return f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"[:500]


def file_report(inputs: LoadInputs) -> DataFrame:
    """What became of every listed file, one row each.

    ``outcome`` is ``ignored`` for a file that is no known report,
    ``superseded`` if its folder has a newer file of the same name, else
    ``rejected`` or ``loaded``. ``reason`` says what is wrong with a file,
    superseded ones included: ``no_rows`` without any sheet row, else the
    reason of :func:`~sheetload.operators.grid.validate_report_files`. For
    ``bad_cast`` the first cell that does not fit its type is named. ``rows``
    counts the clean rows of a loaded file.
    """
    names = landing.layouts(inputs.spark, inputs.specs).select("name", "label")
    picked = landing.source_manifest(inputs.landed, inputs.specs).filter(F.col("status") == "present")
    verdicts = inputs.validation.select("path", "status", "reason", "bad_row", "bad_column", "bad_value", "rows")
    files = (
        landing.logical_files(inputs.landed).select("path", "name")
        .join(F.broadcast(names), "name", "left")
        .join(picked.select("path", F.lit(True).alias("picked")), "path", "left")
        .join(verdicts, "path", "left")
    )
    reason = F.when(F.col("label").isNotNull() & F.col("status").isNull(), F.lit("no_rows")).otherwise(F.col("reason"))
    outcome = (
        F.when(F.col("label").isNull(), F.lit("ignored"))
        .when(F.col("picked").isNull(), F.lit("superseded"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return files.select(
        "path", "label", outcome.alias("outcome"), reason.alias("reason"), "bad_row", "bad_column", "bad_value",
        F.when(outcome == "loaded", F.col("rows")).alias("rows"),
    )


def write_report(inputs: LoadInputs, rows: list[dict], root: str) -> DataFrame:
    """Write a run's report rows and its file report under ``<root>/_reports``; return the report."""
    folder = posixpath.join(root, "_reports", new_version_tag())
    report = inputs.spark.createDataFrame(rows, REPORT_SCHEMA)
    report.coalesce(1).write.parquet(posixpath.join(folder, "tables"))
    inputs.outcomes.write.parquet(posixpath.join(folder, "files"))
    return report


def load_all(inputs: LoadInputs, root: str, now: datetime | None = None,
             run_id: str | None = None) -> DataFrame:
    """Load every layout into ``<root>/<table>``; write and return the load report."""
    return write_report(inputs, load_targets(inputs, root, now, run_id), root)


def load_targets(inputs: LoadInputs, root: str, now: datetime | None = None, run_id: str | None = None) -> list[dict]:
    """Load every layout into ``<root>/<table>``; return the rows of the load report.

    Loads into the same ``root`` build on each other. A target that was
    skipped or failed keeps its state: its stored table is published if
    ``root`` holds no version yet.

    With ``run_id``, a target already published by that run is not loaded
    again: its recorded report row is reused, so a rerun after an interrupt
    completes the run without applying any upsert twice.

    The targets share nothing but the cleaned rows, so several load at a time
    and small ones fill the gaps that large ones leave on the cluster.
    """
    statuses = inputs.statuses
    if len(inputs.typed) < len(inputs.specs):
        inputs.clean  # written before the targets share it

    def load(spec: LoadSpec) -> dict:
        store = TableStore(inputs.spark, posixpath.join(root, spec.target))
        if run_id is not None:
            done = store.find(lambda meta: meta.get("run_id") == run_id)
            if done is not None:
                return store.metadata(done)["report"]
        row = load_table(inputs, spec, store, now, statuses[spec.label], run_id)
        if row["status"] != "loaded" and store.current() is None:
            try:
                store.publish(inputs.stored_typed(spec), {"origin": "stored"})
            except Exception as exc:  # an unreadable stored table stops no other target
                row.update(status="failed", error=row["error"] or _described(exc))
        return row

    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        return list(pool.map(load, inputs.specs))
