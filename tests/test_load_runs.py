"""Load runs: what they build on, keep, report and write."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from sheetload import presets
from sheetload.plans import capture, warehouse
from sheetload.plans.loads import LoadInputs, load_all
from sheetload.plans.publish import TableStore

from .conftest import data_dir

UNIT, GROUP = presets.DIM_MEASUREMENT_UNIT, presets.DIM_STORAGE_GROUP


def _bag(df):
    return sorted(map(repr, df.collect()))


def _sheet(path, spec, values):
    """Title rows, one row for each value in every cell, and footer rows."""
    rows = [["title"] * spec.width] * spec.header_rows + [[v] * spec.width for v in values]
    rows += [["end"] * spec.width] * spec.footer_rows
    return [(path, i, cells) for i, cells in enumerate(rows, 1)]


def _inputs(spark, sheets, specs, stored):
    grid = spark.createDataFrame([r for s in sheets for r in s], "source_file string, row_no bigint, cells array<string>")
    landed = spark.createDataFrame([(s[0][0], None, datetime(2026, 1, 1)) for s in sheets],
                                   "path string, name string, modified timestamp_ntz")
    return LoadInputs(spark, grid, landed, stored, specs)


def test_a_failed_target_keeps_its_state_and_the_next_run_builds_on_the_first(spark, scratch):
    def stored(label):
        if label == UNIT.label and broken:
            return spark.range(1).select(*[F.raise_error(F.lit("lost")).cast(f.dataType).alias(f.name) for f in UNIT.struct_type()])
        spec = presets.spec_for(label)
        return spark.createDataFrame([], spec.struct_type())

    specs, broken = [UNIT, GROUP], True
    sheets = [_sheet(f"l/2026-01-01/{UNIT.file_name}", UNIT, ["1"]), _sheet(f"l/2026-01-01/{GROUP.file_name}", GROUP, ["2"])]
    first = {r["label"]: r for r in load_all(_inputs(spark, sheets, specs, stored), scratch, run_id="a").collect()}
    assert first[UNIT.label]["status"] == "failed" and first[UNIT.label]["error"]
    assert first[GROUP.label]["status"] == "loaded"

    broken = False
    second = {r["label"]: r for r in load_all(_inputs(spark, sheets, specs, stored), scratch, run_id="a").collect()}
    assert second[UNIT.label]["status"] == "loaded"
    assert len(TableStore(spark, os.path.join(scratch, GROUP.target)).published()) == 1

    more = [_sheet(f"l/2026-01-02/{GROUP.file_name}", GROUP, ["3"])]
    third = {r["label"]: r for r in load_all(_inputs(spark, more, specs, stored), scratch, run_id="b").collect()}
    assert third[UNIT.label]["status"] == "skipped"
    assert TableStore(spark, os.path.join(scratch, UNIT.target)).read().count() == 1
    assert TableStore(spark, os.path.join(scratch, GROUP.target)).read().count() == 2


def test_rejected_files_are_written_with_their_reasons(spark, scratch):
    narrow = [("l/2026-01-01/stock_in.xlsx", 1, ["only"])]
    inputs = _inputs(spark, [narrow], [presets.STOCK_IN],
                     lambda label: spark.createDataFrame([], presets.STOCK_IN.struct_type()))
    report = load_all(inputs, scratch).first()
    assert (report["status"], report["rejected"]) == ("failed", 1)
    written = spark.read.parquet(os.path.join(scratch, "_reports", "*", "files")).collect()
    assert [(r["path"], r["outcome"], r["reason"]) for r in written] == [("l/2026-01-01/stock_in.xlsx", "rejected", "too_narrow")]
    assert TableStore(spark, os.path.join(scratch, "stock_in")).read().count() == 0


def test_request_log_is_written_as_json_lines(spark, scratch):
    log = capture.capture_request_log(spark, data_dir("sf0.001"), scratch)
    folder = os.path.join(scratch, "request_log")
    lines = [json.loads(line) for name in os.listdir(folder) if name.startswith("part-")
             for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert all(list(x) == ["event_id", "timestamp", "method", "url", "payload"] for x in lines)
    assert sorted(x["event_id"] for x in lines) == sorted(r["event_id"] for r in log.collect())


def test_counts_without_accepted_files_are_empty(spark, monkeypatch):
    inputs = _inputs(spark, [[("l/2026-01-01/stock_in.xlsx", 1, ["only"])]], [presets.STOCK_IN], None)
    monkeypatch.setattr(warehouse, "_inputs", lambda *_: inputs)
    assert warehouse.load_counts(spark, "").collect() == []
