"""Warehouse load jobs over one input location.

Each public function takes ``(spark, location)``: ``location`` is a folder
with the sheet grid (``report_grid``), the landing listing
(``landed_files``) and the stored tables, each as ``<name>.parquet``. Jobs
that load publish their tables under the session's shared work folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import presets
from ..operators import grid as G
from ..operators import merge as M
from ..operators import profile as P
from ..session import new_work_dir, run_dir, written
from ..sources import landing, tables, xlsx
from ..spec import LoadSpec
from .loads import (DEFAULT_NOW, LoadInputs, file_report, load_all, load_counts as _counts, load_result,
                    load_table, now_literal, write_report)
from .publish import TableStore

CUSTOMER = presets.DIM_CUSTOMER
STOCK_IN = presets.STOCK_IN
STOCK_OUT = presets.STOCK_OUT
COUNTS_SCHEMA = ("label string, mode string, rows_read bigint, inserted bigint, updated bigint, "
                 "upserted bigint, unapplied bigint")


def _inputs(spark: SparkSession, location: str, *specs: LoadSpec) -> LoadInputs:
    """Inputs of a job that needs the reports of ``specs`` only, or all reports."""
    return LoadInputs.at(spark, location, specs=specs or presets.ALL_SPECS)


# -- landing and sheet shape -------------------------------------------------

def source_manifest(spark: SparkSession, location: str) -> DataFrame:
    return landing.source_manifest(tables.landed_files(spark, location))


def report_width_profile(spark: SparkSession, location: str) -> DataFrame:
    return G.sheet_profile(tables.report_grid(spark, location)).select(
        "source_file", F.col("rows").cast("bigint"), F.col("non_empty").cast("bigint"),
        F.col("last_row").cast("bigint"), "max_cells",
    )


def validate_report_files(spark: SparkSession, location: str) -> DataFrame:
    return _inputs(spark, location).validation.select("path", "name", "status", "reason", "rows")


def clean_report_grid(spark: SparkSession, location: str) -> DataFrame:
    return _inputs(spark, location).clean.select("source_file", "row_no", "name", "cells")


def skip_header_rows(spark: SparkSession, location: str) -> DataFrame:
    return G.skip_header_rows(tables.report_grid(spark, location), tables.landed_files(spark, location))


def skip_footer_rows(spark: SparkSession, location: str) -> DataFrame:
    return G.skip_footer_rows(tables.report_grid(spark, location), tables.landed_files(spark, location))


def _stock_in_bound(spark: SparkSession, location: str):
    return G.bind_columns(tables.report_grid(spark, location), tables.landed_files(spark, location), STOCK_IN)


def bind_columns(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Bound stock_in rows. Files too narrow for the layout are left out and listed in ``<root>/too_narrow``."""
    rows, narrow = _stock_in_bound(spark, location)
    narrow.write.parquet(posixpath.join(root or new_work_dir(spark, "bind-columns"), "too_narrow"))
    return rows


def drop_blank_rows(spark: SparkSession, location: str) -> DataFrame:
    return G.drop_blank_rows(_stock_in_bound(spark, location)[0], STOCK_IN.names)


def normalize_nulls(spark: SparkSession, location: str) -> DataFrame:
    return G.normalize_nulls(_stock_in_bound(spark, location)[0], STOCK_IN.names)


def drop_total_rows(spark: SparkSession, location: str) -> DataFrame:
    grid = tables.report_grid(spark, location)
    files = landing.report_files(tables.landed_files(spark, location), [STOCK_OUT])
    rows = grid.join(files.select(F.col("path").alias("source_file")), "source_file")
    rows = rows.select("source_file", "row_no", F.get(F.col("cells"), 0).alias("order_date"), "cells")
    return G.drop_total_rows(rows, "order_date")


# -- typing --------------------------------------------------------------------

def type_columns(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Typed customer rows. Files with a cell that doesn't cast are left out and listed, with the first such cell, in ``<root>/bad_cast``."""
    inputs = _inputs(spark, location, CUSTOMER)
    failed = inputs.validation.filter(F.col("reason") == "bad_cast").select("path", "bad_row", "bad_column", "bad_value")
    failed.write.parquet(posixpath.join(root or new_work_dir(spark, "type-columns"), "bad_cast"))
    return inputs.source_rows(CUSTOMER)


def coerce_dates(spark: SparkSession, location: str) -> DataFrame:
    rows = _inputs(spark, location, STOCK_IN).source_rows(STOCK_IN)
    return rows.select("source_file", "row_no", "order_id", "order_date", "expected_deliver_date",
                       "payment_due_date", "storage_due_date")


# -- key operators on dim_customer -----------------------------------------------

def _customer(spark: SparkSession, location: str):
    inputs = _inputs(spark, location, CUSTOMER)
    return inputs.source_rows(CUSTOMER), inputs.stored_typed(CUSTOMER)


def target_keys(spark: SparkSession, location: str) -> DataFrame:
    stored = tables.stored_table(spark, location, CUSTOMER.label)
    return M.target_keys(stored, CUSTOMER.key)


def new_rows(spark: SparkSession, location: str) -> DataFrame:
    source, stored = _customer(spark, location)
    return M.new_rows(source, stored, CUSTOMER.key)


def matched_rows(spark: SparkSession, location: str) -> DataFrame:
    source, stored = _customer(spark, location)
    return M.matched_rows(source, stored, CUSTOMER.key)


def update_by_key(spark: SparkSession, location: str) -> DataFrame:
    source, stored = _customer(spark, location)
    return M.update_by_key(stored, source, CUSTOMER.key, CUSTOMER.non_key)


def stamp_updated_at(spark: SparkSession, location: str, now: datetime | None = None) -> DataFrame:
    source, stored = _customer(spark, location)
    return M.stamp_updated_at(stored, source, CUSTOMER.key, now_literal(now))


def upsert_split(spark: SparkSession, location: str) -> DataFrame:
    source, stored = _customer(spark, location)
    out = M.upsert_split(source, stored, CUSTOMER.key)
    return out.select("source_file", "row_no", "customer_code", "route", "winner")


def customer_load_changes(spark: SparkSession, location: str, now: datetime | None = None) -> DataFrame:
    source, stored = _customer(spark, location)
    return M.upsert(stored, source, CUSTOMER.key, CUSTOMER.non_key, now_literal(now), with_action=True)


def customer_change_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per stored customer an upsert overwrites: which columns change, old and new."""
    source, stored = _customer(spark, location)
    values = CUSTOMER.non_key
    winners = M.last_row_per_key(
        source.filter(F.col("customer_code").isNotNull()).select("customer_code", *values, *M.ORDER),
        CUSTOMER.key,
    ).select("customer_code", *[F.col(c).alias(f"new_{c}") for c in values])
    joined = stored.filter(F.col("customer_code").isNotNull()).join(winners, "customer_code")
    changes = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("old_value"),
            F.col(f"new_{c}").cast("string").alias("new_value"),
            (~F.col(c).eqNullSafe(F.col(f"new_{c}"))).alias("differs"),
        )
        for c in values
    ])
    return (
        joined.select("customer_code", F.explode(changes).alias("ch"))
        .filter("ch.differs")
        .select("customer_code", "ch.column_name", "ch.old_value", "ch.new_value")
    )


# -- other targets ---------------------------------------------------------------

def last_row_per_key(spark: SparkSession, location: str) -> DataFrame:
    rows = _inputs(spark, location, STOCK_IN).source_rows(STOCK_IN)
    return M.last_row_per_key(rows, STOCK_IN.key)


def append_rows(spark: SparkSession, location: str) -> DataFrame:
    inputs = _inputs(spark, location, STOCK_IN)
    return M.append_rows(inputs.stored_typed(STOCK_IN), inputs.source_rows(STOCK_IN))


def merge_on_conflict(spark: SparkSession, location: str, now: datetime | None = None) -> DataFrame:
    """A one-row-per-key stock snapshot merged on (storage_name, good_code)."""
    spec = presets.STOCK_REMAINING
    inputs = _inputs(spark, location, spec)
    source = inputs.source_rows(spec)
    empty = spark.createDataFrame([], spec.struct_type(with_stamp=True))
    keys = ("storage_name", "good_code")
    values = [c for c in spec.names if c not in keys]
    return M.merge_on_conflict(empty, source, keys, values, now_literal(now))


def _load(spark: SparkSession, location: str, label: str, now: datetime | None = None) -> DataFrame:
    spec = presets.spec_for(label)
    inputs = _inputs(spark, location, spec)
    return load_result(inputs.stored_typed(spec), inputs.source_rows(spec), spec, now)


def load_and_publish(spark: SparkSession, location: str, label: str,
                     now: datetime | None = None, root: str | None = None) -> tuple[DataFrame, dict]:
    """Load one target, publish it all-or-nothing, return (table, report row)."""
    spec = presets.spec_for(label)
    inputs, root = _inputs(spark, location, spec), root or new_work_dir(spark, "load")
    store = TableStore(spark, posixpath.join(root, spec.target))
    row = load_table(inputs, spec, store, now)
    write_report(inputs, [row], root)
    if row["status"] != "loaded":
        raise RuntimeError(f"{label}: {row['status']}: {row['error']}")
    return store.read(), row


def _published(label: str):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return load_and_publish(spark, location, label)[0]
    job.__name__ = f"load_{label}"
    job.__doc__ = f"Load {label} from its accepted exports; return the published table."
    return job


load_dim_measurement_unit = _published("dim_measurement_unit")
load_dim_storage = _published("dim_storage")
load_dim_storage_group = _published("dim_storage_group")
load_dim_storage_group_category = _published("dim_storage_group_category")
load_dim_supplier = _published("dim_supplier")
load_dim_customer = _published("dim_customer")
load_dim_product = _published("dim_product")
load_stock_in = _published("stock_in")
load_stock_out = _published("stock_out")
load_stock_remaining = _published("stock_remaining")


def load_result_of(spark: SparkSession, location: str, label: str, now: datetime | None = None) -> DataFrame:
    """The table a load of ``label`` leaves, without publishing it."""
    return _load(spark, location, label, now)


def load_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per target with accepted files: rows read and how they are routed."""
    inputs = _inputs(spark, location)
    chosen = G.selected_files(inputs.landed, inputs.validation, inputs.specs)
    accepted = {r["label"] for r in chosen.filter(F.col("status") == "valid").select("label").distinct().collect()}
    parts = [
        _counts(inputs.stored_typed(s), inputs.source_rows(s), s)
        for s in inputs.specs if s.label in accepted
    ]
    out = spark.createDataFrame([], COUNTS_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def unapplied_null_keys(spark: SparkSession, location: str) -> DataFrame:
    """Incoming upsert rows counted as updates whose null key part changes nothing."""
    inputs = _inputs(spark, location)
    parts = []
    for spec in inputs.specs:
        if spec.mode != "upsert":
            continue
        routed = M.route_rows(inputs.source_rows(spec).select(*spec.key, *M.ORDER),
                              inputs.stored_typed(spec), spec.key)
        parts.append(routed.filter(F.col("stored") & M.has_null_part(spec.key))
                     .select(F.lit(spec.label).alias("label"), *M.ORDER))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stored key values held by two or more rows, per keyed table."""
    parts = []
    for label in presets.STORED_TARGETS:
        spec = presets.spec_for(label)
        stored = tables.stored_table(spark, location, label)
        keys = list(spec.key)
        parts.append(
            stored.filter(~M.has_null_part(keys)).groupBy(*keys).count()
            .filter(F.col("count") >= 2)
            .select(F.lit(label).alias("label"),
                    F.array(*[F.col(k).cast("string") for k in keys]).alias("key_parts"),
                    F.col("count").alias("rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_text_length(spark: SparkSession, location: str) -> DataFrame:
    return P.max_text_length(_inputs(spark, location).clean)


def table_definitions(spark: SparkSession, location: str) -> DataFrame:
    """The column types and text lengths that the tables need, from the exports alone.

    Files with a cell that doesn't cast count too, as the declared types are
    what is in question.
    """
    inputs = _inputs(spark, location)
    files = G.selected_files(inputs.landed, inputs.validation, inputs.specs).filter(
        (F.col("status") == "valid") | (F.col("reason") == "bad_cast"))
    return P.table_definitions(inputs.cleaned.join(files.select(F.col("path").alias("source_file")), "source_file"), inputs.specs)


def approx_distinct_target_keys(spark: SparkSession, location: str) -> DataFrame:
    inputs = _inputs(spark, location)
    keyed = [s for s in inputs.specs if s.key]
    est = P.approx_distinct_keys(inputs.clean, keyed)
    labels = spark.createDataFrame([(s.label,) for s in keyed], "label string")
    return F.broadcast(labels).join(est, "label", "left").select(
        "label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


# -- whole-run jobs ----------------------------------------------------------------

def load_all_reports(spark: SparkSession, location: str, now: datetime | None = None,
                     root: str | None = None) -> DataFrame:
    inputs = LoadInputs.at(spark, location)
    return load_all(inputs, root or new_work_dir(spark, "load-all"), now)


def resume_load_all(spark: SparkSession, location: str, run_id: str | None = None,
                    now: datetime | None = None, root: str | None = None) -> DataFrame:
    """Run (or finish) the load of all reports under ``run_id``; idempotent.

    Without a run id, loads of a location for the same ``now`` are one run.
    Without ``root``, the tables are in a folder that belongs to the run.
    """
    run_id = run_id or f"{now or DEFAULT_NOW:%Y-%m-%dT%H:%M:%S}"
    inputs = LoadInputs.at(spark, location)
    return load_all(inputs, root or run_dir(spark, "load-all", location, run_id), now, run_id=run_id)


def load_workbooks(files: DataFrame, stored: Callable[[str], DataFrame], root: str, now: datetime | None = None,
                   specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Load the workbooks ``files(path, name, modified, content)`` into the tables of ``specs`` under ``root``.

    Only the newest file of each report and folder is decoded; lock files and
    other names are passed over. A file that is no workbook is rejected and
    stops no other. Returns the load report.
    """
    listing = files.select("path", "name", "modified")
    chosen = landing.source_manifest(listing, specs).filter(F.col("status") == "present").select("path")
    grid = xlsx.workbook_grid(files.select("path", "content").join(chosen, "path").repartition("path"), strict=False)
    return load_all(LoadInputs(files.sparkSession, written(grid, "sheets"), listing, stored, specs), root, now)


def load_workbook_folder(spark: SparkSession, location: str, root: str | None = None,
                         now: datetime = datetime(2026, 7, 8, tzinfo=timezone.utc)) -> DataFrame:
    """Load the landing folder held in ``workbooks`` into all ten tables; return stock_in."""
    root = root or new_work_dir(spark, "load-folder")
    load_workbooks(tables.read_table(spark, location, "workbooks"),
                   lambda label: tables.stored_table(spark, location, label), root, now)
    return TableStore(spark, posixpath.join(root, STOCK_IN.target)).read()


def load_file_report(spark: SparkSession, location: str) -> DataFrame:
    """What became of every landed file: loaded, rejected and why, superseded or ignored."""
    return file_report(_inputs(spark, location))


def publish_table(spark: SparkSession, location: str, now: datetime | None = None) -> DataFrame:
    """Publish a new dim_customer version beside the stored one; read it back."""
    root = posixpath.join(new_work_dir(spark, "publish"), CUSTOMER.target)
    store = TableStore(spark, root)
    store.publish(tables.stored_table(spark, location, CUSTOMER.label), {"origin": "stored"})
    inputs = _inputs(spark, location, CUSTOMER)
    result = load_result(inputs.stored_typed(CUSTOMER), inputs.source_rows(CUSTOMER), CUSTOMER, now)
    store.publish(result, {"origin": "load"})
    return store.read()


__all__ = [n for n in dir() if not n.startswith("_")]


# DuckDB statements that state what some of these jobs return, over the same
# tables registered as views under their names; the test suite compares.
REPORT_WIDTH_PROFILE_SQL = """
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0)::BIGINT AS non_empty,
       max(row_no) FILTER (WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0) AS last_row,
       coalesce(max(len(cells)), 0)::INTEGER AS max_cells
FROM report_grid GROUP BY source_file
"""

TARGET_KEYS_SQL = "SELECT DISTINCT customer_code FROM dim_customer"

SOURCE_MANIFEST_SQL = """
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         coalesce(name, regexp_extract(path, '[^/]*$')) AS name, modified
  FROM landed_files),
names AS (SELECT unnest(['Danh_sach_don_vi_tinh.xlsx', 'Danh_sach_kho.xlsx', 'storage_group.xlsx',
  'storage_group_category.xlsx', 'Danh_sach_nha_cung_cap.xlsx', 'Danh_sach_khach_hang.xlsx',
  'Danh_sach_hang_hoa_dich_vu.xlsx', 'stock_in.xlsx', 'stock_out.xlsx', 'stock_remaining.xlsx']) AS name),
ranked AS (SELECT *, row_number() OVER (PARTITION BY folder, name ORDER BY modified DESC, path DESC) AS rn FROM f)
SELECT fo.folder, n.name, r.path, r.modified,
       CASE WHEN r.path IS NULL THEN 'absent' ELSE 'present' END AS status
FROM (SELECT DISTINCT folder FROM f) fo CROSS JOIN names n
LEFT JOIN ranked r ON r.folder = fo.folder AND r.name = n.name AND r.rn = 1
"""

TARGET_DUPLICATE_KEYS_SQL = """
SELECT 'dim_measurement_unit' AS label, [measurement_unit] AS key_parts, count(*)::BIGINT AS rows
  FROM dim_measurement_unit WHERE measurement_unit IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_storage', [CAST("index" AS VARCHAR)], count(*)
  FROM dim_storage WHERE "index" IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_storage_group', [storage_name], count(*)
  FROM dim_storage_group WHERE storage_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_storage_group_category', [storage_group_name], count(*)
  FROM dim_storage_group_category WHERE storage_group_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_supplier', [CAST("index" AS VARCHAR)], count(*)
  FROM dim_supplier WHERE "index" IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_customer', [customer_code], count(*)
  FROM dim_customer WHERE customer_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'dim_product', [CAST("index" AS VARCHAR)], count(*)
  FROM dim_product WHERE "index" IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'stock_in', [order_id, supplier_code, good_code], count(*)
  FROM stock_in WHERE order_id IS NOT NULL AND supplier_code IS NOT NULL AND good_code IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2
"""


def trim_text_columns(spec):
    """A cleaning step: strip surrounding spaces from every text column."""
    text = [c.name for c in spec.columns if c.kind == "string"]

    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.trim(F.col(c)) for c in text})

    return step


def load_table_custom_recipe(spark: SparkSession, location: str, now: datetime | None = None) -> DataFrame:
    """Load customers by a user-given spec and cleaning step.

    The spec is the customer layout upserted on the code, and the cleaning
    step trims surrounding spaces from text cells of both the incoming and
    the stored rows, so a code exported as ``'KH01 '`` matches ``'KH01'``.
    Any ``DataFrame -> DataFrame`` function can take the step's place.
    """
    spec = CUSTOMER
    step = trim_text_columns(spec)
    inputs = LoadInputs.at(spark, location, specs=[spec], recipes={spec.label: step})
    return load_result(step(inputs.stored_typed(spec)), inputs.source_rows(spec), spec, now)
