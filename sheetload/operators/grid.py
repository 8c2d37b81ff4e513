"""Cleaning report sheets held as a cell grid.

A grid has one row per physical sheet row: ``source_file``, ``row_no``
(1-based) and ``cells`` (texts left to right). Cleaning follows the layout
of the file's logical name: skip title rows from the top and footer rows
back from the last non-empty row, keep the first K cells, map missing-value
tokens to null, drop blank rows and, where the layout says so, total rows.

Row order is data (``row_no``), so every step is a filter, a projection, a
per-file aggregation joined back on ``source_file``, or an equi-join. No
step buffers a whole file in one task: per-file facts are computed with
partial aggregation, and the per-file table (one row per file) is what is
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from .. import presets
from ..functions import cells as C
from ..sources import landing
from ..spec import DECIMAL, LONG, TIMESTAMP, LoadSpec



def row_filled() -> Column:
    """A row holding a cell that is neither null nor the empty string.

    Built from code-generated array functions rather than a lambda.
    """
    return F.size(F.array_remove(F.array_compact(F.col("cells")), "")) > 0


def sheet_profile(grid: DataFrame) -> DataFrame:
    """Shape of each sheet: rows, non-empty rows, last non-empty row, widest row.

    A row without a cell list stands for a file that could not be read.
    """
    return grid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(row_filled()).alias("non_empty"),
        F.max(F.when(row_filled(), F.col("row_no"))).alias("last_row"),
        F.coalesce(F.max(F.size("cells")), F.lit(0)).cast("int").alias("max_cells"),
        F.bool_or(F.col("cells").isNull()).alias("unreadable"),
    )


def _with_layout(grid: DataFrame, landed: DataFrame, specs: Sequence[LoadSpec]) -> DataFrame:
    files = landing.report_files(landed, specs).select(
        F.col("path").alias("source_file"), "name", "label", "header_rows", "footer_rows", "width"
    )
    return grid.join(files, "source_file")


def skip_header_rows(grid: DataFrame, landed: DataFrame,
                     specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Rows below the title rows of each report file; blank rows count."""
    return (
        _with_layout(grid, landed, specs)
        .filter(F.col("row_no") > F.col("header_rows"))
        .select("source_file", "row_no", "cells")
    )


def skip_footer_rows(grid: DataFrame, landed: DataFrame,
                     specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Rows up to the footer, counted back from the last non-empty row.

    Trailing empty rows never count as the footer; the footer goes even when
    it holds data. A sheet without a non-empty row yields nothing.
    """
    last = sheet_profile(grid).select("source_file", "last_row")
    return (
        _with_layout(grid, landed, specs)
        .join(last, "source_file")
        .filter(F.col("row_no") <= F.col("last_row") - F.col("footer_rows"))
        .select("source_file", "row_no", "cells")
    )


def first_cells(width: int) -> Column:
    """The first ``width`` cells, padded with null."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get(F.col("cells"), i))


def _files_of(grid: DataFrame, landed: DataFrame, spec: LoadSpec) -> DataFrame:
    return _with_layout(grid, landed, [spec])


def bind_columns(grid: DataFrame, landed: DataFrame, spec: LoadSpec) -> tuple[DataFrame, DataFrame]:
    """Name the first K cells of each row of a layout's files by position.

    Returns ``(rows, too_narrow)``: the bound rows of files at least K cells
    wide (title and footer rows included), and the files refused because
    their widest row has fewer than K cells.
    """
    rows = _files_of(grid, landed, spec)
    width = sheet_profile(grid.join(rows.select("source_file").distinct(), "source_file")) \
        .select("source_file", "max_cells")
    rows = rows.join(width, "source_file")
    ok = rows.filter(F.col("max_cells") >= spec.width)
    bound = ok.select(
        "source_file", "row_no",
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(spec.names)],
    )
    narrow = (
        width.filter(F.col("max_cells") < spec.width)
        .select("source_file", "max_cells", F.lit(spec.width).alias("width"))
    )
    return bound, narrow


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose listed columns are all null; lineage columns are ignored."""
    return df.na.drop(how="all", subset=list(columns))


def drop_total_rows(df: DataFrame, column: str, label: str = presets.TOTAL_LABEL) -> DataFrame:
    """Drop rows whose ``column`` equals ``label`` exactly; null labels stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(label)))


def normalize_nulls(df: DataFrame, columns: Sequence[str],
                    tokens: Sequence[str] = presets.MISSING_TOKENS) -> DataFrame:
    """Replace every missing-value token in ``columns`` with null."""
    return df.withColumns({c: C.null_missing(F.col(c), tokens) for c in columns})


def with_bad_cell(cleaned: DataFrame, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """``cleaned`` with ``bad``: the row's first non-null cell that fails its declared type, or null.

    ``bad`` holds ``bad_row``, ``bad_column`` and ``bad_value``. Layouts that
    declare the same type at a position share its check, so the rows of all
    reports are checked in one pass.
    """
    typed: dict[tuple[int, str], list[str]] = {}
    for spec in specs:
        for i, col in enumerate(spec.columns):
            if col.kind in (LONG, DECIMAL, TIMESTAMP):
                typed.setdefault((i, col.kind), []).append(spec.label)
    place = F.coalesce(F.lit(None).cast("int"), *[
        F.when(F.col("label").isin(labels) & C.cast_fails(kind, F.get(F.col("cells"), F.lit(i))), F.lit(i))
        for (i, kind), labels in sorted(typed.items())
    ])
    at = F.col("bad_place")
    name = F.coalesce(*[F.when(F.col("label") == s.label, F.get(F.array(*map(F.lit, s.names)), at)) for s in specs])
    bad = F.struct(F.col("row_no").alias("bad_row"), name.alias("bad_column"), F.get(F.col("cells"), at).alias("bad_value"))
    return cleaned.withColumn("bad_place", place).withColumn("bad", F.when(at.isNotNull(), bad)).drop("bad_place")


def file_facts(grid: DataFrame, landed: DataFrame,
               specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """One row per listed report file that has sheet rows: its layout and shape.

    Columns: source_file, name, label, header_rows, footer_rows, width,
    folder, modified, rows, non_empty, last_row, max_cells, unreadable. Small (one row
    per file), so it is computed once per run and joined back to the rows.
    """
    files = landing.report_files(landed, specs).select(
        F.col("path").alias("source_file"), "name", "label", "header_rows", "footer_rows",
        "width", "folder", "modified",
    )
    return files.join(sheet_profile(grid), "source_file")


def cleaned_rows(grid: DataFrame, landed: DataFrame,
                 specs: Sequence[LoadSpec] = presets.ALL_SPECS,
                 facts: DataFrame | None = None) -> DataFrame:
    """Cleaned positional rows of every listed report file, valid or not.

    Columns: source_file, row_no, name, label, cells (exactly K elements).
    """
    if facts is None:
        facts = file_facts(grid, landed, specs)
    rows = grid.join(
        facts.select("source_file", "name", "label", "header_rows", "footer_rows", "width", "last_row"),
        "source_file",
    )
    rows = rows.filter(
        (F.col("row_no") > F.col("header_rows"))
        & (F.col("row_no") <= F.col("last_row") - F.col("footer_rows"))
    )
    kept = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: C.null_missing(F.get(F.col("cells"), i)),
    )
    rows = rows.select("source_file", "row_no", "name", "label", kept.alias("cells"))
    rows = rows.filter(F.size(F.array_compact(F.col("cells"))) > 0)
    for spec in specs:
        if spec.total_column is None:
            continue
        pos = spec.names.index(spec.total_column)
        rows = rows.filter(
            (F.col("label") != F.lit(spec.label))
            | ~F.col("cells")[pos].eqNullSafe(F.lit(presets.TOTAL_LABEL))
        )
    return rows


def validate_report_files(grid: DataFrame, landed: DataFrame,
                          specs: Sequence[LoadSpec] = presets.ALL_SPECS,
                          cleaned: DataFrame | None = None,
                          facts: DataFrame | None = None) -> DataFrame:
    """Mark each listed report file valid or rejected, with the reason.

    Reasons, in order: ``unreadable`` (no workbook), ``empty`` (no non-empty
    cell), ``too_narrow`` (widest row, titles included, narrower than the
    layout), ``bad_cast`` (a cleaned cell fails its declared type;
    ``bad_row``, ``bad_column`` and ``bad_value`` name the first). ``rows``
    counts the cleaned rows of a valid file.
    """
    if facts is None:
        facts = file_facts(grid, landed, specs)
    if cleaned is None:
        cleaned = cleaned_rows(grid, landed, specs, facts)
    checked = with_bad_cell(cleaned, specs).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.min("bad").alias("bad"))
    out = facts.join(checked, "source_file", "left")
    reason = (
        F.when(F.col("unreadable"), F.lit("unreadable"))
        .when(F.col("non_empty") == 0, F.lit("empty"))
        .when(F.col("max_cells") < F.col("width"), F.lit("too_narrow"))
        .when(F.col("bad").isNotNull(), F.lit("bad_cast"))
    )
    return (
        out.withColumn("reason", reason)
        .select(
            F.col("source_file").alias("path"), "name",
            F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
            "reason",
            F.when(F.col("reason").isNull(), F.coalesce(F.col("clean_rows"), F.lit(0)))
            .cast("bigint").alias("rows"),
            *[F.when(F.col("reason") == F.lit("bad_cast"), F.col(f"bad.{c}")).alias(c)
              for c in ("bad_row", "bad_column", "bad_value")],
            "label", "folder", "modified",
        )
    )


def selected_files(landed: DataFrame, validation: DataFrame,
                   specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Files the manifest picks (newest per folder and name), with their verdict."""
    manifest = landing.source_manifest(landed, specs).filter(F.col("status") == "present")
    return manifest.select("path").join(validation, "path")


def clean_report_grid(grid: DataFrame, landed: DataFrame,
                      specs: Sequence[LoadSpec] = presets.ALL_SPECS,
                      cleaned: DataFrame | None = None,
                      validation: DataFrame | None = None) -> DataFrame:
    """Clean rows of the selected, valid files: source_file, row_no, name, cells."""
    if cleaned is None or validation is None:
        facts = file_facts(grid, landed, specs)
        cleaned = cleaned if cleaned is not None else cleaned_rows(grid, landed, specs, facts)
        validation = validation if validation is not None else \
            validate_report_files(grid, landed, specs, cleaned, facts)
    accepted = (
        selected_files(landed, validation, specs)
        .filter(F.col("status") == "valid")
        .select(F.col("path").alias("source_file"))
    )
    return cleaned.join(accepted, "source_file").select("source_file", "row_no", "name", "label", "cells")


def typed_rows(clean: DataFrame, spec: LoadSpec, lineage: bool = True) -> DataFrame:
    """Cast a layout's clean cells by position to its declared columns."""
    cols = [
        C.parse_as(col.kind, F.col("cells")[i]).alias(col.name)
        for i, col in enumerate(spec.columns)
    ]
    rows = clean.filter(F.col("label") == F.lit(spec.label))
    return rows.select(*(["source_file", "row_no"] if lineage else []), *cols)
