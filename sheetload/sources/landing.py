"""The landing area: logical names of landed files and which file to load.

Downloads are saved under a logical report name (``landed_files.name``) or
already carry it as their base name. A folder (one branch on one export day)
may hold several attempts for one name; the newest wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .. import presets
from ..spec import LoadSpec


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def folder_date(path: Column) -> Column:
    """The ``yyyy-MM-dd`` segment of a landing path, as a date."""
    return F.try_to_date(F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def logical_files(landed: DataFrame) -> DataFrame:
    """Every listed file with its folder and logical report name."""
    return landed.select(
        "path",
        folder_of(F.col("path")).alias("folder"),
        F.coalesce(F.col("name"), base_name(F.col("path"))).alias("name"),
        "modified",
    )


def layouts(spark: SparkSession, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """One row per report layout: name, label, title rows, footer rows, width.

    A fixed, tiny table (one row per layout), safe to broadcast.
    """
    rows = [(s.file_name, s.label, s.header_rows, s.footer_rows, s.width) for s in specs]
    return spark.createDataFrame(
        rows, "name string, label string, header_rows int, footer_rows int, width int"
    )


def report_files(landed: DataFrame, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Listed files whose logical name is one of the layouts, with that layout."""
    spark = landed.sparkSession
    return logical_files(landed).join(F.broadcast(layouts(spark, specs)), "name")


def source_manifest(landed: DataFrame, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Per landing folder and expected name: the newest file, or ``absent``.

    Ties on ``modified`` go to the greater path. Names compare exactly. Every
    step is an aggregation or an equi-join on (folder, name), so the listing
    is never gathered in one place.
    """
    names = [s.file_name for s in specs]
    files = logical_files(landed)
    newest = (
        files.filter(F.col("name").isin(names))
        .groupBy("folder", "name")
        .agg(F.max_by(F.struct("path", "modified"), F.struct("modified", "path")).alias("pick"))
        .select("folder", "name", "pick.path", "pick.modified")
    )
    expected = (
        files.select("folder").distinct()
        .select("folder", F.explode(F.array(*[F.lit(n) for n in names])).alias("name"))
    )
    return (
        expected.join(newest, ["folder", "name"], "left")
        .select(
            "folder", "name", "path", "modified",
            F.when(F.col("path").isNotNull(), F.lit("present")).otherwise(F.lit("absent")).alias("status"),
        )
    )
