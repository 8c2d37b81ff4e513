"""Reading the input tables of one warehouse location.

A location is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``): the sheet grid ``report_grid``, the landing
listing ``landed_files``, the capture ``http_events`` and the stored
warehouse tables named after their load targets.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from .. import presets


def table_path(location: str, name: str) -> str:
    return posixpath.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def report_grid(spark: SparkSession, location: str) -> DataFrame:
    """The sheet rows, dealt out by file: cleaning looks at whole files."""
    return read_table(spark, location, "report_grid").select("source_file", "row_no", "cells").repartition("source_file")


def landed_files(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "landed_files")


def http_events(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "http_events")


def stored_table(spark: SparkSession, location: str, label: str) -> DataFrame:
    """The stored state of a keyed target, in the column order of its spec.

    Targets loaded only by full replacement have no stored table; they start
    empty.
    """
    spec = presets.spec_for(label)
    path = table_path(location, spec.target)
    if spec.mode == "truncate" and not _exists(spark, path):
        return spark.createDataFrame([], spec.struct_type())
    df = spark.read.parquet(path)
    return df.select(*spec.output_columns())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
