"""Daily loads of all tables, and the lists that jobs write beside their rows."""

import os

from pyspark.sql import functions as F
from sheetload.plans import warehouse
from sheetload.plans.loads import LoadInputs

from .conftest import data_dir


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_refused_files_are_listed(spark, scratch):
    location = data_dir("sf0.01")
    verdicts = LoadInputs.at(spark, location).validation
    rows = warehouse.bind_columns(spark, location, scratch)
    narrow = {r["source_file"] for r in spark.read.parquet(os.path.join(scratch, "too_narrow")).collect()}
    expected = verdicts.filter(F.col("reason").isin("too_narrow", "empty") & (F.col("label") == "stock_in"))
    assert narrow == {r["path"] for r in expected.collect()}
    assert rows.filter(F.col("source_file").isin(list(narrow))).isEmpty()
    warehouse.type_columns(spark, location, scratch)
    bad = verdicts.filter((F.col("reason") == "bad_cast") & (F.col("label") == "dim_customer"))
    assert _bag(spark.read.parquet(os.path.join(scratch, "bad_cast"))) == _bag(bad.select("path", "bad_row", "bad_column", "bad_value"))
