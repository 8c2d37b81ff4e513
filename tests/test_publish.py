"""Publishing keeps the old version readable when a write fails."""

import os

import pytest
from pyspark.sql import functions as F

from sheetload.plans.publish import TableStore


def test_failed_write_keeps_previous_version(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    store.publish(spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.publish(bad)
    assert sorted(r["id"] for r in store.read().collect()) == [0, 1, 2]
    store.publish(spark.range(2))
    store.publish(spark.range(2))
    assert sorted(r["id"] for r in store.read().collect()) == [0, 1]


def test_load_all_isolates_failures_and_resumes(spark, scratch):
    from sheetload.plans.loads import LoadInputs, load_all

    from .conftest import data_dir

    loc = data_dir("sf0.001")
    root = os.path.join(scratch, "wh")
    first = load_all(LoadInputs.at(spark, loc), root, run_id="r1").collect()
    again = load_all(LoadInputs.at(spark, loc), root, run_id="r1").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    statuses = {r["label"]: r["status"] for r in first}
    assert set(statuses.values()) <= {"loaded", "skipped", "failed"}
    loaded = [r["label"] for r in first if r["status"] == "loaded"]
    for label in loaded:
        versions = TableStore(spark, os.path.join(root, label)).published()
        assert len(versions) == 1
