"""Single operators on small made-up tables."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sheetload import presets
from sheetload.operators import events as E
from sheetload.operators import grid as G
from sheetload.operators import merge as M
from sheetload.operators import profile as P

GROUP = presets.DIM_STORAGE_GROUP
NOW = datetime(2026, 1, 6, 18, tzinfo=timezone.utc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_title_rows_are_skipped_by_physical_number(spark):
    path = f"l/a/{GROUP.file_name}"
    grid = spark.createDataFrame([(path, 1, ["title"]), (path, 2, []), (path, 3, ["x"]), ("l/a/other.xlsx", 3, ["y"])],
                                 "source_file string, row_no long, cells array<string>")
    landed = spark.createDataFrame([(path, None, NOW.replace(tzinfo=None)), ("l/a/other.xlsx", None, NOW.replace(tzinfo=None))],
                                   "path string, name string, modified timestamp_ntz")
    assert GROUP.header_rows == 1
    assert _rows(G.skip_header_rows(grid, landed).select("row_no", "cells")) == [(2, []), (3, ["x"])]


def test_blank_rows_have_no_value_in_the_named_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, " ", None), (3, None, ""), (4, "NA", "x")], "row_no int, a string, b string")
    assert [r[0] for r in _rows(G.drop_blank_rows(df, ["a", "b"]))] == [2, 3, 4]


def test_keys_that_match_are_updated_and_stamped(spark):
    stored = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 3, None), (None, 4, None)], "k string, v int, updated_at timestamp")
    source = spark.createDataFrame([("a", 7, "f", 1), ("a", 8, "f", 2), (None, 9, "f", 3), ("c", 0, "f", 4)],
                                   "k string, v int, source_file string, row_no long")
    assert [r[:2] for r in _rows(M.matched_rows(source, stored, ["k"]))] == [("a", 7), ("a", 8), (None, 9)]
    assert [r[:2] for r in _rows(M.last_row_per_key(source, ["k"]))] == [("a", 8), ("c", 0), (None, 9)]
    stamped = M.stamp_updated_at(stored, source, ["k"], F.lit(NOW)).select("v", F.col("updated_at") == F.lit(NOW))
    assert _rows(stamped) == [(1, True), (2, True), (3, None), (4, None)]


def test_longest_texts_count_characters(spark):
    clean = spark.createDataFrame([(GROUP.label, ["Đà Nẵng", None]), (GROUP.label, ["x", None])], "label string, cells array<string>")
    assert set(_rows(P.max_text_length(clean, [GROUP]))) == {(GROUP.label, GROUP.names[0], 7), (GROUP.label, GROUP.names[1], None)}


def test_estimates_are_exact_for_few_values(spark):
    at = [datetime(2026, 1, day, tzinfo=timezone.utc) for day in (5, 6)]
    rows = [(i, at[i % 2], "response", "GET", f"https://h/api/list?page={i % 7}", None, 200, '"' + "x" * i + '"') for i in range(1, 41)]
    events = spark.createDataFrame(rows + rows[:10], "event_id long, ts timestamp, kind string, method string, url string, payload string, status int, body string")
    assert [r.urls for r in E.approx_distinct_api_urls(events).collect()] == [7, 7]
    assert _rows(E.approx_body_size_quantiles(events)) == [("https://h/api/list", 40, 22, 40)]
