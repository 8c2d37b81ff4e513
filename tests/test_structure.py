"""Structure of captured bodies and of report columns, on rows made up for the test."""

import pytest

from sheetload import presets as P
from sheetload.functions import jsonbody
from sheetload.operators import events, profile


def test_structure_of_bodies(spark):
    bodies = [
        (1, "/api/items/12/x9?page=1", ' {"a": [1, NaN, "s", {"b": null}], "A": true, "a.b": {}} '),
        (1, "/api/items/12/x9?page=1", ' {"a": [1, NaN, "s", {"b": null}], "A": true, "a.b": {}} '),
        (2, "/api/items/7/x9", '{"a": {"lost": 1}, "a": []}'),
        (3, "/api/items/7/x9", "<html>"), (4, "/api/items/7/x9", None), (5, "/api/7", '"' + "x" * 9 + '"'), (6, "/other/7", "1"),
    ]
    rows = spark.createDataFrame([(i, "response", url, body) for i, url, body in bodies], "event_id bigint, kind string, url string, body string")
    items = "/api/items/{id}/x9"
    assert {(r.endpoint, "".join(r.path), r.type): (r.bodies, r.occurrences) for r in events.body_structure(rows).collect()} == {
        (items, "", "object"): (2, 2), (items, ".a", "array"): (2, 2), (items, ".a[]", "number"): (1, 2),
        (items, ".a[]", "string"): (1, 1), (items, ".a[]", "object"): (1, 1), (items, ".a[].b", "null"): (1, 1),
        (items, ".A", "boolean"): (1, 1), (items, ".a.b", "object"): (1, 1), ("/api/{id}", "", "string"): (1, 1)}


@pytest.mark.parametrize("text", ['{"a": [1, {"": "]"}, [], "a", true], "a": {"b": -1.5e3, "c": null}}', "[[], {}]", "3", '"\\ud800"'])
def test_deep_bodies_are_read_like_others(text):
    assert jsonbody._deep_value(text) == jsonbody.json.JSONDecoder(parse_int=str, parse_float=str).decode(text)


def test_a_very_deep_body(spark):
    depth = 3000
    found = jsonbody._members("[" * depth + '{"a":1}' + "]" * depth)
    assert len(found) == depth + 2 and max(len(m["path"]) for m in found) == depth + 1


def test_types_that_columns_need(spark):
    spec = P.DIM_STORAGE
    columns = [
        ["1", "-20", "9223372036854775807", None], ["007", "12", "5", "6"], ["0.25", "-120.5", "3", "0"],
        ["31/12/2025", "2026-01-05 00:00:00", "1/2/2026", None], [None] * 4,
    ]
    rows = [(spec.label, list(cells)) for cells in zip(*columns)]
    wide = [(P.DIM_STORAGE_GROUP.label, [str(i) if i else "n/k", "9" * 30 + ".5" + "0" * 9]) for i in range(10)]
    found = profile.table_definitions(spark.createDataFrame(rows + wide, "label string, cells array<string>")).collect()
    got = {(r.label, r.position): tuple(r)[2:] for r in found}
    assert [got[spec.label, i] for i in range(1, 6)] == [
        (spec.names[0], "bigint", 3, 0, 19), (spec.names[1], "string", 4, 0, 3), (spec.names[2], "decimal(5,2)", 4, 0, 6),
        (spec.names[3], "timestamp_ntz", 3, 0, 19), (spec.names[4], "string", 0, 0, None)]
    assert [got[P.DIM_STORAGE_GROUP.label, i][1:] for i in (1, 2)] == [("bigint", 10, 1, 3), ("string", 10, 0, 41)]
    assert len(got) == 7
