"""Values at the edge of what the parsers and sinks accept."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetload.functions import cells, jsonbody
from sheetload.functions import urls as U
from sheetload.operators import events as E
from sheetload.streaming.sinks import AppendLog


def test_cells_with_line_feed_or_second_sixty_do_not_parse(spark):
    df = spark.createDataFrame([("5\n",), ("2026-01-05\n",), ("2026-01-05 10:00:60",), ("7/1/2026\n",)], "c string")
    row = df.select(cells.parse_long(F.col("c")).alias("n"), cells.parse_decimal(F.col("c")).alias("d"),
                    cells.coerce_timestamp(F.col("c")).alias("t"))
    assert [tuple(r) for r in row.collect()] == [(None, None, None)] * 4


def test_json_shape_of_long_deep_and_odd_bodies():
    deep = "[" * 200_000 + "]" * 200_000
    assert jsonbody._shape("9" * 5000) == (True, None)
    assert jsonbody._shape(deep) == (True, None)
    assert jsonbody._shape(deep[:-1]) == (False, None)
    assert jsonbody._shape(deep + "]") == (False, None)
    assert jsonbody._shape('{"a": ' + deep + ', "b": [1, {"c": NaN}]}') == (True, ["a", "b"])
    assert jsonbody._shape('{"a": ' + deep + ",}") == (False, None)
    assert jsonbody._shape('{"\\ud800": 1, "error": 2}') == (True, ["error"])


def test_log_survives_a_first_batch_without_records(spark, scratch):
    log = AppendLog(spark, scratch + "/log", T.StructType([T.StructField("event_id", T.LongType())]))
    rows = spark.createDataFrame([(1,), (2,)], "event_id long")
    log.append(rows.limit(0), 0)
    assert log.read().collect() == []
    log.append(rows, 1)
    log.append(rows, 1)
    assert sorted(r.event_id for r in log.read().collect()) == [1, 2]


def test_items_of_odd_list_bodies(spark):
    deep = "[" * 200_000 + "]" * 200_000
    bodies = {
        "plain": ('{"items": [{"code": "A", "name": "Đỗ \\u0041", "balance": 12.5}, 7, {"code": 1, "balance": "2"}]}',
                  [(1, "A", "Đỗ A", "12.5000"), (3, None, None, None)]),
        "names": ('{"Items": [], "items": 1, "items": [{"code": "x", "code": "y", "Name": "n"}]}', [(1, "y", None, None)]),
        "numbers": ('{"items": [{"balance": 1.00000}, {"balance": 0.00001}, {"balance": 1e3}, {"balance": 12345678901234567}, {"balance": NaN},'
                    '{"balance": 1234567890123456.7891}, {"balance": 1e99999999999999999999}, {"balance": true}]}',
                    list(zip(range(1, 9), [None] * 8, [None] * 8, ["1.0000", None, "1000.0000", None, None, "1234567890123456.7891", None, None]))),
        "deep": ('{"a": ' + deep + ', "items": [{"code": "A", "more": ' + deep + ', "name": "N"}]}', [(1, "A", "N", None)]),
        "half": ('{"items": [{"code": "a\\ud800b"}]}', [(1, "a�b", None, None)]),
        "none": ('{"items": {"code": "A"}}', []), "array": ('[{"items": [{}]}]', []), "empty": ('{"items": []}', []),
        "text": ("<html>", []), "null": (None, []),
    }
    rows = spark.createDataFrame([(f"https://h/api/{k}?items=1", body) for k, (body, _) in bodies.items()], "url string, body string")
    found = {k: [] for k in bodies}
    for r in E.list_records(rows).orderBy("position").collect():
        found[r.resource].append((r.position, r.code, r.name, None if r.balance is None else str(r.balance)))
    assert found == {k: items for k, (_, items) in bodies.items()}


def test_resource_is_the_last_segment_of_the_path(spark):
    urls = {"https://h/api/v1/items?x=/a": "items", "https://h/api/v1/#/b": "", "https://h?next=/api/x": "", "/login?next=/api/": "login", "https://h/a#b?c": "a"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.r for r in rows.select("url", U.resource(F.col("url")).alias("r")).collect()} == urls
