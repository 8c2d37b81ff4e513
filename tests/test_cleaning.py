"""Sheet cleaning and file validation on small grids built here."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetload import presets
from sheetload.operators import grid as G
from sheetload.plans.loads import LoadInputs
from sheetload.spec import DECIMAL, TIMESTAMP, Column, LoadSpec

GRID_SCHEMA = "source_file string, row_no bigint, cells array<string>"
LANDED_SCHEMA = "path string, name string, modified timestamp_ntz, size_bytes bigint"

SPEC = LoadSpec(
    label="demo", file_name="demo.xlsx", header_rows=2, footer_rows=1,
    columns=(Column("code"), Column("qty", DECIMAL), Column("due", TIMESTAMP)),
    mode="truncate", total_column="code",
)


def _grid(spark, files):
    rows = [(f, i + 1, cells) for f, sheet in files.items() for i, cells in enumerate(sheet)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _landed(spark, paths, name="demo.xlsx"):
    return spark.createDataFrame(
        [(p, name, datetime(2026, 1, 5, 10, i), 1) for i, p in enumerate(paths)], LANDED_SCHEMA
    )


GOOD = [
    ["Report"],
    ["Code", "Qty", "Due", "Extra"],
    ["007", "5", "2024-01-05", "x"],
    [],
    [None, None, None, "x"],
    [None, "2", "2024-04-03 00:00:00"],
    ["Tổng cộng", "7"],
    ["B", "N/A", "2024-02-01"],
    ["C", "1"],
    [],
]


def test_golden_cleaning(spark):
    grid = _grid(spark, {"l/a/good.xlsx": GOOD})
    inputs = LoadInputs(spark, grid, _landed(spark, ["l/a/good.xlsx"]), stored=None, specs=[SPEC])
    rows = {r["row_no"]: r for r in G.typed_rows(inputs.clean, SPEC).collect()}
    assert sorted(rows) == [3, 6, 8]
    assert (rows[3]["code"], rows[3]["qty"], rows[3]["due"]) == ("007", Decimal("5.0000"), datetime(2024, 1, 5))
    assert (rows[6]["code"], rows[6]["qty"]) == (None, Decimal("2.0000"))
    assert (rows[8]["qty"], rows[8]["due"]) == (None, datetime(2024, 2, 1))


@pytest.mark.parametrize("sheet,reason", [
    ([[]], "empty"),
    ([["t"], ["h"], ["a", "1"], ["f"]], "too_narrow"),
    ([["t"], ["h"], ["a", "abc", None], ["f"]], "bad_cast"),
    ([["t"], ["h"], ["a", "27 kg", None], ["f"]], "bad_cast"),
    ([["t"], ["h"], ["a", "1", "31/02/2024"], ["f"]], "bad_cast"),
    ([["t"], ["h"], ["a", "1", "2024-02-29"], ["f"]], None),
])
def test_validation_reasons(spark, sheet, reason):
    grid = _grid(spark, {"l/a/x.xlsx": sheet})
    v = G.validate_report_files(grid, _landed(spark, ["l/a/x.xlsx"]), [SPEC]).collect()
    assert len(v) == 1
    assert v[0]["reason"] == reason
    assert v[0]["status"] == ("valid" if reason is None else "rejected")


def test_footer_counts_back_from_last_non_empty_row(spark):
    sheet = [["t"], ["h"], ["a", "1", None], ["b", "2", None], [None, ""], []]
    grid = _grid(spark, {"l/a/x.xlsx": sheet})
    kept = G.skip_footer_rows(grid, _landed(spark, ["l/a/x.xlsx"]), [SPEC]).collect()
    assert sorted(r["row_no"] for r in kept) == [1, 2, 3]


def test_tokens_become_null_but_whitespace_stays(spark):
    df = spark.createDataFrame([("NA", " NA", "na", "", "x ")], "a string, b string, c string, d string, e string")
    out = G.normalize_nulls(df, df.columns).first()
    assert (out["a"], out["b"], out["c"], out["d"], out["e"]) == (None, " NA", "na", None, "x ")


def test_total_label_is_exact_and_keeps_null_labels(spark):
    nfd = "Tổng cộng".replace("ổ", "ổ")  # decomposed form, made up for the test
    df = spark.createDataFrame([(presets.TOTAL_LABEL,), (nfd,), (None,), ("tổng cộng",)], "c string")
    assert len(G.drop_total_rows(df, "c").collect()) == 3


def test_manifest_picks_newest_and_flags_absent(spark):
    landed = spark.createDataFrame([
        ("l/b/2026-01-05/stock_in (1).xlsx", "stock_in.xlsx", datetime(2026, 1, 5, 10), 1),
        ("l/b/2026-01-05/stock_in.xlsx", None, datetime(2026, 1, 5, 11), 1),
        ("l/b/2026-01-05/~$stock_in.xlsx", None, datetime(2026, 1, 5, 12), 1),
    ], LANDED_SCHEMA)
    from sheetload.sources import landing
    m = {r["name"]: r for r in landing.source_manifest(landed).collect()}
    assert len(m) == len(presets.ALL_SPECS)
    assert m["stock_in.xlsx"]["path"] == "l/b/2026-01-05/stock_in.xlsx"
    assert m["stock_out.xlsx"]["status"] == "absent"


def test_day_first_and_iso_dates(spark):
    from sheetload.functions import cells as C
    df = spark.createDataFrame([("3/4/2024",), ("03/04/2024",), ("31/02/2026",), ("2024-01-05 10:11:12",),
                                ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(C.coerce_timestamp(F.col("s"))).collect()]
    assert got == [datetime(2024, 4, 3), datetime(2024, 4, 3), None, datetime(2024, 1, 5, 10, 11, 12), None, None]
