"""Reports over a small landing area, worked out by hand."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from sheetload import presets as P
from sheetload.plans import warehouse

OLD, NEW = "landing/b1/2026-01-05", "landing/b1/2026-01-06"
OTHER = "landing/b2/2026-01-05"


def _sheet(path, spec, rows, last="end"):
    """Title rows, a row for each dict of cell texts, and footer rows; a dict as ``last`` is the footer."""
    lines = [["title"] * spec.width] * spec.header_rows + [[row.get(c) for c in spec.names] for row in rows]
    footer = [last.get(c) for c in spec.names] if isinstance(last, dict) else [last] * spec.width
    return [(path, i, cells) for i, cells in enumerate(lines + [footer] * spec.footer_rows, 1)]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    """All names, codes and amounts are made up for the tests."""
    folder = str(tmp_path_factory.mktemp("location"))

    def stock(path, *rows):
        names = ("storage_name", "good_code", "stock_remaining_quantity")
        return _sheet(path, P.STOCK_REMAINING, [dict(zip(names, r)) for r in rows])

    def line(order, good, **rest):
        return {"order_id": order, "supplier_code": "P", "good_code": good} | rest

    products = [("1", "A", "10"), ("2", "A", "5"), ("3", "B", "3"), ("4", "C", None)]
    sheets = [
        _sheet(f"{NEW}/{P.DIM_PRODUCT.file_name}", P.DIM_PRODUCT,
               [dict(zip(("index", "product_code", "inventory_quantity_threshold"), p)) for p in products]),
        stock(f"{OLD}/stock_remaining.xlsx", ("S1", "A", "100")),
        stock(f"{NEW}/stock_remaining.xlsx", ("S1", "A", "4"), ("S1", "B", "7"), ("S1", "A", "2")),
        stock(f"{OTHER}/stock_remaining.xlsx", ("S2", "A", "1"), ("S9", "B", None)),
        [(f"{NEW}/stock_remaining (1).xlsx", 1, ["cut"])],
        _sheet(f"{NEW}/storage_group.xlsx", P.DIM_STORAGE_GROUP,
               [{"storage_name": "S1", "storage_group_name": "G1"}, {"storage_name": "S2", "storage_group_name": "G2"}]),
        _sheet(f"{NEW}/storage_group_category.xlsx", P.DIM_STORAGE_GROUP_CATEGORY,
               [{"storage_group_name": "G1", "storage_group_category": k} for k in ("K1", "K2", "K1")]),
        _sheet(f"{NEW}/stock_in.xlsx", P.STOCK_IN, [
            line("O1", "A", ordered_quantity="5", remaining_quantity="2"),
            line("O1", "Z", ordered_quantity="3", remaining_quantity="0"),
            line("O2", "A", ordered_quantity="1", remaining_quantity="4")],
            {"bank_code": P.TOTAL_LABEL, "ordered_quantity": "9"}),
        _sheet(f"{NEW}/stock_out.xlsx", P.STOCK_OUT, [
            {"order_date": "2026-01-05 00:00:00", "good_code": "Q", "ordered_quantity": "1", "expected_revenue": "10", "realized_revenue": "4"},
            {"order_date": "2026-01-05 09:00:00", "good_code": "Q", "ordered_quantity": "2", "expected_revenue": "5"}],
            {"order_date": P.TOTAL_LABEL, "ordered_quantity": "99"}),
        _sheet(f"{NEW}/{P.DIM_CUSTOMER.file_name}", P.DIM_CUSTOMER, [
            {"index": "1", "customer_code": "X", "customer_name": "new"}, {"index": "2", "customer_name": "nobody"}]),
        _sheet(f"{NEW}/{P.DIM_SUPPLIER.file_name}", P.DIM_SUPPLIER, [
            {"index": "1", "accounts_payable": "3"}, {"index": "2", "accounts_payable": "27 kg"}]),
    ]
    names = {f"{NEW}/stock_remaining (1).xlsx": "stock_remaining.xlsx"}
    listed = [s[0][0] for s in sheets] + [f"{NEW}/~$stock_in.xlsx", f"{NEW}/{P.DIM_STORAGE.file_name}"]
    stored = {
        P.DIM_PRODUCT: [{"index": 3, "product_code": "B", "inventory_quantity_threshold": Decimal(100)},
                        {"index": 9, "product_code": "D", "inventory_quantity_threshold": Decimal(1)}],
        P.DIM_STORAGE_GROUP: [{"storage_name": "S1", "storage_group_name": "G0"}],
        P.DIM_STORAGE_GROUP_CATEGORY: [{"storage_group_name": "G2", "storage_group_category": "K1"},
                                       {"storage_group_name": "G0", "storage_group_category": "K0"}],
        P.STOCK_IN: [line("O1", "A", remaining_quantity=Decimal(9)), line("O7", "B", remaining_quantity=Decimal(1))],
        P.DIM_CUSTOMER: [{"index": 1, "customer_code": "X", "customer_name": "old"}, {"index": 5}],
        P.DIM_SUPPLIER: [], P.DIM_STORAGE: [], P.DIM_MEASUREMENT_UNIT: [],
    }

    def save(name, df):
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))

    save("report_grid", spark.createDataFrame([r for s in sheets for r in s], "source_file string, row_no bigint, cells array<string>"))
    save("landed_files", spark.createDataFrame([(p, names.get(p), datetime(2026, 1, 6, 8 if p in names else 9)) for p in listed],
                                               "path string, name string, modified timestamp_ntz"))
    for spec, rows in stored.items():
        types = spec.struct_type()
        save(spec.label, spark.createDataFrame([tuple(r.get(c) for c in types.names) for r in rows], types))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_customer_changes_and_rows_without_effect(spark, location):
    assert _rows(warehouse.customer_change_audit(spark, location)) == [("X", "customer_name", "old", "new")]
    assert _rows(warehouse.unapplied_null_keys(spark, location)) == [("dim_customer", f"{NEW}/{P.DIM_CUSTOMER.file_name}", 5)]


def test_every_landed_file_has_an_outcome(spark, location):
    got = {r["path"]: tuple(r)[1:] for r in warehouse.load_file_report(spark, location).collect()}
    assert len(got) == 13
    none = (None, None, None)
    assert got[f"{NEW}/~$stock_in.xlsx"] == (None, "ignored", None, *none, None)
    assert got[f"{NEW}/stock_remaining (1).xlsx"] == ("stock_remaining", "superseded", "too_narrow", *none, None)
    assert got[f"{NEW}/{P.DIM_STORAGE.file_name}"] == ("dim_storage", "rejected", "no_rows", *none, None)
    assert got[f"{NEW}/{P.DIM_SUPPLIER.file_name}"] == ("dim_supplier", "rejected", "bad_cast", 5, "accounts_payable", "27 kg", None)
    assert got[f"{NEW}/stock_in.xlsx"] == ("stock_in", "loaded", None, *none, 3)
    loaded = {}
    for label, outcome, *_, rows in got.values():
        if outcome == "loaded":
            loaded[label] = loaded.get(label, 0) + rows
    assert loaded == {r["label"]: r["rows_read"] for r in warehouse.load_counts(spark, location).collect()}
