"""The ten report layouts of the accounting warehouse, in load order.

Column names, their order, the skipped title/footer rows, the load mode, the
key and whether ``updated_at`` is kept are the warehouse's contract with the
report exports, so they are stated here exactly. Types are declared so codes
such as tax and phone numbers stay text with their leading zeros.
"""

from __future__ import annotations

from .spec import COERCED_TIMESTAMP as CTS
from .spec import DECIMAL as DEC
from .spec import LONG
from .spec import STRING as STR
from .spec import TIMESTAMP as TS
from .spec import Column, LoadSpec

# Label of the total row the stock reports end with ("total" in Vietnamese),
# precomposed (NFC). Only an exact match is a total row.
TOTAL_LABEL = "Tổng cộng"

# Cell texts read as missing, case-sensitive and untrimmed: the empty string
# and the default missing-value tokens of the common spreadsheet readers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _cols(*pairs: str | tuple[str, str]) -> tuple[Column, ...]:
    out = []
    for p in pairs:
        out.append(Column(p, STR) if isinstance(p, str) else Column(p[0], p[1]))
    return tuple(out)


DIM_MEASUREMENT_UNIT = LoadSpec(
    label="dim_measurement_unit",
    file_name="Danh_sach_don_vi_tinh.xlsx",
    header_rows=3, footer_rows=1,
    columns=_cols(("index", LONG), "measurement_unit", "description", "status"),
    mode="conflict", key=("measurement_unit",), stamped=True,
)

DIM_STORAGE = LoadSpec(
    label="dim_storage",
    file_name="Danh_sach_kho.xlsx",
    header_rows=3, footer_rows=0,
    columns=_cols(("index", LONG), "storage_code", "storage_name", "storage_address", "status"),
    mode="upsert", key=("index",), stamped=False, profile=True,
)

DIM_STORAGE_GROUP = LoadSpec(
    label="dim_storage_group",
    file_name="storage_group.xlsx",
    header_rows=1, footer_rows=0,
    columns=_cols("storage_name", "storage_group_name"),
    mode="upsert", key=("storage_name",), stamped=False, profile=True,
)

DIM_STORAGE_GROUP_CATEGORY = LoadSpec(
    label="dim_storage_group_category",
    file_name="storage_group_category.xlsx",
    header_rows=1, footer_rows=0,
    columns=_cols("storage_group_name", "storage_group_category"),
    mode="upsert", key=("storage_group_name",), stamped=False, profile=True,
)

DIM_SUPPLIER = LoadSpec(
    label="dim_supplier",
    file_name="Danh_sach_nha_cung_cap.xlsx",
    header_rows=3, footer_rows=1,
    columns=_cols(
        ("index", LONG), "supplier_code", "supplier_name", "supplier_address",
        ("accounts_payable", DEC), "tax_identification_number", "invoice_risk",
        "reference_document", "phone_number", "is_internal_entity", "organization_type",
    ),
    mode="upsert", key=("index",), stamped=True, profile=True,
)

DIM_CUSTOMER = LoadSpec(
    label="dim_customer",
    file_name="Danh_sach_khach_hang.xlsx",
    header_rows=3, footer_rows=1,
    columns=_cols(
        ("index", LONG), "customer_code", "customer_name", "customer_address",
        ("accounts_receivable", DEC), "tax_identification_number",
        "phone_number", "cellphone_number", "is_internal_entity",
    ),
    mode="upsert", key=("customer_code",), stamped=True,
)

DIM_PRODUCT = LoadSpec(
    label="dim_product",
    file_name="Danh_sach_hang_hoa_dich_vu.xlsx",
    header_rows=4, footer_rows=1,
    columns=_cols(
        ("index", LONG), "product_code", "product_name", "has_tax_deduction",
        "product_group", "chemical_material_group", "measurement_unit",
        ("inventory_quantity", DEC), ("inventory_value", DEC), "warranty_period",
        ("inventory_quantity_threshold", DEC), "source", "description",
        "purchase_note", "selling_note", "signature_output",
        "default_storage_code", "default_storage_name",
        "account_storage_code", "account_revenue_code",
        "account_discount_code", "account_markdown_code",
        "account_cashback_code", "account_cost_code",
        ("purchase_discount_percentage", DEC), ("default_purchase_unit_price", DEC),
        ("latest_purchase_unit_price", DEC), ("selling_unit_price_1", DEC),
        ("selling_unit_price_2", DEC), ("selling_unit_price_3", DEC),
        ("default_selling_unit_price", DEC), "is_after_tax", "VAT_percentage",
        ("other_tax_percentage", DEC), ("import_tax_percentage", DEC),
        ("export_tax_percentage", DEC),
        "good_services_subject_to_excise_tax_group",
        "extended_field_1", "extended_field_2", "extended_field_3",
        "extended_field_4", "extended_field_5", "status",
        ("from_quantity", DEC), ("to_quantity", DEC), ("selling_discount_percentage", DEC),
        ("discount_value", DEC), "conversion_unit", ("conversion_percentage", DEC),
        "calculation_method", "conversion_description",
        ("conversion_unit_price_1", DEC), ("conversion_unit_price_2", DEC),
        ("conversion_unit_price_3", DEC), ("default_conversion_unit_price", DEC),
        "material_code", "material_name", "material_measurement_unit",
        ("material_quantity", DEC), "cost_category", "specification_name",
        "allow_duplicate",
    ),
    mode="upsert", key=("index",), stamped=True, profile=True,
)

STOCK_IN = LoadSpec(
    label="stock_in",
    file_name="stock_in.xlsx",
    header_rows=5, footer_rows=1,
    columns=_cols(
        "bank_code", "order_id", "supplier_code", "good_code",
        ("ordered_quantity", DEC), ("delivered_quantity", DEC),
        ("remaining_quantity", DEC), ("unit_price", DEC), ("purchase_value", DEC),
        ("order_date", CTS), "order_status", ("expected_deliver_date", CTS),
        "note", "registered_storage", ("payment_due_date", CTS),
        "payment_check", "sale_contract", ("storage_due_date", CTS),
    ),
    mode="upsert", key=("order_id", "supplier_code", "good_code"), stamped=True,
    total_column="bank_code",
)

STOCK_OUT = LoadSpec(
    label="stock_out",
    file_name="stock_out.xlsx",
    header_rows=5, footer_rows=1,
    columns=_cols(
        ("order_date", TS), "order_id", "order_status", "sale_staff_name",
        "customer_code", "customer_name", "good_code",
        ("ordered_quantity", DEC), ("delivered_quantity", DEC), ("remaining_quantity", DEC),
        ("expected_revenue", DEC), "other_conditions", ("deposit_amount", DEC),
        ("realized_revenue", DEC), ("unrealized_revenue", DEC), "note",
        "profitability", "payment",
    ),
    mode="truncate", stamped=False, total_column="order_date",
)

STOCK_REMAINING = LoadSpec(
    label="stock_remaining",
    file_name="stock_remaining.xlsx",
    header_rows=5, footer_rows=1,
    columns=_cols(
        "storage_name", "good_code", ("stock_in_quantity", DEC),
        ("stock_out_quantity", DEC), ("stock_remaining_quantity", DEC),
    ),
    mode="truncate", stamped=False,
)

# Load order of the full ingest.
ALL_SPECS: tuple[LoadSpec, ...] = (
    DIM_MEASUREMENT_UNIT, DIM_STORAGE, DIM_STORAGE_GROUP, DIM_STORAGE_GROUP_CATEGORY,
    DIM_SUPPLIER, DIM_CUSTOMER, DIM_PRODUCT, STOCK_IN, STOCK_OUT, STOCK_REMAINING,
)

# Lists of master data: each export holds a branch's whole list.
LISTS: tuple[LoadSpec, ...] = tuple(s for s in ALL_SPECS if s.label.startswith("dim_"))

BY_LABEL = {s.label: s for s in ALL_SPECS}
BY_FILE = {s.file_name: s for s in ALL_SPECS}

# Keyed targets whose stored state the loads merge into.
STORED_TARGETS = tuple(s.label for s in ALL_SPECS if s.mode != "truncate")
UPSERT_TARGETS = tuple(s.label for s in ALL_SPECS if s.mode == "upsert")


def spec_for(label: str) -> LoadSpec:
    try:
        return BY_LABEL[label]
    except KeyError:
        raise KeyError(f"no preset named {label!r}") from None
