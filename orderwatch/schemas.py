"""Declared schemas of the input tables and of the promise history."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 21 columns of an order export, grouped by type.
TEXT_COLUMNS = (
    "sales_document",
    "sales_document_item",
    "sd_document_category",
    "sold_to_party",
    "sold_to_party_text",
    "customer_reference",
    "material",
    "material_text",
    "pl",
    "mrp_controller",
    "standard_lead_time",
    "product_hierarchy",
    "product_hierarchy_text",
    "plant",
)
DECIMAL_COLUMNS = ("order_value",)
DATE_COLUMNS = ("created_on", "requested_date", "confirmed_date")
QUANTITY_COLUMNS = ("order_quantity", "confirmed_quantity", "delivery_quantity")
EXPORT_COLUMNS = TEXT_COLUMNS + DECIMAL_COLUMNS + DATE_COLUMNS + QUANTITY_COLUMNS

ORDER_LINES = build_schema(
    export_date=DateType(),
    **dict.fromkeys(TEXT_COLUMNS, StringType()),
    **dict.fromkeys(DECIMAL_COLUMNS, DoubleType()),
    **dict.fromkeys(DATE_COLUMNS, StringType()),
    **dict.fromkeys(QUANTITY_COLUMNS, LongType()),
    received_at=TimestampNTZType(),
)

STOCK = build_schema(
    export_date=DateType(),
    material=StringType(),
    base_unit=StringType(),
    total_stock=DoubleType(),
    total_value=DoubleType(),
    received_at=TimestampNTZType(),
)

# Promise columns vary between history sheets and are discovered by name.
HISTORY_SHEETS = build_schema(
    sheet_date=DateType(), item_index=StringType(), so_mat_index=StringType()
)

WATCHLIST = build_schema(sold_to_party_text=StringType())

WORKBOOKS = build_schema(
    workbook_id=LongType(),
    branch_id=LongType(),
    export_date=DateType(),
    received_at=TimestampNTZType(),
    file_name=StringType(),
    content=BinaryType(),
)

HISTORY_WORKBOOKS = build_schema(
    history_id=LongType(),
    branch_id=LongType(),
    received_at=TimestampNTZType(),
    file_name=StringType(),
    content=BinaryType(),
)

# A sheet row's values for columns outside the export schema, sorted by column name.
EXTRAS = StructField(
    "extras", ArrayType(build_schema(name=StringType(), value=StringType()))
)

SHEET_ROWS = build_schema(
    archive_id=LongType(),
    sheet_name=StringType(),
    row_no=IntegerType(),
    cells=ArrayType(StringType()),
)

CHANGE_REPORT = build_schema(
    export_date=DateType(),
    snapshot_date=DateType(),
    item_index=StringType(),
    so_mat_index=StringType(),
    pl=StringType(),
    sold_to_party_text=StringType(),
    requested_date=DateType(),
    confirmed_date=DateType(),
    confirmed_quantity=LongType(),
    total_stock=DoubleType(),
    focus=StringType(),
    open_qty=LongType(),
    changed=BooleanType(),
    improved=BooleanType(),
    overdue=BooleanType(),
    token=StringType(),
    previous_token=StringType(),
    trail=StringType(),
)

# Column names reserved for internal use by the review.
_RESERVED_NAMES = {
    *ORDER_LINES.names,
    *CHANGE_REPORT.names,
    *"bad_cells bad_columns delivery_cutoff extras forgotten next_delivery outcome positive_stock_rows".split(),
    *"reason stock_rows watched write".split(),
}


def escape_reserved_name(name: str) -> str:
    """Prefix an extra column's name with 'extra_' if it is reserved or starts with a reserved prefix."""
    is_reserved = name.lower() in _RESERVED_NAMES or name.lower().startswith(
        ("_", "previous_", "extra_")
    )
    return f"extra_{name}" if is_reserved else name
