"""Input table schemas and mappings from column names to CSV headers."""

_EXPORT_LINES_SCHEMA = (
    "seq bigint, store string, exported_at timestamp_ntz, line_id bigint, doc_no string, "
    "date_text string, memo string, item string, qty string, sales_price string, amount string"
)

TABLE_SCHEMAS = {
    "sales_history": (
        "line_id bigint, store string, sold_at timestamp_ntz, pno string, memo string, qty double"
    ),
    "export_lines": _EXPORT_LINES_SCHEMA,
    "regional_export_lines": _EXPORT_LINES_SCHEMA,
    "export_files": (
        "file_id bigint, store string, file_name string, received_at timestamp_ntz, content string"
    ),
    "sku_lines": "line_id bigint, sold_at timestamp_ntz, sku bigint, memo string, qty double",
    "forecast_requests": (
        "request_id bigint, submitted_at timestamp_ntz, store_option string, "
        "start_date string, end_date string"
    ),
    "stores": "store string, store_name string",
}

HISTORY_COLUMNS = ["line_id", "store", "sold_at", "pno", "memo", "qty"]

EXPORT_HEADERS = {
    "date_text": "Date",
    "memo": "Memo",
    "item": "Item",
    "qty": "Qty",
    "sales_price": "Sales Price",
    "amount": "Amount",
}
"""Required export columns, mapped to their CSV headers."""

SOURCE_FILE = "_file"
"""The column that holds the source file path of rows read from CSV."""

KEY_HEADERS = {"pno": "PNo", "sku": "SKU"}
"""CSV headers for the product keys: a code derived from the item text, or a POS product number."""


def get_history_headers(product_key: str) -> dict[str, str]:
    """Map the history columns required for ranking and forecasting to their CSV headers."""
    return {
        "sold_at": "Date",
        product_key: KEY_HEADERS.get(product_key, product_key),
        "memo": "Memo",
        "qty": "Qty",
    }


def get_forecast_headers(product_key: str) -> dict[str, str]:
    """Map the columns of a published forecast to their headers."""
    return {
        "forecast_date": "Date",
        product_key: KEY_HEADERS.get(product_key, product_key),
        "product_name": "Product Name",
        "predicted_quantity": "Predicted Quantity",
    }


def invert_header_mapping(headers: dict[str, str]) -> dict[str, str]:
    """Invert a column-to-header mapping into a header-to-column mapping."""
    return {header: column for column, header in headers.items()}
