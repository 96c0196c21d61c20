"""Declared schemas of the raw tables, in column order. All columns are nullable."""

from __future__ import annotations

ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_timestamp": "timestamp_ntz",
    "order_estimated_delivery_date": "date",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "raw_orders": ORDER_COLUMNS,
    "raw_order_items": {
        "order_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "shipping_charges": "double",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "raw_order_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **ORDER_COLUMNS,
    },
    "raw_order_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# Tables required for every shop. The change log and the order files are optional feeds.
CORE_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_customers",
    "raw_products",
)


def schema_ddl(table: str) -> str:
    """Return a raw table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
