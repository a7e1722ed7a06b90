"""Declared schemas of the store tables.

Tables are always read with these schemas, never with inference, so a file
whose columns do not fit fails the read instead of silently changing types.
Money is GBP as ``decimal(12,2)``.  Schemas are DDL strings, which
``DataFrameReader.schema`` and ``DataStreamReader.schema`` accept as they are.
"""

from __future__ import annotations

STOCK_FILE = (
    "sku_id STRING, product_name STRING, category STRING, location STRING, aisle STRING, "
    "supplier STRING, unit_cost DECIMAL(12,2), date_added DATE, lead_time_days INT, "
    "system_quantity INT, floor_space INT"
)
TILL_SALES = (
    "sku_id STRING, sale_date DATE, quantity_sold INT, unit_cost DECIMAL(12,2), store_id STRING"
)
DAILY_SALES = "sku_id STRING, sale_date DATE, units_sold INT, store_id STRING"
STOCK_SNAPSHOTS = "sku_id STRING, snapshot_date DATE, quantity_on_hand INT"
SHELF_COUNTS = (
    "sku_id STRING, count_date DATE, counted_quantity INT, counted_by STRING"
)
PERIOD_COUNTS = (
    "sku_id STRING, period_end_date DATE, expected_quantity INT, actual_quantity INT"
)
PURCHASE_ORDERS = (
    "po_id BIGINT, po_line INT, supplier_name STRING, sku_id STRING, order_date DATE, "
    "delivery_date DATE, ordered_quantity INT, received_quantity INT, unit_cost DECIMAL(12,2)"
)
STOCK_RETURNS = (
    "sku_id STRING, return_date DATE, quantity_returned INT, store_id STRING, reason STRING"
)
VARIANCE_CAUSES = (
    "sku_id STRING, count_date DATE, cause STRING, variance_units INT"
)
STAFF_ACTIVITY = (
    "staff_id STRING, event_ts TIMESTAMP_NTZ, activity STRING, sku_id STRING, units INT, "
    "is_error BOOLEAN"
)
SALE_EVENTS = (
    "event_id BIGINT, sku_id STRING, store_id STRING, event_ts TIMESTAMP, units_sold INT, "
    "received_ts TIMESTAMP"
)

# Derived layouts of the stock file used by the reports.
PRODUCTS = (
    "sku_id STRING, product_name STRING, category STRING, unit_cost DECIMAL(12,2), "
    "date_added DATE, lead_time_days INT, floor_space INT"
)
STOCK_SYSTEM = (
    "sku_id STRING, product_name STRING, category STRING, location STRING, aisle STRING, "
    "supplier STRING, unit_cost DECIMAL(12,2), system_quantity INT"
)
INVENTORY = (
    "sku_id STRING, product_name STRING, category STRING, zone STRING, aisle_location STRING, "
    "supplier STRING, unit_price DECIMAL(12,2), last_restocked DATE, units_in_stock INT"
)

TABLES: dict[str, str] = {
    "stock_file": STOCK_FILE,
    "till_sales": TILL_SALES,
    "daily_sales": DAILY_SALES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "shelf_counts": SHELF_COUNTS,
    "period_counts": PERIOD_COUNTS,
    "purchase_orders": PURCHASE_ORDERS,
    "stock_returns": STOCK_RETURNS,
    "variance_causes": VARIANCE_CAUSES,
    "staff_activity": STAFF_ACTIVITY,
    "sale_events": SALE_EVENTS,
}


def columns(ddl: str) -> dict[str, str]:
    """Column name to lower-case type of a DDL string (commas inside types are kept)."""
    import re

    out = {}
    for part in re.split(r",(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        out[name] = typ.strip().lower()
    return out
