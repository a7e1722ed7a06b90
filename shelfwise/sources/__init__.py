"""Sources and sinks: declared schemas, table readers, the stock-file loaders,
the daily sales feed and the stock data checks."""

from shelfwise.sources.tables import (
    StoreTables,
    distinct_stock,
    inventory,
    products,
    read_table,
    stock_system,
)

__all__ = ["StoreTables", "distinct_stock", "inventory", "products", "read_table", "stock_system"]
