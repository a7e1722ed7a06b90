"""Small hand-built tables for tests."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from shelfwise.sources import schemas

AS_OF = date(2026, 4, 15)


def d(offset: int) -> date:
    """The date ``offset`` days after AS_OF (negative: before)."""
    return AS_OF + timedelta(days=offset)


def stock_rows(items):
    """items: (sku_id, system_quantity, unit_cost[, category, location, aisle, lead, floor])."""
    rows = []
    for it in items:
        sku, qty, cost = it[0], it[1], it[2]
        cat = it[3] if len(it) > 3 else "Games & Toys"
        loc = it[4] if len(it) > 4 else "D"
        aisle = it[5] if len(it) > 5 else "Aisle 1"
        lead = it[6] if len(it) > 6 else 5
        floor = it[7] if len(it) > 7 else 1
        rows.append(
            (sku, f"Item {sku}", cat, loc, aisle, "Supplier A", Decimal(str(cost)), date(2025, 1, 1),
             lead, qty, floor)
        )
    return rows


def frame(spark, table: str, rows):
    return spark.createDataFrame(rows, schemas.TABLES[table])
