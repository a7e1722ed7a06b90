"""Stock data checks: counts of breaches of the documented data rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The store layout: each zone holds one category.
DEFAULT_ZONE_MAP = {
    "A": "Mobile & Audio",
    "B": "Personal Care",
    "C": "Office & School",
    "D": "Games & Toys",
    "E": "Outdoor & Garden",
    "F": "Home Furnishing",
}


def stock_data_checks(
    stock_file: DataFrame, daily_sales: DataFrame, zone_map: dict[str, str] | None = None
) -> DataFrame:
    """One row per rule, always all four: ``duplicate_sku`` (rows beyond one per SKU),
    ``orphan_sale`` (feed rows naming no stock SKU, compared exactly), ``bad_zone``
    (location missing or not a mapped zone) and ``zone_category_mismatch`` (a valid
    zone holding a category other than the mapped one).  Every row counts."""
    zone_map = zone_map or DEFAULT_ZONE_MAP
    zone = F.col("location")
    valid = zone.isin(*zone_map)
    mapped = F.create_map(*[F.lit(x) for kv in zone_map.items() for x in kv])
    mismatch = valid & (F.col("category") != F.try_element_at(mapped, zone))
    stock_stats = stock_file.agg(
        (F.count(F.lit(1)) - F.count_distinct("sku_id")).alias("duplicate_sku"),
        F.count_if(zone.isNull() | ~valid).alias("bad_zone"),
        F.count_if(mismatch).alias("zone_category_mismatch"),
    )
    orphans = (
        daily_sales.join(stock_file.select("sku_id").distinct(), "sku_id", "left_anti")
        .select(F.count(F.lit(1)))
        .scalar()
    )
    rules = ["duplicate_sku", "orphan_sale", "bad_zone", "zone_category_mismatch"]
    values = {"orphan_sale": orphans}
    return stock_stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("rule"),
                        F.coalesce(values.get(r, F.col(r)), F.lit(0)).cast("long").alias("violations"),
                    )
                    for r in rules
                ]
            )
        )
    )
