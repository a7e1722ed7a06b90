"""Live count variance: each shelf count against the current book quantity.

A stream-static inner join: the count stream meets the book quantities on ``sku_id``.
The book is the distinct stock file, read once when the job starts and checkpointed, so
micro-batches do not re-read and re-deduplicate the stock file.  Rows are only appended, never updated, so the file sink's own log and
the checkpoint give each count exactly one output row across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import variance_flag
from shelfwise.sources.tables import distinct_stock


def book_quantities(stock: DataFrame) -> DataFrame:
    """One row per SKU with its book quantity, checkpointed to the session's shared
    checkpoint folder so the stream reads the stock file once."""
    from shelfwise.settings import checkpoint_root

    checkpoint_root(stock.sparkSession)
    return distinct_stock(stock).select("sku_id", "system_quantity").checkpoint(eager=True)


def count_variance(counts: DataFrame, book: DataFrame) -> DataFrame:
    """Variance and flag for each count; ``book`` holds one row per SKU."""
    v = F.col("system_quantity") - F.col("counted_quantity")
    return counts.join(book.select("sku_id", "system_quantity"), "sku_id").select(
        "sku_id",
        "count_date",
        "counted_quantity",
        "counted_by",
        "system_quantity",
        v.alias("variance"),
        variance_flag(F.abs(v)).alias("variance_flag"),
    )
