"""Reading the store tables and the stock-file layouts every report uses.

A table folder holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a directory of part files).  Reads use the declared schema, so
Catalyst prunes columns and pushes date filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One store table from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One store table from a catalog database, cast to its declared schema (a column the
    table lacks fails the read)."""
    table = spark.table(f"{database}.{name}")
    return table.select(
        *[F.col(c).cast(t).alias(c) for c, t in schemas.columns(schemas.TABLES[name]).items()]
    )


class StoreTables:
    """Lazy access to the store tables of one folder, ``StoreTables(spark, root)``, or of
    one catalog database, ``StoreTables(spark, database="store")``."""

    def __init__(self, spark: SparkSession, root: str | None = None, *, database: str | None = None):
        if (root is None) == (database is None):
            raise ValueError("give either a folder or a database")
        self.spark = spark
        self.root = root
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            if self.database is not None:
                return catalog_table(self.spark, self.database, name)
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def stock(self) -> DataFrame:
        """The stock file with repeated rows counted once: one row per SKU."""
        return distinct_stock(self.stock_file)


def distinct_stock(stock_file: DataFrame) -> DataFrame:
    """One row per ``sku_id``.

    Rows of the stock file that share a SKU are exact copies, so keeping one
    per key equals ``distinct()`` while hashing a single column.
    """
    return stock_file.dropDuplicates(["sku_id"])


def products(stock: DataFrame) -> DataFrame:
    """The product layout: identity, category, cost, lead time and floor space."""
    return stock.select(
        "sku_id", "product_name", "category", "unit_cost", "date_added", "lead_time_days",
        "floor_space",
    )


def stock_system(stock: DataFrame) -> DataFrame:
    """The book-stock layout: location, supplier, cost and system quantity."""
    return stock.select(
        "sku_id", "product_name", "category", "location", "aisle", "supplier", "unit_cost",
        "system_quantity",
    )


def inventory(stock: DataFrame) -> DataFrame:
    """The shop-floor layout named in the data dictionary (zone, aisle_location, ...)."""
    return stock.select(
        "sku_id",
        "product_name",
        "category",
        F.col("location").alias("zone"),
        F.col("aisle").alias("aisle_location"),
        "supplier",
        F.col("unit_cost").alias("unit_price"),
        F.col("date_added").alias("last_restocked"),
        F.col("system_quantity").alias("units_in_stock"),
    )


LAYOUTS = {"products": products, "stock_system": stock_system, "inventory": inventory}


def conform_stock_file(raw: DataFrame, target: str) -> DataFrame:
    """The distinct stock file in one of the report layouts: ``products``,
    ``stock_system`` or ``inventory``."""
    return LAYOUTS[target](distinct_stock(raw))
