"""Loading the stock file and keeping a current-stock table.

``stock_file_load`` reads the file with its declared schema, failing on a row or column
that does not fit, and writes the three layouts the reports read.
``stock_master_merge`` upserts a file into a persistent table keyed by ``sku_id``.
The table is a Parquet dataset partitioned by ``version``: a merge writes the next
version in one job and readers use the highest one, so a failed merge leaves the last
good version in place, and merging an unchanged file writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import schemas
from shelfwise.sources.tables import distinct_stock, inventory, products, stock_system

# Stands for a quoted empty field while reading, which is text, unlike an unquoted one, which is NULL.
QUOTED_EMPTY = "\x00"
STOCK_COLUMNS = list(schemas.columns(schemas.STOCK_FILE))


def read_stock_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stock file with its declared schema.

    CSV is read with a header in FAILFAST mode, so a malformed row fails the load, as does any
    missing, extra or misnamed column; only ``floor_space`` may be left out and is then NULL.
    Quotes inside fields are doubled, fields may hold line breaks, and only a quoted empty field
    is text.  For
    Parquet the file's own schema (footer metadata only) must hold every declared column
    with its declared type; a missing or retyped column fails instead of reading NULLs.
    """
    if fmt == "csv":
        reader = (
            spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
            .option("multiLine", True).option("escape", '"').option("emptyValue", QUOTED_EMPTY)
        )
        header = reader.csv(path).columns
        types = schemas.columns(schemas.STOCK_FILE)
        if header != [c for c in types if c != "floor_space" or c in header]:
            raise ValueError(f"stock file has other columns than declared: {header}")
        rows = reader.schema(", ".join(f"{c} {types[c]}" for c in header)).csv(path)
        texts = [c for c, kind in rows.dtypes if kind == "string"]
        rows = rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts})
        return rows if "floor_space" in header else rows.withColumn("floor_space", F.lit(None).cast("int"))
    actual = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    expected = schemas.columns(schemas.STOCK_FILE)
    wrong = {c: actual.get(c) for c, t in expected.items() if actual.get(c) != t}
    if wrong:
        raise ValueError(f"stock file does not fit its declared schema: {wrong}")
    return spark.read.schema(schemas.STOCK_FILE).parquet(path)


def read_stock_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stock file as CSV with a header; a malformed row fails the load."""
    return read_stock_file(spark, path, "csv")


def stock_file_load(spark: SparkSession, path: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the stock file and write ``products``, ``stock_system`` and ``inventory`` under
    ``out_root``, each with one row per distinct stock-file row.  A rerun overwrites
    them.  Returns the inventory table as written."""
    stock = distinct_stock(read_stock_file(spark, path, fmt))
    out_root = out_root.rstrip("/")
    for name, layout in (("products", products), ("stock_system", stock_system), ("inventory", inventory)):
        layout(stock).write.mode("overwrite").parquet(f"{out_root}/{name}")
    return spark.read.schema(schemas.INVENTORY).parquet(f"{out_root}/inventory")


def _current(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    try:
        table = spark.read.schema(schemas.STOCK_FILE + ", version INT").parquet(target)
        version = table.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None, 0
    if version is None:
        return None, 0
    return table.where(F.col("version") == version).drop("version"), version


def read_stock_master(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the stock master table."""
    current, _ = _current(spark, target)
    if current is None:
        raise FileNotFoundError(f"no stock master table at {target}")
    return current


def stock_master_merge(spark: SparkSession, stock_file: DataFrame, target: str) -> DataFrame:
    """Upsert a stock file into the table at ``target``: a SKU in the file replaces the
    table's row, a new SKU is inserted and a SKU absent from the file keeps its row.
    Merging the same file again writes nothing.  Returns the table after the merge."""
    incoming = distinct_stock(stock_file).select(*STOCK_COLUMNS)
    current, version = _current(spark, target)
    if current is not None:
        if incoming.subtract(current).isEmpty():
            return current
        kept = current.join(incoming.select("sku_id"), "sku_id", "left_anti")
        merged = kept.unionByName(incoming)
    else:
        merged = incoming
    (
        merged.withColumn("version", F.lit(version + 1))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(target)
    )
    return read_stock_master(spark, target)
