"""Streaming reads of the store tables, file by file in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import schemas


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files of one table under ``folder`` as a stream, with the declared schema.

    The table is ``<folder>/<table>.parquet``: a file, or a folder in which new files are picked up as they
    land.  ``file_glob`` takes the files of that name pattern in ``folder`` itself instead.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A stream takes a single file only by a pattern; this one matches the table's name alone.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
