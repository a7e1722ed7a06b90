"""Sinks for streaming aggregates and the batch views over them.

``PartialTotals`` is for aggregates that add up in any order.  Each micro-batch is reduced on its own and
appended, and the parts are put together when the table is read.  The stream itself then keeps no state,
however long it runs and however late a row may come.

``Changelog`` is a ``foreachBatch`` sink for update-mode aggregations: each micro-batch
writes its changed rows to ``<path>/batch=<id>`` with overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding a second copy.
The current table is the latest row per key over all batches (``latest``).  Together
with the query checkpoint this gives each key's value exactly once after a restart.

``compact`` writes the current table as a snapshot up to the newest batch into
``<path>-compacted/upto=<id>``; ``latest`` then reads the newest snapshot plus only the
batches after it (pruned by partition), so reads stay bounded as batches accumulate.
Nothing is deleted: old batch folders can be expired by the storage's own retention.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class Changelog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}-compacted"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _batches(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch BIGINT").parquet(self.path)

    def _snapshot(self, spark: SparkSession, schema: str) -> tuple[DataFrame | None, int | None]:
        try:
            snaps = spark.read.schema(f"{schema}, batch BIGINT, upto BIGINT").parquet(self.snapshots)
            upto = snaps.agg(F.max("upto")).first()[0]
        except AnalysisException:
            return None, None
        if upto is None:
            return None, None
        return snaps.where(F.col("upto") == upto).drop("upto"), upto

    @staticmethod
    def _newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch")]
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values, "batch"), "batch").alias("_v")
        )
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*values, "batch")])

    def _combined(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One row per key from the rows of all batches."""
        return self._newest_per_key(rows, keys)

    def _current(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> DataFrame:
        rows = self._batches(spark, schema)
        snapshot, upto = self._snapshot(spark, schema)
        if snapshot is not None:
            rows = rows.where(F.col("batch") > upto).unionByName(snapshot)
        return self._combined(rows, keys)

    def latest(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> DataFrame:
        """The newest row per key, from the batch with the highest id."""
        return self._current(spark, schema, keys).drop("batch")

    def compact(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> int | None:
        """Write the current table up to the newest batch as a snapshot; returns its batch id."""
        newest = self._batches(spark, schema).agg(F.max("batch")).first()[0]
        if newest is None:
            return None
        current = self._current(spark, schema, keys).where(F.col("batch") <= newest)
        current.write.mode("overwrite").parquet(f"{self.snapshots}/upto={newest}")
        return newest


class PartialTotals(Changelog):
    """A change log of parts: each micro-batch's own totals per key.

    ``totals`` reduces a micro-batch; ``merge`` names for each of its value columns the aggregate that puts
    parts together (``sum``, ``max`` or ``min``).  ``compact`` every now and then keeps reads short.
    """

    def __init__(self, path: str, totals: Callable[[DataFrame], DataFrame], merge: Mapping[str, str]):
        super().__init__(path)
        self.totals = totals
        self.merge = merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(self.totals(batch), batch_id)

    def _combined(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        merged = [getattr(F, how)(column).alias(column) for column, how in self.merge.items()]
        return rows.groupBy(*keys).agg(*merged, F.max("batch").alias("batch"))


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    *,
    output_mode: str,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop.  A later call with the same
    checkpoint resumes from where this one stopped."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
