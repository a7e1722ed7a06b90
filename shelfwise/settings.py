"""Run settings read from the Spark session.

* ``shelfwise.as_of`` - the reporting date (ISO); the chain reports on Mondays
  and its usual reporting date is 2026-06-15.
* ``shelfwise.output.dir`` - where report runs, loads and merged tables are
  written; defaults to a ``shelfwise`` folder under ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir`` - the shared folder for checkpoints and stream
  state.  It must be set on a cluster; only a local session gets a fresh
  temporary folder when it is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

# The chain's usual reporting date (a Monday).
DEFAULT_AS_OF = date(2026, 6, 15)


def reporting_date(spark: SparkSession) -> date:
    value = spark.conf.get("shelfwise.as_of", None)
    return date.fromisoformat(value) if value else DEFAULT_AS_OF


def output_root(spark: SparkSession) -> str:
    value = spark.conf.get("shelfwise.output.dir", None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext) is used as it is.  Only a local-mode session without one
    gets a new temporary folder, because a machine-local folder is not
    visible to other executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
