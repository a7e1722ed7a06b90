"""Settings read from the session: reporting date, output folder, checkpoint folder."""

from datetime import date

from shelfwise.settings import (
    DEFAULT_AS_OF,
    checkpoint_root,
    new_run_folder,
    output_root,
    reporting_date,
)


def test_reporting_date_defaults_and_follows_the_session(spark):
    spark.conf.unset("shelfwise.as_of")
    assert reporting_date(spark) == DEFAULT_AS_OF
    spark.conf.set("shelfwise.as_of", "2026-05-04")
    try:
        assert reporting_date(spark) == date(2026, 5, 4)
    finally:
        spark.conf.unset("shelfwise.as_of")


def test_output_root_defaults_to_the_warehouse(spark, scratch_dir):
    spark.conf.unset("shelfwise.output.dir")
    assert output_root(spark).endswith("/shelfwise")
    spark.conf.set("shelfwise.output.dir", f"{scratch_dir}/out/")
    try:
        assert output_root(spark) == f"{scratch_dir}/out"
    finally:
        spark.conf.unset("shelfwise.output.dir")


def test_checkpoint_folders_come_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(f"{root}/x/")
