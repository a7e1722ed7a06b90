"""The distributed rank and n-tile equal a window n-tile, including a group with most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ntile_within


def test_ntile_matches_window_ntile_with_a_hot_group(spark):
    random.seed(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else random.choice(["a", "b", "c", None])
        rows.append((f"k{i:05d}", group, random.choice([None, 0, 1, 2, 5, 5, 9])))
    rows += [("solo", "single", 1)]
    df = spark.createDataFrame(rows, "key string, grp string, v int")
    order = [F.desc_nulls_last("v"), F.asc("key")]
    got = ntile_within(df, ["grp"], order, buckets=5, out="tile").select("key", "tile")
    expected = df.select(
        "key", F.ntile(5).over(Window.partitionBy("grp").orderBy(*order)).alias("tile")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_ntile_with_fewer_rows_than_buckets(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("z", 2)], "key string, v int")
    got = ntile_within(df, [], [F.desc("v"), F.asc("key")], buckets=5, out="tile")
    assert sorted(map(tuple, got.select("key", "tile").collect())) == [("x", 1), ("y", 3), ("z", 2)]
