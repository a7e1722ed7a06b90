from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import first_band, round_div, round_ratio


def half_away(n: int, d: int, k: int) -> float | None:
    if d == 0:
        return None
    q = Fraction(n, d) * 10**k
    sign = 1 if q >= 0 else -1
    return sign * int((abs(q) * 2 + 1) // 2) / 10**k


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**6), 10**6)),
        min_size=1,
        max_size=200,
    ),
    st.integers(0, 6),
)
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()
    for row in got:
        assert row.r == half_away(row.n, row.d, places), (row.n, row.d, places)


def test_known_ties_and_float_traps(spark):
    # 100 * 23 / 80 is 28.75: floating point gives 28.7, the exact answer is 28.8.
    df = spark.createDataFrame([(2300, 80), (-1, 20), (1, 20), (5, 0), (None, 3)], "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), 1).alias("r")).collect()]
    assert got == [28.8, -0.1, 0.1, None, None]
    ints = [r.r for r in df.select(round_div(F.col("n"), F.col("d")).alias("r")).collect()]
    assert ints == [29, 0, 0, None, None]


def test_first_band_null_falls_through(spark):
    df = spark.createDataFrame([(None,), (0,), (3,)], "x int")
    band = first_band([(F.col("x") == 0, "zero"), (F.col("x") < 5, "small")], "other")
    assert [r.b for r in df.select(band.alias("b")).collect()] == ["other", "zero", "small"]
