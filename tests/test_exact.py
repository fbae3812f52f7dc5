"""Exact rounding of ratios, half away from zero, against Python's Decimal."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from funnelscope.functions.exact import Frac, money_text, pct, ratio, round_div


def _expected(n: int, d: int, scale: int):
    if d == 0:
        return None
    ctx = Context(prec=80)
    q = ctx.divide(Decimal(n), Decimal(d))
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP, context=ctx)


def test_round_div_matches_decimal(spark):
    rnd = random.Random(7)
    cases = [(1, 8), (-1, 8), (5, 2), (-5, 2), (23 * 100, 160), (0, 3), (7, 0),
             (10**30 + 5 * 10**24, 10**25), (-(10**30) - 5 * 10**24, 10**25), (1, -8), (-1, -8)]
    cases += [(rnd.randint(-10**12, 10**12), rnd.choice([1, 2, 3, 7, 16, 160, 10**6 + 3]))
              for _ in range(300)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in cases], "n string, d string")
    for scale in (0, 2, 4):
        got = df.select(round_div(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"),
                                  scale).alias("r")).collect()
        for (n, d), row in zip(cases, got):
            assert row.r == _expected(n, d, scale), (n, d, scale, row.r)


def test_overflow_raises_instead_of_wrapping(spark):
    import pytest
    df = spark.createDataFrame([(str(10**30), "10")], "n string, d string")
    with pytest.raises(Exception):
        df.select(round_div(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"),
                            2)).collect()


def test_pct_and_money_ratios(spark):
    df = spark.createDataFrame([(23, 160, "10.05", "3.00")],
                               "a long, b long, m string, w string")
    row = df.select(
        pct(F.col("a"), F.col("b")).alias("p"),
        pct(F.col("m").cast("decimal(20,2)"), F.col("w").cast("decimal(20,2)"), 2, 2).alias("mp"),
        ratio(F.col("m").cast("decimal(20,2)"), F.col("b"), 2, num_scale=2).alias("mean"),
        pct(F.col("a"), F.lit(0)).alias("zero"),
    ).collect()[0]
    assert row.p == Decimal("14.38")      # a double would round 14.375 down
    assert row.mp == Decimal("335.00")
    assert row.mean == Decimal("0.06")
    assert row.zero is None


def test_fraction_arithmetic(spark):
    df = spark.range(1)
    u = Frac.of(F.lit(11859)) * Frac.of(F.lit(Decimal("0.0500")), 4)
    uplift = u * Frac.of(F.lit(Decimal("382.33")), 2)
    row = df.select(u.round(2).alias("u"), uplift.round(2).alias("U")).collect()[0]
    assert row.u == Decimal("592.95")
    assert row.U == Decimal("226702.57")


def test_money_text(spark):
    df = spark.createDataFrame([("1234.5",), ("-12",), (None,), ("0.005",)], "x string")
    got = [r.t for r in df.select(money_text(F.col("x").cast("decimal(20,3)")).alias("t")).collect()]
    assert got == ["$1,234.50", "$-12.00", None, "$0.01"]
