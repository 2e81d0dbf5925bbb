"""Exact half-up rounding against Python's decimal arithmetic on random values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from feederflow.functions.rounding import exact_units, ratio_half_up, units_ratio_half_up


def _expected(a: int, a_scale: int, b: int, b_scale: int, digits: int):
    if b == 0:
        return None
    value = (Decimal(a).scaleb(-a_scale)) / (Decimal(b).scaleb(-b_scale))
    return float(value.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_units_ratio_matches_decimal(spark):
    rnd = random.Random(13)
    cases = []
    for _ in range(400):
        a_scale, b_scale, digits = rnd.choice([0, 2, 4, 6, 8]), rnd.choice([0, 3]), rnd.choice([0, 2, 3, 5])
        a = rnd.choice([rnd.randint(-10**9, 10**9), rnd.randint(-999, 999)])
        b = rnd.choice([rnd.randint(1, 5000), rnd.randint(-40, 40), 1])
        cases.append((a, a_scale, b, b_scale, digits))
    # exact ties: 5 at the first dropped digit
    cases += [(2300050, 4, 1, 0, 2), (-2300050, 4, 1, 0, 2), (35995, 4, 1, 0, 3), (1, 0, 8, 0, 2), (-1, 0, 8, 0, 2)]
    # scales are static arguments: one projection per scale combination, unioned
    by_scales: dict[tuple, list] = {}
    for a, sa, b, sb, d in cases:
        by_scales.setdefault((sa, sb, d), []).append((a, b))
    parts = []
    for (sa, sb, d), pairs in by_scales.items():
        df = spark.createDataFrame(pairs, "a long, b long")
        parts.append(df.select(
            "a", "b", F.lit(sa).alias("sa"), F.lit(sb).alias("sb"), F.lit(d).alias("d"),
            units_ratio_half_up(F.col("a"), sa, F.col("b"), sb, d).alias("v"),
        ))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    for row in combined.collect():
        assert row.v == _expected(row.a, row.sa, row.b, row.sb, row.d), tuple(row)


def test_decimal_ratio_and_exact_units(spark):
    rnd = random.Random(17)
    pairs = [(round(rnd.uniform(-500, 500), rnd.randint(0, 5)), rnd.choice([1, 3, 7, 30, 60, 3600, 0])) for _ in range(300)]
    df = spark.createDataFrame(pairs, "x double, n long")
    out = df.select("x", "n", ratio_half_up(F.col("x"), F.col("n"), 2).alias("v"),
                    exact_units("x", 5).alias("u")).collect()
    for row in out:
        exact = Decimal(repr(row.x))
        assert row.u == int(exact.scaleb(5))
        if row.n == 0:
            assert row.v is None
        else:
            want = float((exact / row.n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            assert row.v == want, (row.x, row.n, row.v, want)
