"""Exact percentiles against a plain sort, of whole columns and of groups."""

import decimal
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from orderscope.operators.quantiles import exact_percentile

QS = [0.0, 0.25, 0.5, 0.9, 1.0]


def _expected(values, q):
    present = sorted(v for v in values if v is not None)
    if not present:
        return None
    return float(np.percentile(np.array(present, dtype=float), q * 100, method="linear"))


def _value(spark, values, q, type_):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", type_)]))
    return exact_percentile(df, "x", q).first()["value"]


def test_many_ties_and_nulls(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 40) for _ in range(12_000)] + [None] * 50
    for q in QS:
        assert _value(spark, values, q, T.LongType()) == pytest.approx(_expected(values, q))


def test_money_with_spread_values(spark):
    rng = random.Random(5)
    values = [decimal.Decimal(rng.randint(0, 10_000_000)) / 100 for _ in range(12_000)]
    for q in QS:
        got = _value(spark, values, q, T.DecimalType(22, 2))
        assert got == pytest.approx(_expected([float(v) for v in values], q))


@pytest.mark.parametrize("values", [[], [None, None], [7], [3, 3, 3, 3], [1, 2]])
def test_degenerate_inputs(spark, values):
    for q in (0.0, 0.5, 0.9):
        got = _value(spark, values, q, T.LongType())
        want = _expected(values, q)
        assert got == (None if want is None else pytest.approx(want))


def test_groups_of_very_different_size(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([None, rng.gauss(g or 0, 9)])) for g, n in ((1, 9000), (2, 7), (3, 1), (None, 40)) for _ in range(n)]
    rows.append((4, None))
    found = exact_percentile(spark.createDataFrame(rows, "g int, x double"), "x", 0.75, by=["g"]).collect()
    want = {g: _expected([x for h, x in rows if h == g], 0.75) for g in {r[0] for r in rows}}
    assert {r["g"]: r["value"] for r in found} == {g: pytest.approx(v) for g, v in want.items() if v is not None}
