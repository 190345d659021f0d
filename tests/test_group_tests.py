"""Tests between groups against SQL for the statistics and numerical integration for the probabilities."""

import math

import numpy as np
import pytest

from orderscope import jobs
from orderscope.plans.group_tests import METRIC_GROUP_TESTS_SQL
from tests.helpers import assert_same


def tail(t: float, df: float) -> float:
    """Probability of |T| >= |t|, from the density of Student's t summed over the angle atan(x / sqrt(df))."""
    angle = np.linspace(0, math.atan(abs(t) / math.sqrt(df)), 200_001)
    factor = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    return 1 - 2 * factor * np.trapezoid(np.cos(angle) ** (df - 1), angle)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_groups_match_sql_and_probabilities(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    found = jobs.metric_group_tests(spark, path).cache()
    assert_same(found.drop("p_value", "p_adjusted"), path, METRIC_GROUP_TESTS_SQL)
    rows = found.collect()
    tested = [r for r in rows if r["p_value"] is not None]
    assert tested and all(r["p_value"] is not None or r["t_stat"] is None for r in rows)
    for r in tested:
        assert r["p_value"] == pytest.approx(tail(r["t_stat"], r["df"]), abs=1e-6)
        assert r["p_adjusted"] == pytest.approx(min(1, r["p_value"] * len(tested)))
