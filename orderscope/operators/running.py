"""Totals of everything that happened before each moment, safe for hot keys.

Time is cut into slices.  Events are added up in order within a slice; one summary row per slice is
carried on to later ones.  So a buyer who places a third of all orders is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = 60_000_000


def totals_before(events: DataFrame, sums: Sequence[str], highest: Sequence[str] = (), by: Sequence[str] = (),
                  size: int = SLICE) -> DataFrame:
    """``by``, ``at`` and, for each moment ``at`` of ``events``, totals over the strictly earlier events of the same ``by``.

    ``at`` is in whole microseconds (see ``wall_micros``).  ``sums`` are added up, 0 if there is nothing earlier;
    of ``highest`` the largest value counts, NULL if there is none.  The keys in ``by`` must not be NULL.
    """
    by = list(by)
    combine = {c: F.sum for c in sums} | {c: F.max for c in highest}

    def grouped(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(*by, key).agg(*[f(c).alias(c) for c, f in combine.items()])

    moments = grouped(events, "at").withColumn("slice", F.floor(F.col("at") / size))
    slices = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = grouped(moments, "slice").select(
        *by, "slice", *[f(c).over(slices).alias(f"carried_{c}") for c, f in combine.items()])
    within = Window.partitionBy(*by, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        here, earlier = combine[name](name).over(within), F.col(f"carried_{name}")
        if name in highest:
            return F.greatest(here, earlier).alias(name)
        return (F.coalesce(here, F.lit(0)) + F.coalesce(earlier, F.lit(0))).alias(name)

    return moments.join(carried, [*by, "slice"]).select(*by, "at", *[before(c) for c in combine])
