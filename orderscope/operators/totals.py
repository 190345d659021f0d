"""Putting whole-table totals on every row without a whole-table window.

``Window.partitionBy()`` moves every row into one task.  Instead, the totals are one
distributed aggregate (partial aggregation on every partition, then a merge of one row per
partition) and that single row is broadcast back onto the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, *aggs: Column, source: DataFrame | None = None) -> DataFrame:
    """Adds the one-row aggregate ``aggs`` (over ``source``, default ``df``) to each row."""
    totals = (source if source is not None else df).agg(*aggs)
    return df.crossJoin(F.broadcast(totals))
