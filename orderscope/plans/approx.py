"""Approximate quantiles with a bounded rank error, for dashboards over very large data.

``percentile_approx`` merges fixed-size Greenwald-Khanna sketches instead of holding every
value; with accuracy ``A`` the returned value's rank is within ``N / A`` of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
ACCURACY = 10_000


def approx_order_value_quantiles(receipts: DataFrame, qs: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Approximate deciles and quartiles of non-NULL ``order_price``; no rows when empty."""
    prices = receipts.filter(F.col("order_price").isNotNull())
    sketch = prices.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("order_price", list(qs), ACCURACY).alias("v"),
    ).filter(F.col("n") > 0)
    levels = F.array(*[F.lit(q) for q in qs])
    pairs = F.transform("v", lambda x, i: F.struct(F.element_at(levels, i + 1).alias("q"), x.alias("quantile")))
    return sketch.select(F.explode(pairs).alias("z")).select(F.col("z.q").alias("q"), F.col("z.quantile").cast("decimal(22,2)").alias("quantile")).orderBy("q")


def approx_user_spend_median(spend: DataFrame) -> DataFrame:
    """Approximate median of non-NULL ``total_price`` per buyer; NULL when empty."""
    return spend.agg(
        F.percentile_approx("total_price", 0.5, ACCURACY).cast("decimal(22,2)").alias("median_price")
    )


def approx_delivery_time_median_daily(times: DataFrame) -> DataFrame:
    """Approximate median delivery minutes per start date (exact set of dates)."""
    return times.groupBy("start_date").agg(
        F.percentile_approx("delivery_time", 0.5, ACCURACY).cast("long").alias("median_minutes")
    ).orderBy("start_date")
