"""Unions of overlapping time intervals and running counts of open ones, safe for hot keys.

Both cut time into slices.  What happens inside a slice is worked out there; only one summary row
per slice is carried on to later ones.  So neither one courier's whole history nor all events of a
city are ever sorted in one task.  Times are whole microseconds (see ``wall_micros``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.columns import HOUR_MICROS

SLICE = 600_000_000


def covered_time(intervals: DataFrame, key: str, gap: int = 0, size: int = SLICE) -> DataFrame:
    """``key, start, end``: disjoint segments that together cover what ``key``'s intervals cover.

    ``intervals`` has ``key, start, end`` with ``start <= end``.  Pauses shorter than ``gap`` count
    as covered.  Touching segments are not merged into one, so each interval gives at most one.
    """
    rows = intervals.select(key, "start", "end", F.floor(F.col("start") / size).alias("slice"))
    within = Window.partitionBy(key, "slice").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "slice").agg(F.max("end").alias("last"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(key, "slice", F.max("last").over(earlier).alias("carried"))
    # The latest end of all intervals that started before this one.
    reached = F.greatest(F.max("end").over(within), F.col("carried"))
    rows = rows.join(slices, [key, "slice"]).withColumn("reached", reached)
    start = F.when(F.col("start") - F.col("reached") < gap, F.col("reached")).otherwise(F.col("start"))
    return rows.select(key, start.alias("start"), "end").filter("start < end")


def split_at(segments: DataFrame, unit: int) -> DataFrame:
    """``segments`` (with ``start, end``) cut at multiples of ``unit``; ``number`` says which multiple."""
    first, last = F.floor(F.col("start") / unit), F.floor((F.col("end") - 1) / unit)
    return segments.withColumn("number", F.explode(F.sequence(first, last))).withColumn(
        "start", F.greatest("start", F.col("number") * unit)).withColumn(
        "end", F.least("end", (F.col("number") + 1) * unit))


def open_per_hour(intervals: DataFrame, size: int = 60_000_000) -> DataFrame:
    """``hour, peak, total`` for each hour since the epoch in which an interval is open.

    ``intervals`` has ``start < end``, the end not included.  ``peak`` is the largest number open at any
    moment of the hour, ``total`` the microseconds they were open in it, added up.
    """
    events = intervals.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    # What begins and ends at one moment never overlaps, so only the difference counts.
    moments = events.groupBy("at").agg(F.sum("change").alias("change")).select(
        "at", "change", F.floor(F.col("at") / size).alias("slice"))
    running = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    left = F.col("hour") * HOUR_MICROS + HOUR_MICROS - F.col("at")
    slices = moments.withColumn("running", running).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS)).groupBy(
        "hour", "slice").agg(
        F.sum("change").alias("change"), F.max("running").alias("highest"), F.min("at").alias("first"),
        F.sum((F.col("change") * left).cast("decimal(38,0)")).alias("area"))
    before = Window.partitionBy("hour").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum("change").over(before), F.lit(0))
    # An hour's opening number counts only if it lasts beyond the hour's first moment.
    hours = slices.withColumn("highest", opened + F.col("highest")).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("highest").alias("highest"), F.sum("area").alias("area"),
        (F.min("first") > F.col("hour") * HOUR_MICROS).alias("lasting"))
    order = Window.orderBy("hour")
    hours = hours.withColumn("open", F.coalesce(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    hours = hours.withColumn("after", F.col("open") + F.col("change")).withColumn("next", F.lead("hour").over(order))
    highest = F.when(F.col("lasting"), F.greatest(F.col("highest"), F.lit(0))).otherwise(F.col("highest"))
    busy = hours.select("hour", (F.col("open") + highest).alias("peak"),
                        (F.col("open") * F.lit(HOUR_MICROS).cast("decimal(20,0)") + F.col("area")).alias("total"))
    quiet = hours.filter((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("peak"),
        (F.col("after") * F.lit(HOUR_MICROS).cast("decimal(20,0)")).alias("total"))
    return busy.filter("peak > 0").unionByName(quiet)
