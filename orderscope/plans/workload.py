"""How busy couriers are: orders under way at one time, and time spent carrying against time on shift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import DAY_MICROS, HOUR_MICROS, from_wall_micros, wall_micros
from orderscope.operators.intervals import covered_time, open_per_hour, split_at
from orderscope.sources.schemas import ACCEPT, DELIVER

PAUSE_MINUTES = 30


def _carried(courier_actions: DataFrame, *by: str) -> DataFrame:
    """``start, end`` from the first acceptance to the last delivery of each ``by``, where that takes time."""
    return courier_actions.groupBy(*by).agg(
        wall_micros(F.min(F.when(F.col("action") == ACCEPT, F.col("time")))).alias("start"),
        wall_micros(F.max(F.when(F.col("action") == DELIVER, F.col("time")))).alias("end"),
    ).filter("start < end")


def peak_open_deliveries(courier_actions: DataFrame) -> DataFrame:
    """Per clock hour: the most orders under way at one moment, and their average number."""
    hours = open_per_hour(_carried(courier_actions, "order_id"))
    return hours.select(
        from_wall_micros(F.col("hour") * HOUR_MICROS).alias("hour_start"), F.col("peak").alias("peak_open"),
        (F.col("total").cast("double") / HOUR_MICROS).alias("avg_open"),
    ).orderBy("hour_start")


def courier_utilization_daily(courier_actions: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Per courier and date: minutes on shift, minutes carrying at least one order, and their ratio.

    A shift is any time between a courier's events and while it carries an order, up to a pause of
    ``pause_minutes`` or more.  Both times are split at midnight.
    """
    carried = _carried(courier_actions, "courier_id", "order_id").select("courier_id", "start", "end")
    at = wall_micros("time")
    active = carried.unionByName(courier_actions.select("courier_id", at.alias("start"), at.alias("end")).distinct())
    on_shift = covered_time(active, "courier_id", gap=pause_minutes * 60_000_000).withColumn("carrying", F.lit(False))
    busy = covered_time(carried, "courier_id").withColumn("carrying", F.lit(True))
    days = split_at(on_shift.unionByName(busy), DAY_MICROS).withColumn("length", F.col("end") - F.col("start"))
    sums = days.groupBy("courier_id", "number").agg(
        F.sum(F.when(~F.col("carrying"), F.col("length"))).alias("shift"),
        F.coalesce(F.sum(F.when(F.col("carrying"), F.col("length"))), F.lit(0)).alias("carried"))
    return sums.select(
        "courier_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("number").cast("int")).alias("activity_date"),
        (F.col("shift") / 60_000_000).alias("shift_minutes"), (F.col("carried") / 60_000_000).alias("carrying_minutes"),
        (F.col("carried") / F.col("shift")).alias("utilization"))
