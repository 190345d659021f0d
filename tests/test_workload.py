"""Orders under way and courier shifts against a minute-by-minute or interval-by-interval count in Python."""

import datetime as dt
from collections import defaultdict

import pytest

from orderscope import jobs
from orderscope.plans.workload import courier_utilization_daily, peak_open_deliveries
from orderscope.sources.tables import read_tables
from tests.helpers import ts

LOG = "order_id long, courier_id long, action string, time timestamp_ntz"
HOUR, DAY, PAUSE = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(minutes=30)


def log(spark, *rows):
    return spark.createDataFrame([(o, c, f"{a}_order", ts(t)) for o, c, a, t in rows], LOG)


def carried(rows, key):
    first, last = {}, {}
    for r in rows:
        if r["action"] == "accept_order":
            first[key(r)] = min(r["time"], first.get(key(r), r["time"]))
        elif r["action"] == "deliver_order":
            last[key(r)] = max(r["time"], last.get(key(r), r["time"]))
    return {k: (first[k], last[k]) for k in first if k in last and first[k] < last[k]}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_open_orders_match_a_count_at_every_change(spark, data_dir, folder):
    spans = list(carried(read_tables(spark, f"{data_dir}/{folder}").courier_actions.collect(), lambda r: r["order_id"]).values())
    total, changes = defaultdict(float), defaultdict(int)
    for start, end in spans:
        changes[start] += 1
        changes[end] -= 1
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            total[hour] += (min(end, hour + HOUR) - max(start, hour)) / HOUR
            changes[hour] += 0
            hour += HOUR
    peak, count = defaultdict(int), 0
    for moment in sorted(changes):
        count += changes[moment]
        hour = moment.replace(minute=0, second=0, microsecond=0)
        peak[hour] = max(peak[hour], count)
    found = jobs.peak_open_deliveries(spark, f"{data_dir}/{folder}").collect()
    assert {r["hour_start"]: r["peak_open"] for r in found} == {h: n for h, n in peak.items() if n}
    assert all(r["avg_open"] == pytest.approx(total[r["hour_start"]]) and r["avg_open"] <= r["peak_open"] for r in found)


def test_hours_without_events_and_moments_on_the_hour(spark):
    found = peak_open_deliveries(log(
        spark, (1, 1, "accept", "2022-09-01 10:30:00"), (1, 1, "deliver", "2022-09-01 14:00:00"),
        (2, 1, "accept", "2022-09-01 14:00:00"), (2, 1, "deliver", "2022-09-01 14:15:00"),
        (3, 1, "accept", "2022-09-01 16:00:00"), (4, 1, "deliver", "2022-09-01 16:00:00"))).collect()
    assert [(r["hour_start"].hour, r["peak_open"], r["avg_open"]) for r in found] == [
        (10, 1, 0.5), (11, 1, 1.0), (12, 1, 1.0), (13, 1, 1.0), (14, 1, 0.25)]


def union_by_day(spans, gap):
    """Time per date that sorted spans cover, with pauses below ``gap``."""
    merged = []
    for start, end in sorted(spans):
        if merged and (start <= merged[-1][1] or start - merged[-1][1] < gap):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    days = defaultdict(dt.timedelta)
    for start, end in merged:
        while start < end:
            night = dt.datetime.combine(start.date() + DAY, dt.time())
            days[start.date()] += min(end, night) - start
            start = min(end, night)
    return days


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_utilization_matches_merged_spans(spark, data_dir, folder):
    rows = read_tables(spark, f"{data_dir}/{folder}").courier_actions.collect()
    busy, active = defaultdict(list), defaultdict(list)
    for (courier, _), span in carried(rows, lambda r: (r["courier_id"], r["order_id"])).items():
        busy[courier].append(span)
        active[courier].append(span)
    for r in rows:
        active[r["courier_id"]].append((r["time"], r["time"]))
    minute, want = dt.timedelta(minutes=1), {}
    for courier, spans in active.items():
        carrying = union_by_day(busy[courier], dt.timedelta())
        want |= {(courier, day): (t / minute, carrying[day] / minute) for day, t in union_by_day(spans, PAUSE).items()}
    found = jobs.courier_utilization_daily(spark, f"{data_dir}/{folder}").collect()
    assert {(r["courier_id"], r["activity_date"]): (r["shift_minutes"], r["carrying_minutes"]) for r in found} == {
        k: pytest.approx(v) for k, v in want.items()}
    assert all(0 <= r["utilization"] <= 1 for r in found)


def test_shift_over_midnight_with_short_and_long_pauses(spark):
    found = courier_utilization_daily(log(
        spark, (1, 7, "accept", "2022-09-01 23:40:00"), (1, 7, "deliver", "2022-09-01 23:50:00"),
        (2, 7, "accept", "2022-09-02 00:10:00"), (2, 7, "deliver", "2022-09-02 00:20:00"),
        (3, 7, "accept", "2022-09-02 00:50:00"), (3, 7, "accept", "2022-09-02 00:50:00"))).collect()
    assert sorted((r["activity_date"].day, r["shift_minutes"], r["carrying_minutes"], r["utilization"]) for r in found) == [
        (1, 20.0, 10.0, 0.5), (2, 20.0, 10.0, 0.5)]
