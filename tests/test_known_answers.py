"""Hand-made orders, prices and payments with answers worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from orderscope.plans.costs import channel_unit_economics, courier_pay_statement
from orderscope.plans.history import order_history_features
from orderscope.plans.prices import price_change_effect
from orderscope.sources import schemas
from tests.helpers import day, rows_of, ts

MONDAY = "2022-09-05"


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), (schemas.TABLES | schemas.COST_TABLES)[name])


def order(number, time, *products):
    return number, ts(f"{MONDAY} {time}"), list(products)


def action(number, who, what, time):
    return number, who, f"{what}_order", ts(f"{MONDAY} {time}")


def test_history_knows_only_the_past(spark):
    orders = table(
        spark, "delivery_orders", order(1, "10:00", 5, 5), order(1, "10:00", 5, 5), order(2, "10:30"), order(3, "11:00", 5),
        order(4, "11:00", 5), order(5, "11:30:00.000001", 5))
    log = table(
        spark, "user_actions", *[action(n, 7, "create", "10:00") for n in (1, 2, 3, 4)], action(5, 8, "cancel", "11:40"),
        action(1, 7, "cancel", "10:30"), action(1, 7, "cancel", "12:00"), action(2, 7, "cancel", "11:00"))
    carried = table(
        spark, "courier_actions", action(1, 9, "deliver", "10:05"), action(1, 9, "deliver", "10:40"), action(1, 9, "accept", "10:01"),
        action(99, 9, "deliver", "10:59"), action(3, 9, "deliver", "11:00"))
    found = {r["order_id"]: tuple(r)[2:] for r in order_history_features(orders, log, carried).collect()}
    half_hour = 1 / 48
    # A cancel at the very moment of an order is not yet known to it; order 1 is delivered twice, but counts once.
    assert found == {
        1: (7, 0, 0, None, None, 0, 0),
        2: (7, 1, 0, pytest.approx(half_hour), 2.0, 1, 1),
        3: (7, 2, 1, pytest.approx(half_hour), 2.0, 2, 2),
        4: (7, 2, 1, pytest.approx(half_hour), 2.0, 2, 2),
        5: (None, None, None, None, None, 2, 3),
    }


def test_price_periods_join_equal_prices_and_skip_gaps(spark):
    prices = table(
        spark, "product_price_history", *[(1, ts(f"{d} {t}"), p and Decimal(p)) for d, t, p in (
            ("2022-01-01", "00:00", "9"), ("2022-02-01", "00:00", "10"), (MONDAY, "06:00", "10"), (MONDAY, "12:00", None),
            (MONDAY, "18:00", "20"), (MONDAY, "18:00", None), ("2023-01-01", "00:00", "5"))])
    orders = table(spark, "delivery_orders", order(1, "11:59", 1, 1, 2, 2), order(2, "12:00", 1), order(3, "18:00", 1, 2, 2, 2),
                   order(4, "19:00", 1), (5, ts(f"{MONDAY} 19:00"), None))
    log = table(spark, "user_actions", action(4, 7, "cancel", "19:01"))
    found = sorted(rows_of(price_change_effect(prices, orders, log)), key=lambda r: r[1])
    assert found == [
        (1, ts(f"{MONDAY} 00:00"), Decimal(10), 0.5, 2, 0.5, None),
        (1, ts(f"{MONDAY} 18:00"), Decimal(20), 0.25, 1, 0.25, pytest.approx(math.log(0.5) / math.log(2))),
    ]
    assert rows_of(price_change_effect(prices, orders.limit(0), log)) == []


def test_pay_settles_only_the_deliveries_of_the_paid_courier(spark):
    carried = table(
        spark, "courier_actions", action(1, 9, "deliver", "10:00"), action(1, 8, "deliver", "10:00"), action(2, 8, "deliver", "10:00"),
        action(3, 9, "accept", "10:00"))
    later = day(MONDAY) + dt.timedelta(days=7)
    paid = table(
        spark, "courier_costs", (1, 1, 9, day(MONDAY), Decimal(100)), (2, 2, 8, later, Decimal(50)), (2, 2, 8, later, Decimal(50)),
        (3, None, 8, later, Decimal(30)), (4, 2, 8, later, Decimal(-5)), (5, 1, 8, day(MONDAY), None))
    found = sorted(rows_of(courier_pay_statement(paid, carried)))
    # Couriers 8 and 9 tie on order 1, so it is the delivery of 8, which nobody has paid 8 for.
    assert found == [
        (8, day(MONDAY), 2, 0, 0, 0, 0, 1, 1), (8, later, 0, 50, 30, -5, 75, 0, 0), (9, day(MONDAY), 0, 100, 0, 0, 100, 0, 0)]


def test_channels_answer_for_their_own_buyers(spark):
    spend = table(spark, "marketing_spend", (1, day(MONDAY), "web", Decimal(10)), (2, day("2022-09-12"), "web", Decimal(4)))
    signups = table(spark, "user_signups", (7, day(MONDAY), "web"))
    log = table(
        spark, "user_actions", action(1, 7, "create", "10:00"), (2, 7, "create_order", ts("2022-09-20 10:00")),
        (2, 7, "cancel_order", ts("2022-09-20 10:01")), action(3, 8, "create", "10:00"), action(9, 7, "create", "11:00"))
    orders = table(spark, "delivery_orders", order(1, "10:00", 5, 5), order(2, "10:00", 5), order(3, "10:00", 6))
    goods = table(spark, "products", (5, "tea", Decimal(40)))
    pay = table(spark, "courier_costs", (1, 1, 1, day(MONDAY), Decimal(15)), (2, 2, 1, day(MONDAY), Decimal(5)),
                (3, 9, 1, day(MONDAY), Decimal(500)), (4, None, 1, day(MONDAY), Decimal(500)))
    found = rows_of(channel_unit_economics(spend, signups, log, orders, goods, pay))
    assert len(found) == 3 and set(found) == {
        (day(MONDAY), "web", 1, 1, 80, 20, 10, 50, 50.0), (day(MONDAY), None, 1, 1, 0, 0, 0, 0, 0.0),
        (day("2022-09-12"), "web", 0, 0, 0, 0, 4, -4, None)}
