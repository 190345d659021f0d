"""Testing the prediction models on the last week of orders, as if that week were still to come.

Models learn from orders created before the week and from outcomes known by then.  A prediction
uses what was known when its order was placed: basket size, hour, weekday, the buyer's history on
earlier days and, for delivery times, the courier who accepted the order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PredictionModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import basket_size, iso_weekday
from orderscope.operators.orders import distinct_order_columns, order_creators, with_cancel_flag
from orderscope.plans.delivery import delivery_times
from orderscope.plans.models import earlier_actions
from orderscope.sources.publish import checkpoint_root
from orderscope.sources.schemas import ACCEPT, CANCEL

TEST_DAYS = 7
# A courier's mean counts as this many ordinary deliveries beside its own.
PRIOR_DELIVERIES = 20.0


def _placed(orders: DataFrame) -> DataFrame:
    """Per order what is known at once, and ``test``: whether it is of the last ``TEST_DAYS`` dates."""
    placed = distinct_order_columns(
        orders, F.to_date("creation_time").alias("day"), F.coalesce(basket_size(), F.lit(0)).cast("double").alias("size"),
        *[(F.hour("creation_time") == h).cast("double").alias(f"hour_{h}") for h in range(24)],
        *[(iso_weekday("creation_time") == d).cast("double").alias(f"weekday_{d}") for d in range(1, 8)])
    start = orders.agg(F.date_sub(F.to_date(F.max("creation_time")), TEST_DAYS - 1).alias("start"))
    return placed.crossJoin(F.broadcast(start)).withColumn("test", F.col("day") >= F.col("start"))


def cancel_cases(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """One row per order with features, ``outcome`` (1 if cancelled) and ``known``, the outcome before the test week.

    The buyer is the one who created the order, so a later cancellation doesn't reveal it.
    """
    buyers = order_creators(user_actions).groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    history = earlier_actions(user_actions)
    rows = with_cancel_flag(_placed(orders), user_actions).join(buyers, "order_id", "left").join(
        history, ["user_id", "day"], "left")
    cancelled = user_actions.filter(F.col("action") == CANCEL).groupBy("order_id").agg(F.to_date(F.min("time")).alias("cancelled_on"))
    count, cancels = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("earlier_orders", "earlier_cancels"))
    return rows.join(cancelled, "order_id", "left").withColumns({
        "outcome": F.col("is_cancelled").cast("double"),
        "known": F.coalesce(F.col("cancelled_on") < F.col("start"), F.lit(False)).cast("double"),
        "buyer_orders": F.log1p(count), "buyer_cancel_share": cancels / (count + 5),
    }).drop("user_id", "earlier_orders", "earlier_cancels", "is_cancelled", "cancelled_on", "start")


def delivery_cases(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """One row per accepted live order with features, ``outcome`` (minutes) and ``known``, if delivered before the test week."""
    accepted = courier_actions.filter(F.col("action") == ACCEPT).groupBy("order_id").agg(
        F.min(F.struct("time", "courier_id")).alias("first")).select("order_id", "first.courier_id")
    times = delivery_times(courier_actions, orders, user_actions).select("order_id", "time_delivered", "delivery_time")
    rows = _placed(orders).join(times, "order_id").join(accepted, "order_id").withColumn(
        "outcome", F.col("delivery_time").cast("double"))
    rows = rows.withColumn("known", F.when(F.to_date("time_delivered") < F.col("start"), F.col("outcome")))
    learned = rows.filter(~F.col("test") & F.col("known").isNotNull())
    couriers = learned.groupBy("courier_id").agg(F.sum("known").alias("total"), F.count(F.lit(1)).alias("n"))
    own = F.when(~F.col("test"), F.col("known"))
    # A learning order's own minutes are taken out of its courier's mean.
    total = F.coalesce(F.col("total"), F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    n = F.coalesce(F.col("n"), F.lit(0)) - F.when(own.isNotNull(), 1).otherwise(0)
    rows = rows.join(couriers, "courier_id", "left").crossJoin(F.broadcast(learned.agg(F.avg("known").alias("mean"))))
    mean = F.coalesce(F.col("mean"), F.lit(0.0))
    return rows.withColumn("courier_minutes", (total + PRIOR_DELIVERIES * mean) / (n + PRIOR_DELIVERIES)).drop(
        "courier_id", "time_delivered", "delivery_time", "total", "n", "mean", "start")


def predicted(cases: DataFrame, estimator, link: Callable[[Column], Column]) -> DataFrame:
    """``order_id, test, outcome, prediction`` from a linear model fitted on the known outcomes of earlier orders."""
    features = [c for c in cases.columns if c not in ("order_id", "day", "test", "outcome", "known")]
    learned = cases.filter(~F.col("test") & F.col("known").isNotNull())
    if learned.isEmpty():
        return cases.select("order_id", "test", "outcome", F.lit(None).cast("double").alias("prediction"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(learned)
    model: PredictionModel = estimator.setLabelCol("known").fit(assembled)
    value = sum((F.lit(float(w)) * F.col(c) for c, w in zip(features, model.coefficients)), F.lit(float(model.intercept)))
    return cases.select("order_id", "test", "outcome", link(value).alias("prediction"))


def _errors(name: str, rows: DataFrame) -> DataFrame:
    earlier = rows.filter(~F.col("test")).agg(F.avg("outcome").alias("usual"))
    test = F.col("test")
    sums = rows.crossJoin(F.broadcast(earlier)).agg(
        F.count_if(test).alias("test_orders"),
        F.avg(F.when(test, F.pow(F.col("outcome") - F.col("usual"), 2))).alias("baseline_error"),
        F.avg(F.when(test & F.col("usual").isNotNull(), F.pow(F.col("outcome") - F.col("prediction"), 2))).alias("model_error"))
    return sums.select(F.lit(name).alias("model"), "test_orders", "baseline_error", "model_error",
                       (1 - F.try_divide("model_error", "baseline_error")).alias("skill"))


def predictions(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> dict[str, DataFrame]:
    """Each model's predictions for every order that it covers."""
    checkpoint_root(orders.sparkSession)
    return {
        "cancel_risk": predicted(
            cancel_cases(orders, user_actions).checkpoint(), LogisticRegression(regParam=0.01), lambda x: 1 / (1 + F.exp(-x))),
        "delivery_time": predicted(
            delivery_cases(orders, user_actions, courier_actions).checkpoint(), LinearRegression(regParam=0.1), lambda x: x),
    }


def model_backtest(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per model: test orders, squared error of the plain average and of the model, and the share of error saved."""
    cancels, minutes = (_errors(*item) for item in predictions(orders, user_actions, courier_actions).items())
    return cancels.unionByName(minutes)
