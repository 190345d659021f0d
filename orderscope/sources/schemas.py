"""Declared schemas of the six raw tables.

Times are wall-clock service time without a zone, so they are TIMESTAMP_NTZ; money is an
exact decimal; a basket is an array of product ids in which a repeated id means quantity.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("birth_date", T.DateType()),
])

COURIERS = T.StructType([
    T.StructField("courier_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("birth_date", T.DateType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("creation_time", T.TimestampNTZType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
])

USER_ACTIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
])

COURIER_ACTIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("courier_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
])

# Table name as stored -> declared schema.  Orders are stored as ``delivery_orders``.
TABLES = {
    "products": PRODUCTS,
    "users": USERS,
    "couriers": COURIERS,
    "delivery_orders": ORDERS,
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
}

# Tables that only the cost and price reports read.
COST_TABLES = {
    "product_price_history": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]),
    "courier_costs": T.StructType([
        T.StructField("cost_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("courier_id", T.LongType()),
        T.StructField("cost_date", T.DateType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]),
    "marketing_spend": T.StructType([
        T.StructField("spend_id", T.LongType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]),
    "user_signups": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("channel", T.StringType()),
    ]),
}

# Action values written by the buyer app and the courier app.
CREATE = "create_order"
CANCEL = "cancel_order"
ACCEPT = "accept_order"
DELIVER = "deliver_order"
