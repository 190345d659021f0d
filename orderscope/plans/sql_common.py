"""Shared pieces of the reference SQL that the tests run on DuckDB.

The SQL states each result independently of the Spark code (same tables, registered as
views under their own names), so a test can compare the two.  These fragments are the
common table expressions most statements start from.
"""

# Distinct order rows (copies of one order are identical rows).
ORDERS_CTE = "ord AS (SELECT DISTINCT order_id, creation_time, product_ids FROM delivery_orders)"

# Ids of cancelled orders.
CANCELLED_CTE = (
    "canc AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order')"
)

# Live orders: distinct rows without a cancel action; needs ORDERS_CTE and CANCELLED_CTE.
LIVE_CTE = "live AS (SELECT * FROM ord WHERE order_id NOT IN (SELECT order_id FROM canc))"

# Basket size as the analyses define it: NULL for an empty or NULL basket.
SIZE = "NULLIF(len(product_ids), 0)"


def half_up(num: str, den: str, scale: int) -> str:
    """SQL for num/den rounded half away from zero in integer arithmetic, as a decimal."""
    m = 10 ** scale
    q = f"(sign({num}) * ((abs({num}) * {2 * m} + ({den})) // (2 * ({den}))))"
    unit = f"{1 / m:.{scale}f}"
    return (
        f"CAST(CAST(CASE WHEN ({den}) > 0 THEN {q} END AS DECIMAL(28,0)) "
        f"* CAST('{unit}' AS DECIMAL(28,{scale})) AS DECIMAL({10 if scale <= 3 else 20},{scale}))"
    )


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
