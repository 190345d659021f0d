"""Cost reports against independent DuckDB statements on the same files."""

import duckdb
import pytest

from orderscope import jobs
from tests.helpers import normalised

DELIVERY = """
WITH c AS (SELECT cost_date AS d, sum(amount) AS cost FROM (SELECT DISTINCT * FROM '{0}/courier_costs.parquet') GROUP BY 1),
n AS (SELECT d, count(*) AS n FROM (SELECT order_id, max(time)::DATE AS d FROM '{0}/courier_actions.parquet'
      WHERE action = 'deliver_order' GROUP BY 1) GROUP BY 1)
SELECT d, coalesce(cost, 0), coalesce(n, 0), coalesce(cost, 0)::DOUBLE / n FROM c FULL JOIN n USING (d)"""
BUYERS = """
WITH s AS (SELECT date_trunc('week', spend_date)::DATE AS w, channel AS c, sum(amount) AS spend
           FROM '{0}/marketing_spend.parquet' GROUP BY 1, 2),
f AS (SELECT user_id, date_trunc('week', min(time))::DATE AS w FROM '{0}/user_actions.parquet'
      WHERE action = 'create_order' GROUP BY 1),
n AS (SELECT w, channel AS c, count(*) AS n FROM f LEFT JOIN '{0}/user_signups.parquet' USING (user_id) GROUP BY 1, 2)
SELECT coalesce(s.w, n.w), coalesce(s.c, n.c), coalesce(spend, 0), coalesce(n, 0), coalesce(spend, 0)::DOUBLE / n FROM s
FULL JOIN n ON s.w = n.w AND s.c IS NOT DISTINCT FROM n.c"""


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job, sql", [(jobs.cost_per_delivery_daily, DELIVERY), (jobs.customer_acquisition_cost, BUYERS)])
def test_costs_match_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert normalised(job(spark, path).collect()) == normalised(duckdb.sql(sql.format(path)).fetchall())
