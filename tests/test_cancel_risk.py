"""The cancel-risk model trains on and scores one kept history."""

from orderscope import jobs


def test_scoring_does_not_build_the_order_history_again(spark, data_dir):
    scores = jobs.cancel_risk_model(spark, f"{data_dir}/sf0.001")
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "parquet" not in plan.lower()
