"""Publishing at the same time, dense indexes, models that use no later knowledge, exact limits."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import functions as F
from orderscope.operators.components import connected_components
from orderscope.sources.publish import commits, publish, read_published


def test_concurrent_publishes_all_leave_a_record(spark, tmp_path):
    root = str(tmp_path)
    assert commits(spark, root).count() == 0
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda n: publish(spark.range(n + 1), f"table{n}", root), range(24)))
    assert {r["name"]: r["rows"] for r in commits(spark, root).collect()} == {f"table{n}": n + 1 for n in range(24)}
    assert read_published(spark, root, "table7").count() == 8


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
