"""Validating raw tables: keep valid rows once, quarantine the rest with a reason.

Outcomes, in order of precedence: ``null_required`` (a required column is NULL),
``bad_action`` (an action value the app never writes), otherwise the first of identical
rows is ``kept`` and every further copy is a ``duplicate``.  Unresolved references, empty
baskets and odd dates are kept; other checks report them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.sources import schemas
from orderscope.sources.publish import publish
from orderscope.sources.tables import read_table

REQUIRED = {
    "products": ("product_id",),
    "users": ("user_id",),
    "couriers": ("courier_id",),
    "delivery_orders": ("order_id",),
    "user_actions": ("order_id", "action", "time"),
    "courier_actions": ("order_id", "action", "time"),
}

ACTIONS = {
    "user_actions": (schemas.CREATE, schemas.CANCEL),
    "courier_actions": (schemas.ACCEPT, schemas.DELIVER),
}


def classify(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``outcome`` (NULL when valid) and ``copies``."""
    cols = df.columns
    null_req = F.lit(False)
    for c in REQUIRED[table]:
        null_req = null_req | F.col(c).isNull()
    outcome = F.when(null_req, "null_required")
    if table in ACTIONS:
        outcome = outcome.when(~F.col("action").isin(*ACTIONS[table]), "bad_action")
    return df.withColumn("outcome", outcome).groupBy(*cols, "outcome").agg(
        F.count(F.lit(1)).alias("copies")
    )


def outcome_counts(classified: DataFrame, table: str) -> DataFrame:
    """Rows per outcome for one classified table (only outcomes that occur)."""
    valid = F.col("outcome").isNull()
    per = classified.agg(
        F.count_if(valid).alias("kept"),
        F.coalesce(F.sum(F.when(valid, F.col("copies") - 1)), F.lit(0)).alias("duplicate"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "null_required", F.col("copies"))), F.lit(0)).alias("null_required"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "bad_action", F.col("copies"))), F.lit(0)).alias("bad_action"),
    )
    stacked = per.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("outcome"), F.col(k).cast("long").alias("rows"))
        for k in ("kept", "duplicate", "null_required", "bad_action")
    ])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.outcome", "s.rows").filter(F.col("rows") > 0)


def validate_tables(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Validate all six tables; publish clean and quarantine tables; return the counts.

    Each table is classified with one grouping on all its columns.  The classified rows
    are persisted for the two writes and the count, then released.
    """
    reports = []
    for table in schemas.TABLES:
        df = read_table(spark, tables_dir, table)
        cols = df.columns
        classified = classify(df, table).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = classified.filter(F.col("outcome").isNull()).select(*cols)
            quarantine = classified.filter(
                F.col("outcome").isNotNull() | (F.col("copies") > 1)
            ).select(
                *cols,
                F.coalesce(F.col("outcome"), F.lit("duplicate")).alias("outcome"),
                F.when(F.col("outcome").isNull(), F.col("copies") - 1)
                .otherwise(F.col("copies")).alias("copies"),
            )
            publish(clean, f"clean_{table}", root)
            publish(quarantine, f"quarantine_{table}", root)
            reports.append(spark.createDataFrame(outcome_counts(classified, table).collect(),
                                                 "table_name string, outcome string, rows bigint"))
        finally:
            classified.unpersist()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _validation_sql(table: str) -> str:
    cols = ", ".join(schemas.TABLES[table].fieldNames())
    req = " OR ".join(f"{c} IS NULL" for c in REQUIRED[table])
    bad = ""
    if table in ACTIONS:
        a, b = ACTIONS[table]
        bad = f" WHEN action NOT IN ('{a}', '{b}') THEN 'bad_action'"
    return f"""SELECT '{table}' AS table_name, outcome, CAST(sum(r) AS BIGINT) AS rows FROM (
  SELECT coalesce(o, 'kept') AS outcome, CASE WHEN o IS NULL THEN 1 ELSE n END AS r
  FROM (SELECT CASE WHEN {req} THEN 'null_required'{bad} END AS o, {cols}, count(*) AS n FROM {table} GROUP BY ALL) c
  UNION ALL
  SELECT 'duplicate', n - 1
  FROM (SELECT CASE WHEN {req} THEN 'null_required'{bad} END AS o, {cols}, count(*) AS n FROM {table} GROUP BY ALL) c
  WHERE o IS NULL
) z GROUP BY outcome HAVING sum(r) > 0"""


RAW_TABLE_VALIDATION_SQL = "\nUNION ALL\n".join(_validation_sql(t) for t in schemas.TABLES)
