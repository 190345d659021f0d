"""Publishing result tables so that readers never see a half-written table.

Each write goes to a fresh version folder ``<root>/<name>/<version>``.  Only after Spark's
job commit has finished is a one-row commit record written to ``<root>/_commits/<version>``, a
folder of its own so that jobs can publish at the same time; readers take the newest committed version of a name.  A run that stops half-way leaves an
uncommitted folder that nobody reads, and running again simply commits a newer version,
so replacing a table is all-or-nothing without deleting anything.

The root folder comes from the session: ``spark.orderscope.outputDir`` if set, else an
``orderscope`` folder inside ``spark.sql.warehouse.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

_COMMIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.orderscope.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/orderscope"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    If the session names none, a folder under the output root is registered, never a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    folder = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_version() -> str:
    """Sortable, unique version name: UTC time to the millisecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame, name: str, root: str, partition_by: Sequence[str] = (), run_id: str | None = None,
) -> tuple[str, int]:
    """Write ``df`` as a new version of table ``name`` and commit it; returns (path, rows)."""
    spark = df.sparkSession
    version = new_version()
    path = f"{root}/{name}/{version}"
    # The row count is observed while the write runs, so the table is not read again.
    observed = Observation(f"rows-{version}")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(observed.get["rows"])
    record = spark.createDataFrame(
        [(name, version, path, rows, run_id or version, None)], _COMMIT_SCHEMA
    ).withColumn("committed_at", F.localtimestamp())
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_commits/{version}")
    return path, rows


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records under ``root`` (empty if nothing was committed yet)."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    latest = (
        commits(spark, root).filter(F.col("name") == name)
        .orderBy(F.col("version").desc()).select("path").limit(1).collect()
    )
    return latest[0]["path"] if latest else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name``."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def publish_and_read(df: DataFrame, name: str, root: str | None = None,
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` and return the committed table (columns in ``df``'s order)."""
    spark = df.sparkSession
    path, _ = publish(df, name, root or output_root(spark) + "/reports", partition_by)
    return spark.read.parquet(path).select(*df.columns)
