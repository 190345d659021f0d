"""The product catalogue as a UTF-8 CSV file with a header.

Fields holding a comma, quote or line break are quoted (quotes doubled); a NULL is an
empty unquoted field and an empty string is ``""``.  White space is written and read
exactly as stored: Spark trims it on write by default, so both trims are switched off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.sources.schemas import PRODUCTS

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_catalogue_csv(products: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the catalogue as CSV files, one per partition.

    ``single_file`` funnels the write through one task into one file, for exchanges that
    expect a single file; the catalogue grows with the data set, so it is off by default.
    """
    df = products.select("product_id", "name", "price")
    if single_file:
        df = df.coalesce(1)
    df.write.mode("errorifexists").options(**_OPTIONS).csv(path)


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue CSV files with the declared schema (no inference, multi-line fields)."""
    return (
        spark.read.schema(PRODUCTS)
        .options(**{k: v for k, v in _OPTIONS.items() if k != "emptyValue"})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
