"""Text expressions and column names that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fresh_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns that clash with no column of ``df``, whatever its case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        names.append(name)
    return names


def with_single_spaced(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the text with each run of ASCII white space as one space, null as empty.

    Plain replacements are several times faster than one regular expression over the whole
    text, and few texts hold two spaces in a row.  The steps are columns of their own, so that
    Spark computes each once.
    """
    spaced = F.coalesce(F.col(text), F.lit(""))
    for white in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return df.withColumn(name, spaced).withColumn(
        name, F.when(F.instr(name, "  ") > 0, F.regexp_replace(name, " {2,}", " ")).otherwise(F.col(name)))


def with_word_count(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the number of words between ASCII white space (null: 0), a long."""
    (plain,) = fresh_names(df, "plain")
    gaps = F.octet_length(plain) - F.octet_length(F.replace(F.col(plain), F.lit(" "), F.lit("")))
    return (
        with_single_spaced(df, text, plain).withColumn(plain, F.trim(plain))
        .withColumn(name, F.when(F.octet_length(plain) == 0, F.lit(0)).otherwise(gaps + 1).cast("long")).drop(plain)
    )


def send_few_texts(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Python functions get at most ``rows`` rows at once, for the rest of the session.

    Spark's usual 10,000 suit numbers; so many long texts would fill the memory of a worker and of
    the executor beside it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
