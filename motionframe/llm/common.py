"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.session import new_run_dir

GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Cuts the lineage with files that every executor sees, so a lost executor
    never forces the steps before it to run again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_batches(spark: SparkSession, rows: int = 500) -> AbstractContextManager[None]:
    """Hands Python workers few rows at once; for jobs that run within the block on rows with whole texts."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def without_old_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Frees the disk that a job's shuffles take as soon as it ends; for jobs that run within the block."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and empty texts have none."""
    return let(
        F.btrim(text, F.lit(GAP_CHARS)),
        lambda t: F.when(t != "", F.split(t, GAP)).otherwise(F.array().cast("array<string>")),
    )


def fingerprint(text: Column) -> Column:
    """16 bytes that stand for the whole text; null for null."""
    return F.unhex(F.md5(text))
