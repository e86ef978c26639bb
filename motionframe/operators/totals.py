"""Per-user running totals kept across runs, upserted from landed lines.

The store is a folder with two tables: ``totals`` (user, x_sum,
reading_count, updated_at), partitioned by version ``v`` and the ``attempt``
that wrote it, and ``applied``, the files counted by each attempt. A merge
lists its files first and then writes the next version, which is the commit:
files of an attempt without totals don't count as applied. So a merge that
stops anywhere can be run again, and a file is never counted twice. Older
versions stay readable.

Both sides of the upsert join are one row per user (the new lines are
aggregated per user first), so a user holding a large share of the lines
adds one row to the join, not a hot partition.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.operators import ingest

TOTALS_COLUMNS = ("user", "x_sum", "reading_count", "updated_at")


def _paths(store: str) -> tuple[str, str]:
    return os.path.join(store, "totals"), os.path.join(store, "applied")


def init_store(previous: DataFrame, store: str) -> None:
    """Create a store whose version 0 holds ``previous`` and no applied files."""
    totals_path, applied_path = _paths(store)
    previous.select(*TOTALS_COLUMNS).withColumns({"v": F.lit(0), "attempt": F.lit("start")}).write.mode(
        "errorifexists"
    ).partitionBy("v", "attempt").parquet(totals_path)
    spark = previous.sparkSession
    spark.createDataFrame([], "file_name string, attempt string").write.mode("errorifexists").parquet(applied_path)


def current_version(spark: SparkSession, store: str) -> int:
    """The newest version number in the store."""
    totals_path, _ = _paths(store)
    return spark.read.parquet(totals_path).agg(F.max("v")).first()[0]


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The totals table at ``version`` (the newest by default)."""
    totals_path, _ = _paths(store)
    if version is None:
        version = current_version(spark, store)
    return spark.read.parquet(totals_path).filter(F.col("v") == version).drop("v", "attempt")


def user_deltas(lines: DataFrame) -> DataFrame:
    """Per user: x sum, count and latest arrival of the valid lines."""
    readings = ingest.valid_readings(lines)
    return readings.groupBy("user").agg(
        F.sum("xaxis").alias("d_sum"),
        F.count(F.lit(1)).alias("d_count"),
        F.max("arrived_at").alias("d_latest"),
    )


def upsert(previous: DataFrame, deltas: DataFrame) -> DataFrame:
    """Previous totals plus deltas, per user; users without deltas unchanged."""
    joined = previous.alias("p").join(deltas.alias("d"), "user", "full_outer")
    has_delta = F.col("d.d_count").isNotNull()
    return joined.select(
        "user",
        F.when(has_delta, F.coalesce(F.col("p.x_sum"), F.lit(0.0)) + F.col("d.d_sum"))
        .otherwise(F.col("p.x_sum"))
        .alias("x_sum"),
        F.when(has_delta, F.coalesce(F.col("p.reading_count"), F.lit(0)) + F.col("d.d_count"))
        .otherwise(F.col("p.reading_count"))
        .alias("reading_count"),
        F.greatest(F.col("p.updated_at"), F.col("d.d_latest")).alias("updated_at"),
    )


def merge_lines(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Apply the lines of files not yet applied; write and return the new version."""
    totals_path, applied_path = _paths(store)
    version = current_version(spark, store)
    finished = spark.read.parquet(totals_path).select("attempt").distinct()
    applied = spark.read.parquet(applied_path).join(finished, "attempt", "left_semi").select("file_name")
    fresh = lines.join(applied, "file_name", "left_anti")
    attempt = F.lit(f"merge-{uuid.uuid4().hex}")
    merged = upsert(read_version(spark, store, version), user_deltas(fresh))
    fresh.select("file_name").distinct().withColumn("attempt", attempt).write.mode("append").parquet(applied_path)
    merged.withColumns({"v": F.lit(version + 1), "attempt": attempt}).write.mode("append").partitionBy(
        "v", "attempt"
    ).parquet(totals_path)
    return read_version(spark, store, version + 1)
