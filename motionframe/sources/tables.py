"""Reading the input tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text lines: line_id, file_name, line_no, arrived_at, value."""
    return read_table(spark, folder, "sensor_lines")


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages as a Kafka source hands them over."""
    return read_table(spark, folder, "sensor_messages")


def reading_log(spark: SparkSession, folder: str) -> DataFrame:
    """All-string converted log records."""
    return read_table(spark, folder, "reading_log")


def header_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of delimited export files, header on line 1."""
    return read_table(spark, folder, "header_csv_lines")


def reading_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the six-column readings catalog table."""
    return read_table(spark, folder, "reading_table")


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user totals kept from earlier runs."""
    return read_table(spark, folder, "user_totals")


def landed_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed text files as lines: file_name, arrived_at, value.

    One row per line, split by Spark's text reader (large files are read in
    parallel splits); the file path and modification time come from the file
    metadata. Positions within a file are not known to a split reader, so
    ``line_id`` and ``line_no`` are NULL.
    """
    raw = spark.read.text(folder)
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )
