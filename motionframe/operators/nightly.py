"""A daily report that late readings restate, with every published version kept.

The store is a folder with two tables partitioned by run date: ``partials``, the sums of what each
night brought, and ``report``, what was published that night. A night adds its partials up with
those of earlier nights, so readings of earlier nights are never read again. A repeated night
replaces its own partitions and no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.functions.text import utc_date

COLUMNS = ("run_date", "event_date", "activity", "reading_count", "x_avg", "x_min", "x_max")


def _replace_nights(df: DataFrame, path: str) -> None:
    df.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def publish(readings: DataFrame, store: str) -> DataFrame:
    """Publish the nights that ``readings`` cover and return their rows.

    ``readings`` has broker_time, event_time, activity and xaxis, with all usable readings of each
    night in it. Each night gets a row for every event date and activity that it brought readings
    of, with figures over all nights up to it. A night repeated with other readings leaves later
    versions as they were published; publish those nights again to restate them.
    """
    spark = readings.sparkSession
    partials, report = os.path.join(store, "partials"), os.path.join(store, "report")
    _replace_nights(
        readings.groupBy(utc_date(F.col("broker_time")).alias("run_date"), utc_date(F.col("event_time")).alias("event_date"), "activity").agg(
            F.count("*").alias("n"), F.sum("xaxis").alias("x_sum"), F.min("xaxis").alias("x_min"), F.max("xaxis").alias("x_max")
        ),
        partials,
    )
    nights = readings.select(utc_date(F.col("broker_time")).alias("run_date")).distinct()
    so_far = Window.partitionBy("event_date", "activity").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = lambda f, name: f(name).over(so_far)
    rows = _read(spark, partials).select(
        "run_date", "event_date", "activity", over(F.sum, "n").alias("reading_count"),
        (over(F.sum, "x_sum") / over(F.sum, "n")).alias("x_avg"), over(F.min, "x_min").alias("x_min"), over(F.max, "x_max").alias("x_max"),
    )
    _replace_nights(rows.join(nights, "run_date", "left_semi"), report)
    return versions(spark, store).join(nights, "run_date", "left_semi")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("run_date", F.col("run_date").cast("date"))


def versions(spark: SparkSession, store: str) -> DataFrame:
    """Every published version of every row."""
    return _read(spark, os.path.join(store, "report")).select(*COLUMNS)


def latest(spark: SparkSession, store: str) -> DataFrame:
    """The newest version for each event date and activity."""
    rest = [c for c in COLUMNS if c not in ("event_date", "activity")]
    newest = versions(spark, store).groupBy("event_date", "activity").agg(F.max_by(F.struct(*rest), "run_date").alias("r"))
    return newest.select("r.run_date", "event_date", "activity", *[f"r.{c}" for c in rest[1:]])
