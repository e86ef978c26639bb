"""Global and per-key statistics over typed readings.

All aggregates here are algebraic (count, sum, avg, min, max) or mergeable
sketches, so Spark plans them as a map-side partial aggregate, one shuffle on
the grouping key and a final merge. A key that holds a large share of the rows
is collapsed to one partial row per input partition before the shuffle, which
keeps hot users and activities from overloading a single task.

Spark's ``min``/``max`` rank NaN above every number and ``avg``/``sum`` follow
IEEE arithmetic, which is the ordering these reports promise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.functions.text import report_line

AXES = ("xaxis", "yaxis", "zaxis")
AXIS_PREFIX = {"xaxis": "x", "yaxis": "y", "zaxis": "z"}


def measure_stats(measure: str = "xaxis", prefix: str = "x") -> list[Column]:
    """avg, min and max of one measure, named ``<prefix>_avg`` and so on."""
    col = F.col(measure)
    return [
        F.avg(col).alias(f"{prefix}_avg"),
        F.min(col).alias(f"{prefix}_min"),
        F.max(col).alias(f"{prefix}_max"),
    ]


def x_stats(readings: DataFrame, measure: str = "xaxis") -> DataFrame:
    """One row: average, minimum and maximum of the measure (NULLs when empty)."""
    return readings.agg(*measure_stats(measure))


def running_stats(readings: DataFrame, measure: str = "xaxis") -> DataFrame:
    """One row: count, average, minimum and maximum of the measure."""
    return readings.agg(F.count(F.lit(1)).alias("reading_count"), *measure_stats(measure))


def axis_summary(readings: DataFrame, keys: Sequence[str], axes: Sequence[str] = AXES) -> DataFrame:
    """Per key: reading count and avg/min/max of every axis."""
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for axis in axes:
        aggs += measure_stats(axis, AXIS_PREFIX.get(axis, axis))
    return readings.groupBy(*keys).agg(*aggs)


def counts_by(readings: DataFrame, key: str = "activity") -> DataFrame:
    """Per key: number of readings, repeats included."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias("reading_count"))


def sums_by(readings: DataFrame, key: str = "user", measure: str = "xaxis") -> DataFrame:
    """Per key: IEEE sum of the measure and the number of readings."""
    return readings.groupBy(key).agg(
        F.sum(measure).alias("x_sum"), F.count(F.lit(1)).alias("reading_count")
    )


def first_by_key(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest keys in code-point order.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by a
    merge of those small lists, not as a global sort.
    """
    return df.orderBy(key).limit(n)


def report_lines(readings: DataFrame, key: str = "activity", measure: str = "xaxis") -> DataFrame:
    """Per key: IEEE sum of the measure and a ``key: sum`` text line."""
    sums = readings.groupBy(key).agg(F.sum(measure).alias("x_sum"))
    return sums.select(key, "x_sum", report_line(F.col(key), F.col("x_sum")).alias("line"))


def approx_distinct_by(
    readings: DataFrame, key: str, counted: str, rsd: float = 0.01
) -> DataFrame:
    """Per key: HyperLogLog++ estimate of distinct ``counted`` values.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps a
    5% bound at five standard deviations, and the sketch stays a
    few kilobytes per key whatever the data size.
    """
    return readings.groupBy(key).agg(
        F.approx_count_distinct(counted, rsd).cast("double").alias("approx_users")
    )


def quantiles_by(
    readings: DataFrame,
    key: str = "activity",
    measure: str = "xaxis",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 1000,
) -> DataFrame:
    """Per key: approximate percentiles of the measure and the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error at
    most ``1/accuracy`` of the group size; NaN values are left out first.
    """
    clean = readings.filter(~F.isnan(F.col(measure)))
    qs = F.percentile_approx(measure, list(probabilities), accuracy)
    grouped = clean.groupBy(key).agg(F.count(F.lit(1)).alias("reading_count"), qs.alias("qs"))
    names = [f"x_p{round(p * 100)}" for p in probabilities]
    return grouped.select(
        key, "reading_count", *[F.col("qs")[i].alias(name) for i, name in enumerate(names)]
    )


def summary_lines(stats_row: DataFrame, measure_label: str = "x") -> DataFrame:
    """Labelled text for a one-row statistics frame (count, avg, min, max as present).

    For display next to the numbers; values are written in full precision.
    """
    parts = []
    for name, label in (("reading_count", "count"), ("x_avg", "avg"), ("x_min", "min"), ("x_max", "max")):
        if name in stats_row.columns:
            parts.append(F.concat(F.lit(f"{label} {measure_label}: "), F.coalesce(F.col(name).cast("string"), F.lit("none"))))
    return stats_row.select("*", F.concat_ws(", ", *parts).alias("summary"))
