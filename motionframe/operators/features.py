"""Motion features of short windows, the form in which activities are usually recognised.

The mean absolute deviation needs the window's own average, so readings are summed twice: once for
averages and spread, and once against the averages. Both passes combine before they shuffle, and
no window's readings are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.functions.grammar import AXIS_FIELDS
from motionframe.operators import ingest

WINDOW_NS = 10_000_000_000
KEYS = ("user", "activity", "window_no")


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))  # NaN ranks above infinity


def uptime_readings(lines: DataFrame, window_ns: int = WINDOW_NS) -> DataFrame:
    """user, activity, window_no and axes of valid lines with finite axes and a device counter as time."""
    typed = ingest.valid_readings(lines, keep=()).where(F.col("timestamp").rlike(r"^[0-9]{1,18}\z"))
    for axis in AXIS_FIELDS:
        typed = typed.where(is_finite(F.col(axis)))
    window_no = F.expr(f"cast(timestamp AS bigint) div {window_ns}L")
    return typed.select("user", "activity", window_no.alias("window_no"), *AXIS_FIELDS)


def window_features(readings: DataFrame) -> DataFrame:
    """Per user, activity and window: count, each axis' average, deviations, and the average resultant.

    ``readings`` is read twice, so pass a stored table.
    """
    squares = sum((F.col(a) * F.col(a) for a in AXIS_FIELDS[1:]), F.col(AXIS_FIELDS[0]) * F.col(AXIS_FIELDS[0]))
    spread = [f(a).alias(f"{a[0]}_{name}") for a in AXIS_FIELDS for f, name in ((F.avg, "avg"), (F.stddev_pop, "stddev"))]
    first = readings.groupBy(*KEYS).agg(F.count("*").alias("reading_count"), *spread, F.avg(F.sqrt(squares)).alias("resultant_avg"))
    apart = [F.avg(F.abs(F.col(a) - F.col(f"{a[0]}_avg"))).alias(f"{a[0]}_absdev") for a in AXIS_FIELDS]
    averages = first.select(*KEYS, *(f"{a[0]}_avg" for a in AXIS_FIELDS))
    second = readings.join(averages, list(KEYS)).groupBy(*KEYS).agg(*apart)
    columns = [f"{a[0]}_{name}" for a in AXIS_FIELDS for name in ("avg", "stddev", "absdev")]
    return first.join(second, list(KEYS)).select(*KEYS, "reading_count", *columns, "resultant_avg")
