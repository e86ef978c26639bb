"""Bouts: runs of one activity in a user's readings, without long pauses.

One user can hold a large share of all readings, so no task sees a whole user. Readings are cut
into bouts within slices of time first. Then one row per user and slice says how many bouts the
slice holds and whether its first one goes on from the slice before, which gives each bout its
number and joins the parts of bouts that lie in several slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionframe.functions.text import floor_time

PAUSE_S = 300
SLICE_S = 3600
#: Order of readings of the same event time.
TIES = ("topic", "partition", "offset")


def activity_bouts(readings: DataFrame, pause_s: int = PAUSE_S, slice_s: int = SLICE_S) -> DataFrame:
    """user, bout_no (from 1), activity, bout_start, bout_end and reading_count.

    ``readings`` has user, activity, event_time and the columns of ``TIES``. A bout ends where the
    activity changes or more than ``pause_s`` seconds pass.
    """
    order = ("event_time", *TIES)
    sliced = readings.select("user", "activity", *order, floor_time(F.col("event_time"), slice_s).alias("slice"))
    in_slice = Window.partitionBy("user", "slice").orderBy(*order)

    def follows(last_activity: str, last_time: str, activity: str, time: str):
        waited = F.unix_micros(time) - F.unix_micros(last_time)
        return F.coalesce((F.col(last_activity) == F.col(activity)) & (waited <= pause_s * 1_000_000), F.lit(False))

    parts = (
        sliced.withColumn("last_activity", F.lag("activity").over(in_slice)).withColumn("last_time", F.lag("event_time").over(in_slice))
        .withColumn("part", F.sum((~follows("last_activity", "last_time", "activity", "event_time")).cast("long")).over(in_slice))
        .groupBy("user", "slice", "part").agg(
            F.first("activity").alias("activity"), F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("n")
        )
    )
    edges = parts.groupBy("user", "slice").agg(
        F.max("part").alias("parts"),
        F.min_by(F.struct("activity", "start"), "part").alias("first"),
        F.max_by(F.struct("activity", "end"), "part").alias("last"),
    )
    of_user = Window.partitionBy("user").orderBy("slice")
    numbered = (
        edges.select("user", "slice", "parts", F.col("first.activity").alias("activity"), F.col("first.start").alias("start"), F.lag("last").over(of_user).alias("before"))
        .select("*", F.col("before.activity").alias("last_activity"), F.col("before.end").alias("last_time"))
        .withColumn("goes_on", follows("last_activity", "last_time", "activity", "start").cast("long"))
        .withColumn("first_no", F.sum(F.col("parts") - F.col("goes_on")).over(of_user) - F.col("parts") + 1)
        .select("user", "slice", "first_no")
    )
    return (
        parts.join(numbered, ["user", "slice"]).groupBy("user", (F.col("first_no") + F.col("part") - 1).alias("bout_no"))
        .agg(F.first("activity").alias("activity"), F.min("start").alias("bout_start"), F.max("end").alias("bout_end"), F.sum("n").alias("reading_count"))
    )
