"""How far each user's readings lie from those of other users, to find faulty sensors and simulated feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionframe.functions.grammar import AXIS_FIELDS, parse_lines

#: Values that differ by less than this share of an octave are counted together at first.
STEPS_PER_OCTAVE = 1024
#: Beyond the largest double's octave; infinite values and NaN come here.
TOP = 1100.0


def strengths(lines: DataFrame) -> DataFrame:
    """user and strength, the length of the axis vector, of each line with three finite axes."""
    finite = [F.abs(a) < float("inf") for a in AXIS_FIELDS]  # NaN counts as larger
    length = F.sqrt(sum((F.col(a) * F.col(a) for a in AXIS_FIELDS), F.lit(0.0)))
    return parse_lines(lines, "line", guard_axes=False).where("is_valid").where(finite[0] & finite[1] & finite[2]).select("user", length.alias("strength"))


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, n (its rows) and median, the exact median of ``value``, which must not be negative.

    Counts per narrow range of values tell in which range the middle lies, so that only that range
    is put in order: no list of a key's values is built, however many it has. The rows are read twice.
    """
    step = F.when(F.col(value) > 0, F.floor(F.least(F.log2(value), F.lit(TOP)) * STEPS_PER_OCTAVE)).otherwise(F.lit(-2_000 * STEPS_PER_OCTAVE))
    stepped = values.select(key, F.col(value).alias("value"), step.cast("int").alias("step"))
    all_rows = Window.partitionBy(key)
    up_to = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holds_middle = lambda seen: (F.col(seen) >= F.floor((F.col("n") + 1) / 2)) & (F.col(seen) - F.col("own") < F.floor(F.col("n") / 2) + 1)
    middle = (
        stepped.groupBy(key, "step").agg(F.count("*").alias("own"))
        .select(key, "step", "own", F.sum("own").over(all_rows).alias("n"), F.sum("own").over(up_to(key).orderBy("step")).alias("seen"))
        .where(holds_middle("seen"))
        .select(key, "step", "n", (F.col("seen") - F.col("own")).alias("before"))
    )
    counted = stepped.join(middle, [key, "step"]).groupBy(key, "step", "value").agg(F.count("*").alias("own"), F.first("n").alias("n"), F.first("before").alias("before"))
    seen = F.col("before") + F.sum("own").over(up_to(key, "step").orderBy("value"))
    found = counted.withColumn("seen", seen).where(holds_middle("seen"))
    return found.groupBy(key).agg(F.first("n").alias("n"), ((F.min("value") + F.max("value")) / 2).alias("median"))


def outlier_scores(strength: DataFrame, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """user, reading_count, median_strength and score of each user of :func:`strengths`.

    The score is the distance of the user's median from the median of all users, in multiples of the
    median of these distances; null where that is 0. ``saved`` writes a table under a label and reads
    it again, as each is read more than once.
    """
    users = saved(exact_medians(strength, "user", "strength").toDF("user", "reading_count", "median_strength"), "user-medians")
    overall = lambda df, value: exact_medians(df.select(F.lit(0).alias("all"), value.alias("value")), "all", "value").select("median")
    middle = overall(users, F.col("median_strength")).toDF("middle")
    apart = saved(users.join(F.broadcast(middle)).withColumn("apart", F.abs(F.col("median_strength") - F.col("middle"))), "distances")
    spread = overall(apart, F.col("apart")).toDF("spread")
    score: Column = F.when(F.col("spread") != 0, F.col("apart") / F.col("spread"))
    return apart.join(F.broadcast(spread)).select("user", "reading_count", "median_strength", score.alias("score"))
