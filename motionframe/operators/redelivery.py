"""Landed files that bring lines of earlier files again, and the readings without those lines.

Two files overlap when they share at least a given share of the distinct valid lines of the one that
has fewer. Comparing all files that share any line would take the square of a common line's files.
So lines count by how many files have them: of the smaller file, the rarest lines that it can't do
without suffice to find its partners (prefix filter), and lines of one file alone find none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionframe.operators.ingest import valid_readings

SHARE = 0.5


def typed_lines(lines: DataFrame) -> DataFrame:
    """The valid readings with ``line``, their text without a carriage return at the end."""
    text = F.regexp_replace("value", r"\r\z", "").alias("line")
    return valid_readings(lines.select("line_id", "file_name", "arrived_at", "value", text), ("line_id", "file_name", "arrived_at", "line"))


def shared_lines(readings: DataFrame, saved: Callable[[DataFrame, str], DataFrame], share: float = SHARE) -> DataFrame:
    """earlier, later and line: each distinct line that two overlapping files share.

    Files are in the order of their earliest arrival, then of their names.
    """
    entries = saved(readings.groupBy("file_name", "line").agg(F.min("arrived_at").alias("at")), "file-lines")
    spread = entries.groupBy("line").agg(F.count("*").alias("files")).where("files > 1")
    common = saved(entries.join(spread, "line").select("file_name", "line", "files"), "common-lines")
    files = entries.groupBy("file_name").agg(F.count("*").alias("size"), F.min("at").alias("at"))
    by_files = Window.partitionBy("file_name").orderBy(F.desc("files"))
    levels = common.groupBy("file_name", "files").agg(F.count("*").alias("n")).withColumn("up_from", F.sum("n").over(by_files))
    # ``up_from`` lines are as common as these or more so. Levels where fewer than needed are left can't decide.
    telling = levels.join(files, "file_name").where(F.col("up_from") >= F.ceil(F.col("size") * share)).select("file_name", "files")
    rare = common.join(telling, ["file_name", "files"]).select(F.col("file_name").alias("a"), "line")
    sized = lambda name: files.select(F.col("file_name").alias(name), F.struct("size", "file_name").alias(f"{name}_size"), F.struct("at", "file_name").alias(f"{name}_place"))
    met = rare.join(common.select(F.col("file_name").alias("b"), "line"), "line").where("a <> b").select("a", "b").distinct()
    pairs = saved(met.join(sized("a"), "a").join(sized("b"), "b").where("a_size < b_size"), "file-pairs")
    both = pairs.join(common.select(F.col("file_name").alias("a"), "line"), "a").join(common.select(F.col("file_name").alias("b"), "line"), ["b", "line"])
    both = saved(both.select("a", "b", "line"), "shared-lines")
    enough = both.groupBy("a", "b").agg(F.count("*").alias("n")).join(pairs, ["a", "b"]).where(F.col("n") >= F.col("a_size.size") * share)
    in_order = F.col("a_place") < F.col("b_place")
    order = enough.select("a", "b", F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("earlier"), F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("later"))
    return both.join(order, ["a", "b"]).select("earlier", "later", "line")


def overlapping_files(shared: DataFrame) -> DataFrame:
    """earlier, later and shared_lines of each pair of overlapping files."""
    return shared.groupBy("earlier", "later").agg(F.count("*").alias("shared_lines"))


def without_redelivered(readings: DataFrame, shared: DataFrame) -> DataFrame:
    """``readings`` but those whose line an earlier file that overlaps theirs already brought."""
    again = shared.select(F.col("later").alias("file_name"), "line").distinct()
    return readings.join(again, ["file_name", "line"], "left_anti")
