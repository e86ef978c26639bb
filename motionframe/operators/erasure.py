"""Removing a user who withdraws consent from every store of readings."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.functions.text import decode_utf8
from motionframe.operators.exports import BYTE_ORDER_MARK, split_fields

EDGES = r'[\x00-\x20"]'


def _first_field(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def user_texts(name: str) -> list[Column]:
    """The columns, or beginnings of columns, that name the user in the table called ``name``."""
    return {
        "sensor_lines": lambda: [_first_field(F.col("value"))],
        "sensor_messages": lambda: [_first_field(decode_utf8(F.col("value"))), decode_utf8(F.col("key"))],
        "reading_log": lambda: [F.col("user")],
        "reading_table": lambda: [_first_field(F.col("user"))],
        "user_totals": lambda: [F.col("user")],
    }[name]()


def is_user(text: Column, user: str) -> Column:
    """Whether ``text`` is the user, white space and double quotes at both ends aside; false for null."""
    return F.coalesce(F.regexp_replace(text, rf"^{EDGES}++|{EDGES}++\z", "") == user, F.lit(False))


def _exports_without(lines: DataFrame, user: str) -> DataFrame:
    """Export lines without the user's, found under the name ``user`` in line 1 of each file; line 1 stays."""
    names = split_fields(F.regexp_replace("line", "^" + BYTE_ORDER_MARK, ""), F.col("file_name"))
    place = F.array_position(names, "user").cast("int")
    headers = lines.where("line_no = 1").select(F.col("file_name").alias("of"), place.alias("place")).where("place > 0")
    places = headers.groupBy("of").agg(F.collect_set("place").alias("places"))  # more than one only where line 1 is repeated
    row = F.struct(*lines.columns).alias("row")
    found = lines.select(row, "file_name", "line_no", "line").join(places, F.col("file_name") == F.col("of"), "left")
    fields = split_fields(F.col("line"), F.col("file_name"))
    own = F.exists("places", lambda p: is_user(F.get(fields, p - 1), user))
    return found.where(F.col("line_no").eqNullSafe(1) | ~F.coalesce(own, F.lit(False))).select("row.*")


def without_user(name: str, table: DataFrame, user: str) -> DataFrame:
    """The rows of the table called ``name`` that don't belong to ``user``, unchanged."""
    if name == "header_csv_lines":
        return _exports_without(table, user)
    return table.where(~reduce(Column.__or__, (is_user(text, user) for text in user_texts(name))))


def erase_user(tables: dict[str, DataFrame], user: str, target: str) -> DataFrame:
    """Write each table anew below ``target`` without the user's rows; return how many were removed and kept.

    The counts are those of the written files and of the given tables, so a task that runs twice
    doesn't change them.
    """
    counts = []
    for name, table in tables.items():
        path = os.path.join(target, f"{name}.parquet")
        without_user(name, table, user).write.parquet(path)
        rows = table.agg(F.count("*").alias("rows"))
        kept = table.sparkSession.read.parquet(path).agg(F.count("*").alias("kept_rows"))
        counts.append(rows.join(F.broadcast(kept)).select(F.lit(name).alias("table_name"), (F.col("rows") - F.col("kept_rows")).alias("removed_rows"), "kept_rows"))
    return reduce(DataFrame.union, counts)
