"""All-string log records (the converted Avro dataset): typing and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.functions.grammar import AXIS_FIELDS, TEXT_FIELDS, is_java_double, java_double


def typed_records(records: DataFrame) -> DataFrame:
    """Records whose three axes all read as doubles, typed; others dropped."""
    ok = F.lit(True)
    for name in AXIS_FIELDS:
        ok = ok & is_java_double(F.col(name))
    return records.filter(ok).select(
        *TEXT_FIELDS, *[java_double(F.col(name)).alias(name) for name in AXIS_FIELDS]
    )


def untyped_records(records: DataFrame) -> DataFrame:
    """Records set aside because an axis does not read as a double."""
    ok = F.lit(True)
    for name in AXIS_FIELDS:
        ok = ok & is_java_double(F.col(name))
    return records.filter(~ok)


def positive_x(records: DataFrame, measure: str = "xaxis") -> DataFrame:
    """Records whose measure text reads as a double above 0 (NaN ranks above all)."""
    return records.filter(F.coalesce(java_double(F.col(measure)) > 0, F.lit(False)))


def record_count(records: DataFrame) -> DataFrame:
    """One row: the number of records."""
    return records.agg(F.count(F.lit(1)).alias("record_count"))

