"""Text that once misled the patterns: line separators, stray quotes and very long fields."""

import time

from pyspark.sql import functions as F

from motionframe.functions import grammar
from motionframe.operators import exports, replay, totals


def test_unicode_line_ends_are_no_part_of_a_number(spark):
    rows = [(f"u,a,t,1,2,3{end}",) for end in ("", "\x85", "\u2028", "\u2029", " ", "\r", ",x\u2028")]
    found = spark.createDataFrame(rows, "value string").select(grammar.is_valid_line(F.col("value"))).collect()
    assert [r[0] for r in found] == [True, False, False, False, True, True, True]


def test_long_fields_take_linear_time(spark):
    rows = [("u,a,t,1,2," + "7" * 20_000 + "x",)]
    start = time.monotonic()
    assert not spark.createDataFrame(rows, "value string").select(grammar.is_valid_line(F.col("value"))).first()[0]
    assert time.monotonic() - start < 10


def test_quotes_enclose_a_field_only_from_its_start(spark):
    # Made-up export lines.
    lines = ['7,5" board,t,1,2,3', '"a,b",c', '"say ""x""",', "," + '"' * 40_000 + ",z"]
    df = spark.createDataFrame([(x, "f.csv") for x in lines], "line string, file string")
    got = [r[0] for r in df.select(exports.split_fields(F.col("line"), F.col("file"))).collect()]
    assert got[:3] == [["7", '5" board', "t", "1", "2", "3"], ["a,b", "c"], ['say "x"', ""]]
    assert len(got[3]) == 3


def test_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("f", 1, "x\r\r"), ("f", 2, "y\r")], "file_name string, line_no int, value string")
    assert [bytes(r.value) for r in replay.line_messages(df).orderBy("line_no").collect()] == [b"x\r", b"y"]


def test_totals_merge_can_stop_after_listing_its_files(spark, scratch):
    store = f"{scratch}/store"
    old = spark.sql("select 'u' user, 2.0D x_sum, 1L reading_count, timestamp'2026-03-01' updated_at")
    totals.init_store(old, store)
    stopped = spark.createDataFrame([("f", "merge-stopped")], "file_name string, attempt string")
    stopped.write.mode("append").parquet(f"{store}/applied")
    lines = spark.sql("select 1L line_id, 'f' file_name, 1 line_no, timestamp'2026-03-02' arrived_at, 'u,a,t,1,2,3' value")
    for _ in range(2):
        assert totals.merge_lines(spark, store, lines).first().x_sum == 3.0
