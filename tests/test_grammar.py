import math
import random

import pytest
from pyspark.sql import functions as F

from java_double import read_java_double, read_reading_line
from motionframe.functions.grammar import BAD_NUMBER, TOO_FEW_FIELDS, is_java_double, java_double, parse_lines

# Made-up lines for the test, valid and deliberately malformed ones.
LINES = [
    ("7,Walking,100,0.5,1,2", True, None),
    ("7,Walking,100,0.5,1,2,extra", True, None),
    (" 7 ,Walking,100, 0.5 ,1e1,2d", True, None),
    (",,,1,2,3", True, None),
    ("7,Walking,100,NaN,1,2", True, None),
    ("7,Walking,100,0x1p3,12.5f,-Infinity", True, None),
    ("7,Walking,100,0.5,1,2\r", True, None),
    ("7,Walking,100,0.5,1,2,extra\r", True, None),
    ("7,Walking,100,0.5,1", False, TOO_FEW_FIELDS),
    ("7,Walking,100,0.5,1,", False, BAD_NUMBER),
    ("7,Walking,100,,1,2", False, BAD_NUMBER),
    ("7,Walking,100,0.5,1,2;", False, BAD_NUMBER),
    ("user,activity,timestamp,xaxis,yaxis,zaxis", False, BAD_NUMBER),
    ("", False, TOO_FEW_FIELDS),
    ('"7,a",Walking,2024-01-01 01:00:00,0.5,1,2', False, BAD_NUMBER),
    ("7,Walking,100,inf,1,2", False, BAD_NUMBER),
    ("7,Walking,100,nan,1,2", False, BAD_NUMBER),
    ("7,Walking,100,1,5,1,2", True, None),
    ("7,Walking,100,n/a,1,2", False, BAD_NUMBER),
    ("7,Walking,100,1_0,1,2", False, BAD_NUMBER),
    ("7,Walking,100, 0.5,1,2", False, BAD_NUMBER),
]


def test_line_verdicts_and_reasons(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(LINES)], "id int, value string")
    rows = {r.id: r for r in parse_lines(df).collect()}
    for i, (line, valid, reason) in enumerate(LINES):
        assert rows[i].is_valid == valid, line
        assert rows[i].reject_reason == reason, line
        expected = read_reading_line(line)
        assert (expected is not None) == valid, line
        if valid:
            got = (rows[i].user, rows[i].activity, rows[i].timestamp, rows[i].xaxis, rows[i].yaxis, rows[i].zaxis)
            for a, b in zip(got, expected):
                assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), line


def test_padded_user_kept_verbatim(spark):
    df = spark.createDataFrame([(" 7 ,Walking,100, 0.5 ,1e1,2d",)], "value string")
    row = parse_lines(df).first()
    assert (row.user, row.xaxis, row.yaxis, row.zaxis) == (" 7 ", 0.5, 10.0, 2.0)


# Fragments that random made-up number texts are built from.
NUMBER_PIECES = ["0", "1", "9", "12", ".", "e", "E", "+", "-", "x", "X", "p", "P", "a", "f", "F", "d", "D",
                 " ", "\t", "\r", "NaN", "Infinity", "inf", "nan", "0x", "1.5", "_", " ", "\x01"]


def _random_numbers(count, seed=11):
    rnd = random.Random(seed)
    out = set()
    while len(out) < count:
        out.add("".join(rnd.choice(NUMBER_PIECES) for _ in range(rnd.randint(0, 6))))
    return sorted(out)


def test_number_grammar_matches_hand_written_reader(spark):
    texts = _random_numbers(4000) + ["1e400", "4.9e-325", "0x1.fffffffffffffp1023", "0X.8P1", "+.5e+2", "5.", "-0.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", is_java_double(F.col("t")).alias("ok"), java_double(F.col("t")).alias("v")).collect()
    accepted = 0
    for row in got:
        want = read_java_double(row.t)
        assert row.ok == (want is not None), repr(row.t)
        if want is None:
            assert row.v is None
        else:
            accepted += 1
            assert row.v == want or (math.isnan(row.v) and math.isnan(want)), repr(row.t)
    assert accepted > 100


def test_whole_line_pattern_matches_field_reading(spark):
    rnd = random.Random(5)
    numbers = _random_numbers(300, seed=3)
    lines = []
    for _ in range(3000):
        fields = [rnd.choice(["u", "", " 1207 "]), rnd.choice(["Walking", "x\"y"]), "t"]
        fields += [rnd.choice(numbers) for _ in range(rnd.randint(0, 4))]
        lines.append(",".join(fields))
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, value string")
    for row in parse_lines(df).collect():
        want = read_reading_line(lines[row.id])
        assert row.is_valid == (want is not None), repr(lines[row.id])
        if want is not None:
            for a, b in zip((row.xaxis, row.yaxis, row.zaxis), want[3:]):
                assert a == b or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("text", ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"])
def test_special_values(spark, text):
    v = spark.createDataFrame([(text,)], "t string").select(java_double(F.col("t"))).first()[0]
    want = read_java_double(text)
    assert (math.isnan(v) and math.isnan(want)) or v == want
