"""Property checks: encoding round trips and the valid/rejected split."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from motionframe.functions.grammar import parse_lines
from motionframe.operators import catalog

SIX = "user string, activity string, timestamp string, xaxis double, yaxis double, zaxis double"

# Random made-up readings whose text fields hold no separator.
text = st.text(alphabet=st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)), max_size=12)
number = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from([0.0, -0.0, 5e-324, 1.7976931348623157e308, 1e-5, 12345678.9]),
)
reading = st.tuples(text, text, text, number, number, number)


def _same(a, b):
    if isinstance(a, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    return a == b


@settings(max_examples=5, deadline=None)
@given(st.lists(reading, min_size=1, max_size=60))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, SIX)
    encoded = catalog.encode_lines(df).collect()
    assert len(encoded) == len(rows)
    lines = spark.createDataFrame([(i, r.line) for i, r in enumerate(encoded)], "i int, value string")
    back = {r.i: r for r in parse_lines(lines).collect()}
    for i, r in enumerate(encoded):
        b = back[i]
        assert b.is_valid
        for name in ("user", "activity", "timestamp", "xaxis", "yaxis", "zaxis"):
            assert _same(getattr(b, name), getattr(r, name)), (name, r.line)


# Random made-up line texts from characters that matter to the grammar.
line_text = st.text(alphabet=st.sampled_from(list("0123456789.,-+eExXpPfdNaIinty \t\r;\"")), max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=80))
def test_valid_and_rejected_lines_partition_the_input(spark, values):
    from motionframe.operators import ingest

    lines = spark.createDataFrame(
        [(i, "f", i, None, v) for i, v in enumerate(values)],
        "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string",
    )
    valid = {r.line_id for r in ingest.valid_readings(lines).collect()}
    rejected = {r.line_id for r in ingest.rejected_lines(lines).collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(len(values)))
