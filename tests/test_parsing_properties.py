"""Text parsing against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.functions import decimal_text, event_timestamp, integer_part

DECIMAL = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*")
TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")

number_text = st.text(alphabet="0123456789.+- \te,x", max_size=8)
time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.builds(
        lambda y, m, d, h, rest: f"{y:04d}-{m:02d}-{d:02d} {h:02d}{rest}",
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.sampled_from([":00:00", ":30:59 UTC", ":0", "", ":00:60", "/x"]),
    ),
    # Year 0000 reads as a time in Spark but has no Python datetime.
    st.text(alphabet="0123456789-: /", max_size=22).filter(lambda s: not s.startswith("0000")),
)


def expected_decimal(s: str):
    return float(s.strip()) if s is not None and DECIMAL.fullmatch(s) else None


def expected_integer(s: str):
    if s is None or not DECIMAL.fullmatch(s):
        return None
    value = int(decimal.Decimal(s.strip()))
    return value if -(2**31) <= value < 2**31 else None


def expected_time(s: str):
    head = s[:19]
    if not TIME.fullmatch(head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=15, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_numbers_parse_like_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", decimal_text("s").alias("d"), integer_part("s").alias("i")).collect()
    for row in got:
        assert row["d"] == expected_decimal(row["s"]), row["s"]
        assert row["i"] == expected_integer(row["s"]), row["s"]


@settings(max_examples=15, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=60))
def test_event_times_parse_like_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for row in df.select("s", event_timestamp("s").alias("t")).collect():
        assert row["t"] == expected_time(row["s"]), row["s"]
