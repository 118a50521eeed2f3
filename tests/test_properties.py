"""Property tests: generated dates round-trip, lenient numbers match plain Python."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.functions import columns as C

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=200, max_size=200),
       st.lists(st.sampled_from(["full", "short", "upper"]), min_size=200, max_size=200))
def test_written_dates_round_trip(spark, dates, styles):
    texts = []
    for d, style in zip(dates, styles):
        name = MONTHS[d.month - 1]
        name = {"full": name, "short": name[:3], "upper": name.upper()}[style]
        texts.append((f"{name} {d.day}, {d.year:04d}", d))
    df = spark.createDataFrame(texts, "t string, d date")
    parts = C.added_date_parts("t")
    got = df.select("d", parts["effective_date"].alias("lenient"), C.strict_date("t").alias("strict")).collect()
    for r in got:
        assert r.lenient == r.d and r.strict == r.d


def _lenient(text):
    if text is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)[ \t\n\x0b\f\r]*", text):
        return None
    value = int(Decimal(text.strip(" \t\n\x0b\f\r")))
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet=" +-.0123456789e\t", max_size=14),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**6, max_value=10**6).map(str),
), min_size=400, max_size=400))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r.s, r.v) for r in df.select("s", C.lenient_int("s").alias("v")).collect()]
    for s, v in got:
        assert v == _lenient(s), repr(s)
