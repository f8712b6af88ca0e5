"""Scalar expressions: Python-compatible stripping, strict parsing and exact rounding."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridwell.functions.expressions import is_blank, parse_date, parse_number, round_half_even, strip


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_matches_python(spark):
    values = ["  a ", " b ", "\tc\n", "\x1cd\x1f", "e", "", "   ", "x y"]
    got = [r[0] for r in one_column(spark, values).select(strip("v")).collect()]
    assert got == [v.strip() for v in values]


def test_is_blank(spark):
    values = [None, "", "  ", "\t\n", " ", "\x1c", "a", " a "]
    got = [r[0] for r in one_column(spark, values).select(is_blank("v")).collect()]
    assert got == [True, True, True, True, True, True, False, False]


def test_parse_number_is_strict(spark):
    cases = {
        "1.5": 1.5,
        " 12.50 ": 12.5,
        "-0.00": -0.0,
        "1.2e+03": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
        "1,000": None,
        "1d": None,
        "-": None,
        "n/a": None,
        "NaN": None,
        "Infinity": None,
        "-inf": None,
        "12.5e": None,
        "0x1p3": None,
        "1e999": None,
        "": None,
        None: None,
    }
    got = [r[0] for r in one_column(spark, list(cases)).select(parse_number("v")).collect()]
    assert got == list(cases.values())


def test_parse_date_formats(spark):
    cases = {
        "2024-01-31": dt.date(2024, 1, 31),
        "2024-01-31 10:11:12": dt.date(2024, 1, 31),
        "02/29/2024": dt.date(2024, 2, 29),
        "0999-12-01": dt.date(999, 12, 1),
        "2024-02-30": None,
        "2023-02-29": None,
        "13/01/2024": None,
        "2024-1-5": None,
        " 2024-01-01": None,
        "not-a-date": None,
        "": None,
        None: None,
    }
    got = [r[0] for r in one_column(spark, list(cases)).select(parse_date("v")).collect()]
    assert got == list(cases.values())


def test_round_half_even_known_values(spark):
    cases = [2.675, 1.005, 0.125, 0.375, -2.675, 1234.5678, 2.5e-3, -0.000001, 0.0]
    got = [r[0] for r in one_column(spark, cases, "double").select(round_half_even("v", 2)).collect()]
    assert got == [round(x, 2) for x in cases]
    assert got[0] == 2.67


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
            st.integers(min_value=-10**7, max_value=10**7).map(lambda n: n / 1000 + 0.0005),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda n: n / 8),
        ),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([2, 4]),
)
def test_round_half_even_matches_python_round(spark, values, places):
    got = [r[0] for r in one_column(spark, values, "double").select(round_half_even("v", places)).collect()]
    want = [round(x, places) for x in values]
    for a, b in zip(got, want):
        assert a == b or (math.isclose(a, b) and abs(a) > 2**52 / 10**places)


def test_round_keeps_null_and_nan(spark):
    got = one_column(spark, [None, float("nan")], "double").select(round_half_even("v", 2).alias("r")).collect()
    assert got[0]["r"] is None and math.isnan(got[1]["r"])
