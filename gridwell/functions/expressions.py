"""Scalar column expressions with the exact semantics the pipeline needs.

Spark's obvious built-ins differ in small ways from the behaviour these rules require, so
each helper below states what it matches and stays a native (code-generated) expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 characters Python's str.isspace() accepts, in code-point order: tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F, space, U+0085, no-break space,
# U+1680, U+2000..U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
PY_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A strictly numeric text: optional sign, digits with an optional fraction or a leading-dot
# fraction, optional exponent.  No thousands separators, no type suffixes, no NaN/Infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date texts, each matched against the whole value.
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space the way Python's ``str.strip()`` does.

    Spark's one-argument ``trim`` removes only U+0020; trimming the whole set of Python
    white-space characters also removes tabs, line breaks, no-break and em spaces, and the
    separators U+001C..U+001F.
    """
    return F.trim(_col(c), F.lit(PY_WHITESPACE))


def is_blank(c) -> Column:
    """True when the value is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def to_double_or_null(c) -> Column:
    """A double, with NaN and the infinities turned into null."""
    c = _col(c).cast(T.DoubleType())
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c) -> Column:
    """Parse strictly numeric text (after stripping) into a finite double, else null.

    ``try_cast`` alone would accept ``1d``, ``0x1p3`` or ``NaN``; the pattern guard rejects
    them, and values that overflow to infinity become null.
    """
    s = strip(_col(c).cast(T.StringType()))
    return to_double_or_null(F.when(s.rlike(NUMBER_PATTERN), s.try_cast(T.DoubleType())))


def parse_date(c) -> Column:
    """Parse a date written as the whole text in one of DATE_FORMATS; null otherwise.

    Impossible calendar days are rejected; a time of day is dropped.
    """
    s = _col(c).cast(T.StringType())
    parsed = None
    for pattern, fmt in DATE_FORMATS:
        branch = F.when(s.rlike(pattern), F.try_to_timestamp(s, F.lit(fmt)))
        parsed = branch if parsed is None else F.coalesce(parsed, branch)
    return F.to_date(parsed)


def value_as_number(c, data_type: T.DataType) -> Column:
    """Volume of a record column that may be typed (numeric) or raw text."""
    if isinstance(data_type, T.NumericType):
        return to_double_or_null(_col(c))
    return parse_number(c)


def value_as_date(c, data_type: T.DataType) -> Column:
    """Date of a record column that may be typed (date/timestamp) or raw text."""
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(_col(c))
    return parse_date(c)


def round_half_even(c, places: int) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, ties to even.

    This is Python's ``round(x, places)``: 2.675 is stored as 2.67499999... and rounds to
    2.67, where Spark's ``round`` gives 2.68.  The product ``x * 10**places`` is computed with
    its rounding error (Dekker's error-free product), so a product that lands exactly on a
    half only because of rounding is pushed to the side the exact value lies on.
    From 2**45 on, the fraction is rounded by itself, as the product would lose its last bits;
    from 2**52 on, a double has no fraction.
    """
    whole_value = _col(c).cast(T.DoubleType())
    size = F.abs(whole_value)
    whole = F.when(size >= F.lit(2.0**45), F.signum(whole_value) * F.floor(F.least(size, F.lit(2.0**52)))).otherwise(F.lit(0.0))
    x = whole_value - whole
    k = float(10**places)
    p = x * F.lit(k)
    split = x * F.lit(134217729.0)  # 2**27 + 1, Veltkamp split
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    rounded = F.when(on_half & (err != 0), p + F.signum(err) * F.lit(0.5)).otherwise(nearest)
    result = rounded / F.lit(k)
    # keep NaN/inf/null as they are
    return F.when(F.isnan(whole_value) | (size >= F.lit(2.0**52)), whole_value).otherwise(whole + result)


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a naive datetime, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a timestamp without zone, zone-independent."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", epoch, _col(c).cast(T.TimestampNTZType()))
