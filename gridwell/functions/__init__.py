"""Column expressions shared by the operators.  All are native Spark expressions."""

from gridwell.functions.expressions import (
    is_blank,
    parse_date,
    parse_number,
    round_half_even,
    strip,
    to_double_or_null,
)

__all__ = ["is_blank", "parse_date", "parse_number", "round_half_even", "strip", "to_double_or_null"]
