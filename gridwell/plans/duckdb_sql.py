"""Shared fragments of the DuckDB oracle SQL kept beside the queries.

White space follows Python's str.isspace (Unicode separators, ASCII controls 9-13,
U+001C..U+001F, U+0085).
"""

WS_CLASS = r"[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]"
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{WS_CLASS}*'))"


def number_sql(text: str) -> str:
    """Finite double of strictly numeric text (after stripping), else NULL."""
    s = strip_sql(text)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') AND isfinite(TRY_CAST({s} AS DOUBLE))"
        f" THEN TRY_CAST({s} AS DOUBLE) END)"
    )
