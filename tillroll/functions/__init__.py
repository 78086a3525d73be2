"""Column expressions shared by every table job: text, identifiers, dates,
numbers and exact rounding."""

from tillroll.functions.dates import DEFAULT_DATE_LAYOUTS, DateLayout, parse_date
from tillroll.functions.numbers import (
    half_up_ratio,
    money,
    numeric_text,
    parse_decimal,
    parse_double,
    parse_exact,
    round_half_up,
)
from tillroll.functions.text import (
    blank_to_null,
    clean_label,
    normalize_id,
    normalize_id_or_empty,
    strip_ws,
    title_case,
)

__all__ = [
    "DEFAULT_DATE_LAYOUTS",
    "DateLayout",
    "blank_to_null",
    "clean_label",
    "half_up_ratio",
    "money",
    "normalize_id",
    "normalize_id_or_empty",
    "numeric_text",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_exact",
    "round_half_up",
    "strip_ws",
    "title_case",
]
