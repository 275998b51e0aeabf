"""Column expressions shared by the operators."""

from tallybook.functions.text import (
    clean_key,
    clean_key_or_null,
    indian_amount_label,
    title_case_letters,
    title_case_tokens,
    trim_padded,
    trim_ws,
)
from tallybook.functions.numbers import (
    leading_decimal,
    leading_integer,
    leading_integer_double,
    round_half_even,
    safe_divide,
    strict_decimal,
    strict_number,
)
from tallybook.functions.dates import (
    fiscal_year,
    iso_week,
    utc_date,
    week_start,
)

__all__ = [
    "clean_key",
    "clean_key_or_null",
    "fiscal_year",
    "indian_amount_label",
    "iso_week",
    "leading_decimal",
    "leading_integer",
    "leading_integer_double",
    "round_half_even",
    "safe_divide",
    "strict_decimal",
    "strict_number",
    "title_case_letters",
    "title_case_tokens",
    "trim_padded",
    "trim_ws",
    "utc_date",
    "week_start",
]
