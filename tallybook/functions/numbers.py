"""Number readers, safe ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.text import trim_ws

# Leading decimal number after optional white space: sign, digits with an
# optional fraction or a fraction alone, optional exponent.
LEADING_DECIMAL_PATTERN = r"^[\s\p{Z}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
# Leading integer after optional white space.
LEADING_INTEGER_PATTERN = r"^[\s\p{Z}]*([+-]?\d+)"
# A whole trimmed value that is a plain decimal number.
STRICT_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def leading_decimal(c: Column | str, default: float = 0.0) -> Column:
    """Read the longest leading decimal number of a string as a double.

    ``12abc`` is 12, ``1,299`` is 1, ``1e3`` is 1000, ``.5`` is 0.5; no
    number, or zero, gives ``default``.
    """
    value = F.regexp_extract(_col(c), LEADING_DECIMAL_PATTERN, 1).try_cast("double")
    return F.coalesce(F.nullif(value, F.lit(0.0)), F.lit(float(default)))


def leading_integer_double(c: Column | str, default: float = 1.0) -> Column:
    """Leading optional sign and digits as a double; none or zero gives ``default``.

    Kept as a double so that an over-long digit string still fails a range check.
    """
    value = F.regexp_extract(_col(c), LEADING_INTEGER_PATTERN, 1).try_cast("double")
    return F.coalesce(F.nullif(value, F.lit(0.0)), F.lit(float(default)))


def leading_integer(c: Column | str, default: int = 1) -> Column:
    """Leading optional sign and digits as a BIGINT; none or zero gives ``default``.

    ``2.9`` is 2, ``x`` is 1, ``0`` is 1 and ``-1`` stays -1.
    """
    return leading_integer_double(c, float(default)).try_cast("bigint")


def strict_number(c: Column | str) -> Column:
    """The whole trimmed text read as a plain decimal number (double), else null.

    Commas, currency symbols and spreadsheet error codes do not parse.
    """
    t = trim_ws(c)
    return F.when(t.rlike(STRICT_DECIMAL_PATTERN), t.try_cast("double"))


def strict_decimal(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """As :func:`strict_number`, as a decimal of ``dtype``; null when it does not fit."""
    return strict_number(c).try_cast(dtype)


def safe_divide(a: Column, b: Column, default: float = 0.0) -> Column:
    """``a / b`` as a double, ``default`` when ``b`` is zero or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(float(default)))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals the way pandas does:
    scale, round to the nearest even integer, unscale."""
    scale = float(10**digits)
    return F.rint(x.cast("double") * scale) / scale


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
