"""Text cleaning: trimming, the two title cases and amount labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including tabs and Unicode spaces.
TRIM_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
PADDED_PATTERN = r"^[\s\p{Z}]|[\s\p{Z}]$"

# Tokens for the ingest title case: a run starting at an ASCII word
# character up to the next white space, or a run of anything else.
_TOKEN_PATTERN = r"([A-Za-z0-9_]\S*|[^A-Za-z0-9_]+)"
# What keeps a text from being words of ASCII characters, parted by spaces, that
# each start with a word character: there, tokens are simply the words.
_NOT_PLAIN_WORDS = r"[^ -~]|^ | $|(?:^| )[^A-Za-z0-9_ ]"

# Tokens for the loader title case: runs of letters and runs of non-letters.
_LETTER_RUN_PATTERN = r"(\p{L}+|\P{L}+)"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def trim_padded(c: Column | str) -> Column:
    """As trim_ws, in half the time where few values have such white space: it
    is looked for first, and only values that have some are rewritten."""
    return F.when(_col(c).rlike(PADDED_PATTERN), trim_ws(c)).otherwise(_col(c))


def clean_key(c: Column | str) -> Column:
    """Trimmed, upper-cased grouping key; null stays null."""
    return F.upper(trim_ws(c))


def clean_key_or_null(c: Column | str) -> Column:
    """As clean_key, with an empty result folded into null."""
    return F.nullif(clean_key(c), F.lit(""))


def _recase(tokens: Column, starts_word: str) -> Column:
    return F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(
                t.rlike(starts_word),
                F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
            ).otherwise(t),
        ),
        "",
    )


def title_case_tokens(c: Column | str) -> Column:
    """Ingest title case: each run from an ASCII word character to the next
    white space gets an upper-case first character and a lower-case rest.

    ``(new) 7eleven`` becomes ``(New) 7eleven``; ``o'brien's`` becomes
    ``O'brien's``.  Input is trimmed first; null stays null.
    """
    t = trim_ws(c)
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("string"))
        .when(~_col(c).rlike(_NOT_PLAIN_WORDS), F.initcap(_col(c)))
        .otherwise(_recase(F.regexp_extract_all(t, F.lit(_TOKEN_PATTERN), 1), "^[A-Za-z0-9_]"))
    )


def title_case_letters(c: Column | str) -> Column:
    """Loader title case: every run of letters gets an upper-case first
    letter and a lower-case rest, so ``o'brien's`` becomes ``O'Brien'S``
    and ``7eleven`` becomes ``7Eleven``.  Input is trimmed first.
    """
    t = trim_ws(c)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        _recase(F.regexp_extract_all(t, F.lit(_LETTER_RUN_PATTERN), 1), r"^\p{L}")
    )


def indian_amount_label(amount: Column | str) -> Column:
    """Amount with Indian digit grouping: the last three integer digits,
    then groups of two (``1,23,456.5``).  The fraction keeps its digits
    without trailing zeros and is left out when the amount is whole.
    """
    a = _col(amount)
    text = a.cast("decimal(38,2)").cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(text, "^-", "")
    int_part = F.regexp_extract(unsigned, r"^(\d+)", 1)
    frac = F.regexp_replace(F.regexp_extract(unsigned, r"\.(\d+)$", 1), "0+$", "")
    grouped = F.regexp_replace(int_part, r"(\d)(?=(\d\d)+\d$)", "$1,")
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, grouped, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
