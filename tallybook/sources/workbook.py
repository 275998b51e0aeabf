"""Loading the all-text workbook export of the ledger.

The export holds every cell as text.  Loading parses the DATE cell in the
four layouts people type, drops rows whose date does not parse, reads the
money cells strictly (``1,299`` or ``#REF!`` read as 0) and re-cases the
retailer and brand names.  Everything is a column expression over each
row, so loading is one narrow stage over the export's splits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions import strict_decimal, strict_number, title_case_letters, trim_ws
from tallybook.sources.tables import LEDGER_COLUMNS, MONEY

# Accepted layouts of the DATE cell, tried in this order; month names are
# English abbreviations in any case.
SALE_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MMM-yyyy", "dd/MM/yyyy"]
# Layout of the export's arrival cell.
TIME_STAMP_FORMAT = "dd-MMM-yyyy HH:mm"

# The export's columns in the sheet's order.
EXPORT_COLUMNS = [
    "retailer_name", "store_code", "bill_no", "sale_date", "week", "fy", "stock_no",
    "brand", "style_code", "category_group", "sub_category", "size", "colour",
    "season", "slevees", "core_non_core", "fit", "mrp", "qty", "mrp_value",
    "discount", "bill_val", "time_stamp",
]


def parse_sale_date(c: Column | str) -> Column:
    """The first accepted layout that reads the trimmed text as a real date
    and time, as a UTC timestamp; null when none does."""
    text = trim_ws(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in SALE_DATE_FORMATS])


def normalize_headers(sheet: DataFrame) -> DataFrame:
    """Column names as the loader knows them. A heading names the export column
    of the same letters, so ``Store Code`` and ``STORECODE`` are ``store_code``,
    and ``DATE`` is ``sale_date``; others get an underscore between words."""
    known = {c.replace("_", ""): c for c in EXPORT_COLUMNS}
    if "sale_date" not in sheet.columns:
        known["date"] = "sale_date"
    words = [re.findall(r"[0-9a-z]+", c.lower()) for c in sheet.columns]
    return sheet.toDF(*(known.get("".join(w), "_".join(w)) for w in words))


def _money(*columns: str) -> dict[str, Column]:
    return {c: F.coalesce(strict_decimal(c), F.lit(0).cast(MONEY)) for c in columns}


def _quantity() -> Column:
    return F.coalesce(strict_number("qty").try_cast("int"), F.lit(1))


def load_workbook(sheet: DataFrame) -> DataFrame:
    """Typed, cleaned rows of the export; rows with an unreadable date are dropped."""
    sheet = normalize_headers(sheet)
    fixed = {
        "retailer_name": title_case_letters("retailer_name"),
        "brand": F.upper(trim_ws("brand")),
        "qty": _quantity(),
        **_money("mrp", "mrp_value", "bill_val"),
    }
    cols = []
    for c in EXPORT_COLUMNS:
        if c == "sale_date":
            cols.append(F.col("_sale_at").alias("sale_at"))
        else:
            cols.append(fixed[c].alias(c) if c in fixed else F.col(c))
    return sheet.withColumn("_sale_at", parse_sale_date("sale_date")).filter(F.col("_sale_at").isNotNull()).select(*cols)


def workbook_as_ledger(loaded: DataFrame) -> DataFrame:
    """Loaded export rows in the ledger's layout, so the ledger reports run
    over them: week as a number, discount as money, the core column under
    its ledger name and the arrival cell as an instant."""
    return loaded.select(
        "retailer_name", "store_code", "bill_no", "sale_at",
        strict_number("week").try_cast("int").alias("week"),
        "fy", "stock_no", "brand", "style_code", "category_group", "sub_category", "size",
        "colour", "season", "slevees", F.col("core_non_core").alias("core"), "fit",
        "mrp", "qty", "mrp_value",
        strict_decimal("discount").alias("discount"),
        "bill_val",
        F.try_to_timestamp(trim_ws("time_stamp"), F.lit(TIME_STAMP_FORMAT)).alias("ts"),
    )


def sheet_history(sheet: DataFrame) -> DataFrame:
    """The dated rows of an export in the ledger's columns and types, with all
    texts as exported; the ledger's clean-up puts them in their stored form."""
    week = trim_ws("week")
    fixed = {
        "sale_at": parse_sale_date("sale_date"),
        "week": F.when(week.rlike(r"^[+-]?[0-9]+$"), week.try_cast("int")),
        "core": F.col("core_non_core"),
        "qty": _quantity(),
        "ts": F.try_to_timestamp(trim_ws("time_stamp"), F.lit(TIME_STAMP_FORMAT)),
        **_money("mrp", "mrp_value", "discount", "bill_val"),
    }
    return normalize_headers(sheet).select(*(fixed[c].alias(c) if c in fixed else F.col(c) for c in LEDGER_COLUMNS)).filter("sale_at is not null")


def undated_rows(sheet: DataFrame) -> DataFrame:
    """The rows of an export whose date can't be read, for correction."""
    return normalize_headers(sheet).filter(parse_sale_date("sale_date").isNull())
