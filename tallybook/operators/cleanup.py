"""Nightly clean-up of the stored ledger.

Hand-keyed rows arrive with retailer names in any case, brands in title or
lower case and missing week or fiscal-year cells.  The clean-up rewrites
every row -- repeated rows included -- with retailer names re-cased,
brands upper-cased and the missing calendar cells filled from the sale
date.  Every rule maps a clean value to itself, so a second run changes
nothing.  It is a pure projection: no shuffle, and the rows keep their
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import fiscal_year, iso_week, title_case_tokens, trim_padded, utc_date
from tallybook.sources.storage import materialize
from tallybook.sources.tables import LEDGER_COLUMNS

#: Columns that the clean-up leaves alone and in which few different sales agree.
SALE_KEY = ["bill_no", "store_code", "ts", "style_code", "size", "colour"]
#: So many keys of repeated sales are sent to every task at most: some 30 MB.
MOST_SENT_KEYS = 1_000_000


def clean_ledger(ledger: DataFrame, *others: str) -> DataFrame:
    """The 23 ledger columns with the nightly rules applied, after ``others``."""
    day = utc_date("sale_at")
    has_day = F.col("sale_at").isNotNull()
    week_missing = F.col("week").isNull() | (F.col("week") == 0)
    fy_missing = F.col("fy").isNull() | (F.col("fy") == "")
    fixed = {
        "retailer_name": title_case_tokens("retailer_name"),
        "brand": F.upper(trim_padded("brand")),
        "week": F.when(week_missing & has_day, iso_week(day)).otherwise(F.col("week")).cast("int"),
        "fy": F.when(fy_missing & has_day, fiscal_year(day)).otherwise(F.col("fy")),
    }
    return ledger.select(*others, *[fixed[c].alias(c) if c in fixed else F.col(c) for c in LEDGER_COLUMNS])


def _by_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows in two parts: those that may be of a repeated sale, and
    those that surely aren't, which need not be grouped.

    Grouping whole rows moves and compares the whole ledger, though few sales
    are repeated.  So a short key is counted first; only rows that share one
    can be of the same sale, before the clean-up and after it.  With too many
    repeats to look up, every row with a bill number may be one.
    """
    key = F.when(F.col("bill_no").isNotNull(), F.xxhash64(*SALE_KEY))
    keyed = rows.withColumn("sale_key", key)
    several = keyed.filter("sale_key is not null").groupBy("sale_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    several = materialize(several.select("sale_key"), "repeated_sales")
    if several.count() > MOST_SENT_KEYS:
        return rows.filter("bill_no is not null"), rows.filter("bill_no is null")
    several = F.broadcast(several)
    return keyed.join(several, "sale_key", "left_semi").drop("sale_key"), keyed.join(several, "sale_key", "left_anti").drop("sale_key")


def closed_ledger(rows: DataFrame) -> DataFrame:
    """Ledger rows and their ``seq`` with the nightly rules applied and each
    repeated sale held once (see :func:`counted_sales`).  A sale that also has
    a row without a ``seq`` has none."""
    repeats, others = (clean_ledger(part, "seq") for part in _by_repeats(rows))
    held = repeats.groupBy(*LEDGER_COLUMNS).agg(F.when(F.count("seq") == F.count("*"), F.min("seq")).alias("seq"))
    return held.unionByName(others)


def counted_sales(ledger: DataFrame) -> DataFrame:
    """The ledger with each sale once and ``copies``, the number of its rows.

    Rows are the same sale when they have a bill number and agree in every
    column. Rows without a bill number may be two like sales keyed by hand, so
    each stays a sale of its own.
    """
    repeats, others = _by_repeats(ledger.select(*LEDGER_COLUMNS))
    counted = repeats.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.unionByName(others.withColumn("copies", F.lit(1).cast("long")))


def repeated_sales(counted: DataFrame) -> DataFrame:
    """The sales stored more than once, with the revenue they overstate."""
    excess = (F.col("copies") - 1).cast("decimal(10,0)") * F.coalesce("bill_val", F.lit(0).cast("decimal(18,2)"))
    return counted.filter("copies > 1").select(
        "bill_no", "retailer_name", "store_code", "style_code", "sale_at", "bill_val", "copies", excess.cast("decimal(28,2)").alias("excess_revenue")
    )


REPEATED_SALES_SQL = f"""
SELECT bill_no, retailer_name, store_code, style_code, sale_at, bill_val, COUNT(*) AS copies,
       CAST((COUNT(*) - 1) * COALESCE(bill_val, 0) AS DECIMAL(28,2)) AS excess_revenue
FROM ledger WHERE bill_no IS NOT NULL GROUP BY {", ".join(LEDGER_COLUMNS)} HAVING COUNT(*) > 1
"""
