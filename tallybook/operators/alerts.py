"""Scheduled reports as tables: the evening low-sales alert, the weekly
summary with its top stores and brand leaderboard, price alerts and the
latest entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import utc_date
from tallybook.functions.text import indian_amount_label
from tallybook.operators.measures import REVENUE, revenue_sum, since

DAILY_TARGET = 5000
HIGH_MRP_THRESHOLD = 50000


def latest_sale_day(ledger: DataFrame) -> dt.date | None:
    """Latest UTC sale date of the ledger (one scalar read on the driver)."""
    row = ledger.agg(F.max(utc_date("sale_at")).alias("d")).first()
    return row["d"] if row else None


def daily_low_sales_alerts(
    ledger: DataFrame, as_of: dt.date | str | None = None, target: float = DAILY_TARGET
) -> DataFrame:
    """Stores whose revenue on ``as_of`` is strictly below ``target``.

    Stores are the stored (retailer_name, store_code) pairs; a store with no
    rows that day cannot appear.  ``revenue_label`` uses Indian digit grouping.
    """
    day = utc_date("sale_at")
    if as_of is None:
        anchor = ledger.agg(F.max(day).alias("as_of"))
    else:
        anchor = ledger.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    per = (
        since(ledger, anchor)
        .select("retailer_name", "store_code", "bill_val", day.alias("d"))
        .join(F.broadcast(anchor), F.col("d") == F.col("as_of"))
        .groupBy("retailer_name", "store_code")
        .agg(revenue_sum().alias("total_revenue"), F.count(F.lit(1)).alias("total_bills"))
    )
    return per.filter(F.col("total_revenue") < F.lit(target)).withColumn(
        "revenue_label", indian_amount_label("total_revenue")
    )


def _label_sql(x: str) -> str:
    text = f"CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR)"
    unsigned = f"ltrim({text}, '-')"
    int_part = f"split_part({unsigned}, '.', 1)"
    frac = f"rtrim(split_part({unsigned}, '.', 2), '0')"
    grouped = (
        f"CASE WHEN length({int_part}) <= 3 THEN {int_part} ELSE "
        f"regexp_replace(reverse(regexp_replace(reverse(left({int_part}, length({int_part}) - 3)), '(\\d\\d)', '\\1,', 'g')), '^,', '')"
        f" || ',' || right({int_part}, 3) END"
    )
    return (
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {grouped} || "
        f"(CASE WHEN {frac} = '' THEN '' ELSE '.' || {frac} END)"
    )


DAILY_LOW_SALES_ALERTS_SQL = f"""
WITH a AS (SELECT MAX(CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM ledger),
per AS (
  SELECT retailer_name, store_code, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS total_revenue, COUNT(*) AS total_bills
  FROM ledger, a WHERE CAST(sale_at AT TIME ZONE 'UTC' AS DATE) = a.as_of GROUP BY 1, 2)
SELECT retailer_name, store_code, total_revenue, total_bills, {_label_sql('total_revenue')} AS revenue_label
FROM per WHERE total_revenue < 5000
"""


def default_report_instant(ledger: DataFrame) -> dt.datetime | None:
    """Midnight (UTC) after the latest sale day: the weekly report's default run time."""
    d = latest_sale_day(ledger)
    return None if d is None else dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0, 0))


def weekly_window(ledger: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows with ``as_of - 7 days <= sale_at < as_of``."""
    end = F.lit(as_of).cast("timestamp")
    return ledger.filter((F.col("sale_at") >= end - F.expr("INTERVAL 7 DAYS")) & (F.col("sale_at") < end))


def weekly_summary(ledger: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Revenue of the seven days before ``as_of``: one 'total' row, one row
    per brand and one per (retailer_name, store_code), keys as stored."""
    if as_of is None:
        as_of = default_report_instant(ledger)
    w = weekly_window(ledger, as_of).select("brand", "retailer_name", "store_code", "bill_val")
    total = w.agg(revenue_sum().alias("revenue")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("brand"),
        F.lit(None).cast("string").alias("retailer_name"),
        F.lit(None).cast("string").alias("store_code"),
        "revenue",
    )
    parts = w.groupingSets([["brand"], ["retailer_name", "store_code"]], "brand", "retailer_name", "store_code").agg(
        revenue_sum().alias("revenue"), F.grouping_id().alias("gid")
    )
    levels = parts.select(
        F.when(F.col("gid") == 3, F.lit("brand")).otherwise(F.lit("store")).alias("level"),
        "brand",
        "retailer_name",
        "store_code",
        "revenue",
    )
    return total.unionByName(levels)


def weekly_summary_sql(as_of: str | None = None) -> str:
    """DuckDB statement of :func:`weekly_summary` at instant ``as_of`` (UTC),
    by default midnight after the latest sale day."""
    latest = "(SELECT CAST(MAX(CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' FROM ledger)"
    end = latest if as_of is None else f"TIMESTAMPTZ '{as_of}+00'"
    return f"""
WITH w AS (SELECT * FROM ledger WHERE sale_at >= {end} - INTERVAL 7 DAY AND sale_at < {end})
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS brand, CAST(NULL AS VARCHAR) AS retailer_name,
       CAST(NULL AS VARCHAR) AS store_code, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue FROM w
UNION ALL
SELECT 'brand', brand, NULL, NULL, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) FROM w GROUP BY brand
UNION ALL
SELECT 'store', NULL, retailer_name, store_code, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) FROM w GROUP BY retailer_name, store_code
"""


def weekly_top_stores(ledger: DataFrame, as_of: dt.datetime | str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores of the weekly window."""
    stores = weekly_summary(ledger, as_of).filter(F.col("level") == "store")
    order = [F.desc("revenue"), F.asc_nulls_first("retailer_name"), F.asc_nulls_first("store_code")]
    top = stores.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "retailer_name", "store_code", "revenue"
    )


def weekly_top_stores_sql(as_of: str | None = None, k: int = 5) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, retailer_name ASC NULLS FIRST, store_code ASC NULLS FIRST) AS INTEGER) AS position,
       retailer_name, store_code, revenue
FROM ({weekly_summary_sql(as_of)}) WHERE level = 'store'
QUALIFY position <= {k}
"""


def weekly_brand_leaderboard(ledger: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every brand of the weekly window, by revenue."""
    brands = weekly_summary(ledger, as_of).filter(F.col("level") == "brand")
    order = Window.orderBy(F.desc("revenue"), F.asc_nulls_first("brand"))
    return brands.select(F.row_number().over(order).alias("position"), "brand", "revenue")


def weekly_brand_leaderboard_sql(as_of: str | None = None) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, brand ASC NULLS FIRST) AS INTEGER) AS position, brand, revenue
FROM ({weekly_summary_sql(as_of)}) WHERE level = 'brand'
"""


def high_mrp_alerts(ledger: DataFrame, threshold: float = HIGH_MRP_THRESHOLD) -> DataFrame:
    """Stored sales priced above ``threshold`` per unit, with gross total."""
    return ledger.filter(F.col("mrp") > F.lit(threshold)).select(
        "store_code",
        "style_code",
        "bill_no",
        "sale_at",
        "mrp",
        (F.col("mrp") * F.col("qty")).cast(REVENUE).alias("gross_total"),
    )


HIGH_MRP_ALERTS_SQL = """
SELECT store_code, style_code, bill_no, sale_at, mrp, CAST(mrp * qty AS DECIMAL(28,2)) AS gross_total
FROM ledger WHERE mrp > 50000
"""


def recent_entries(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest-arrived rows, by ``ts`` then ``bill_no`` descending."""
    order = [F.desc("ts"), F.desc_nulls_last("bill_no")]
    top = (
        ledger.filter(F.col("ts").isNotNull())
        .select("ts", "bill_no", "retailer_name", "store_code", "style_code", "mrp", "qty", "bill_val")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *top.columns)


RECENT_ENTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, bill_no DESC NULLS LAST) AS INTEGER) AS position,
       ts, bill_no, retailer_name, store_code, style_code, mrp, qty, bill_val
FROM ledger WHERE ts IS NOT NULL
QUALIFY position <= 20
"""


def zero_mrp_flags(ledger: DataFrame) -> DataFrame:
    """Stored sales whose unit price is exactly zero (a blank price is not flagged)."""
    return ledger.filter(F.col("mrp") == 0).select(
        "retailer_name", "store_code", "bill_no", "sale_at", "style_code", "qty", "bill_val"
    )


ZERO_MRP_FLAGS_SQL = """
SELECT retailer_name, store_code, bill_no, sale_at, style_code, qty, bill_val FROM ledger WHERE mrp = 0
"""
