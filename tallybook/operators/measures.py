"""Dashboard measures: whole-ledger cards and revenue by day, store, brand,
retailer, category and sub-category.

A bill is a ledger row, not a distinct bill number, so repeated rows count
each time.  Money sums stay exact decimals; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import utc_date, utc_midnight
from tallybook.functions.numbers import round_half_even, safe_divide
from tallybook.functions.text import clean_key_or_null, title_case_letters, title_case_tokens, trim_padded, trim_ws

REVENUE = "decimal(28,2)"


def revenue_sum(c: str = "bill_val") -> Column:
    """Exact sum of a money column, nulls ignored, 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def ratio(a: Column, b: Column, digits: int = 10) -> Column:
    """``a / b`` as a double rounded half to even at ``digits`` decimals so
    that results do not depend on summation order; 0 for a zero divisor."""
    return round_half_even(safe_divide(a, b), digits)


def dated(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a sale date, with ``sale_date`` as their UTC date."""
    return ledger.filter(F.col("sale_at").isNotNull()).withColumn("sale_date", utc_date("sale_at"))


def since(ledger: DataFrame, first_day: DataFrame) -> DataFrame:
    """Ledger rows sold on the date in ``first_day`` (one row, one column) or
    later.  The date is found first and the scan then gets it as a value, so
    it skips the files and row groups of earlier sales."""
    return ledger.filter(F.col("sale_at") >= first_day.select(utc_midnight(first_day.columns[0])).scalar())


def dashboard_kpis(ledger: DataFrame) -> DataFrame:
    """Revenue, units, bills, average bill value and average unit price."""
    return ledger.agg(
        revenue_sum().alias("total_revenue"),
        F.sum("qty").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("total_bills"),
        ratio(F.coalesce(F.sum("bill_val"), F.lit(0)), F.count(F.lit(1))).alias("avg_bill_value"),
        round_half_even(F.sum("mrp").cast("double") / F.count("mrp"), 10).alias("avg_mrp"),
    )


DASHBOARD_KPIS_SQL = """
SELECT CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(qty) AS BIGINT) AS total_units,
       COUNT(*) AS total_bills,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE round_even(CAST(COALESCE(SUM(bill_val), 0) AS DOUBLE) / COUNT(*) * 1e10, 0) / 1e10 END
         AS avg_bill_value,
       round_even(CAST(SUM(mrp) AS DOUBLE) / COUNT(mrp) * 1e10, 0) / 1e10 AS avg_mrp
FROM ledger
"""


def daily_revenue(ledger: DataFrame, positive_only: bool = False) -> DataFrame:
    """Revenue, units and bills per UTC sale date; with ``positive_only``
    only days whose revenue is above 0."""
    out = dated(ledger).groupBy("sale_date").agg(
        revenue_sum().alias("revenue"),
        F.sum("qty").cast("long").alias("units"),
        F.count(F.lit(1)).alias("bills"),
    )
    return out.filter(F.col("revenue") > 0) if positive_only else out


DAILY_REVENUE_SQL = """
SELECT CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS sale_date,
       CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(qty) AS BIGINT) AS units,
       COUNT(*) AS bills
FROM ledger WHERE sale_at IS NOT NULL
GROUP BY 1
"""


def analysis_rows(ledger: DataFrame) -> DataFrame:
    """Rows as the batch analyses clean them: retailer trimmed and title
    cased per run of letters, rows without sale date, retailer or store
    dropped, with ``sale_date``."""
    return (
        dated(ledger)
        .withColumn("retailer_name", title_case_letters("retailer_name"))
        .filter(F.col("retailer_name").isNotNull() & F.col("store_code").isNotNull())
    )


def store_daily_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue per (retailer_name, store_code, sale_date)."""
    return analysis_rows(ledger).groupBy("retailer_name", "store_code", "sale_date").agg(
        revenue_sum().alias("revenue")
    )


def store_days(ledger: DataFrame) -> DataFrame:
    """Revenue, units and bills per UTC sale day and store code, trimmed and in
    upper case.  Undated rows and rows without a store form groups of their own."""
    return ledger.groupBy(utc_date("sale_at").alias("sale_date"), F.upper(trim_padded("store_code")).alias("store_code")).agg(
        revenue_sum().alias("revenue"), F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"), F.count(F.lit(1)).alias("bills")
    )


# DuckDB has no title case; the loader's per-letter-run title case is
# spelled out with a regex split into letter and non-letter runs.
LETTER_TITLE_SQL = (
    "CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '(\\p{{L}}+|\\P{{L}}+)'),"
    " lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END"
)

TOKEN_TITLE_SQL = (
    "CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '([A-Za-z0-9_]\\S*|[^A-Za-z0-9_]+)'),"
    " lambda t: CASE WHEN regexp_matches(t, '^[A-Za-z0-9_]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END"
)

TRIM_SQL = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

ANALYSIS_ROWS_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE ({LETTER_TITLE_SQL.format(x='retailer_name')} AS retailer_name),
         CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS sale_date
  FROM ledger WHERE sale_at IS NOT NULL)
WHERE retailer_name IS NOT NULL AND store_code IS NOT NULL
"""

STORE_DAILY_REVENUE_SQL = f"""
SELECT retailer_name, store_code, sale_date,
       CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY 1, 2, 3
"""


def brand_key(ledger: DataFrame) -> DataFrame:
    """Rows with a non-null brand, keyed trimmed and upper case."""
    return ledger.filter(F.col("brand").isNotNull()).withColumn("brand", F.upper(trim_ws("brand")))


def brand_totals(ledger: DataFrame) -> DataFrame:
    """Lifetime revenue and units per brand."""
    return brand_key(ledger).groupBy("brand").agg(
        revenue_sum().alias("revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
    )


BRAND_TOTALS_SQL = f"""
SELECT upper({TRIM_SQL.format(x='brand')}) AS brand,
       CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS units
FROM ledger WHERE brand IS NOT NULL GROUP BY 1
"""


def retailer_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue, units and bills per retailer chain; names compare trimmed and
    without case. The first stored form, in the ingest title case, names them."""
    key = F.nullif(F.lower(trim_ws("retailer_name")), F.lit(""))
    return (
        ledger.withColumn("rkey", key)
        .groupBy("rkey")
        .agg(
            F.nullif(F.min(trim_ws("retailer_name")), F.lit("")).alias("stored_name"),
            revenue_sum().alias("revenue"),
            F.sum("qty").cast("long").alias("units"),
            F.count(F.lit(1)).alias("bills"),
        )
        .select(title_case_tokens("stored_name").alias("retailer_name"), "revenue", "units", "bills")
    )


RETAILER_REVENUE_SQL = f"""
SELECT {TOKEN_TITLE_SQL.format(x='stored_name')} AS retailer_name, revenue, units, bills FROM (
  SELECT NULLIF(lower({TRIM_SQL.format(x='retailer_name')}), '') AS rkey,
         NULLIF(MIN({TRIM_SQL.format(x='retailer_name')}), '') AS stored_name,
         CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(SUM(qty) AS BIGINT) AS units, COUNT(*) AS bills
  FROM ledger GROUP BY 1)
"""


def category_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue, units and bills per category group."""
    return ledger.groupBy(clean_key_or_null("category_group").alias("category_group")).agg(
        revenue_sum().alias("revenue"),
        F.sum("qty").cast("long").alias("units"),
        F.count(F.lit(1)).alias("bills"),
    )


CATEGORY_REVENUE_SQL = f"""
SELECT NULLIF(upper({TRIM_SQL.format(x='category_group')}), '') AS category_group,
       CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(qty) AS BIGINT) AS units, COUNT(*) AS bills
FROM ledger GROUP BY 1
"""


def product_distribution(ledger: DataFrame, dim: str = "sub_category") -> DataFrame:
    """Each group's share of all units sold."""
    per = ledger.groupBy(clean_key_or_null(dim).alias(dim)).agg(F.sum("qty").cast("long").alias("units"))
    total = F.sum(F.coalesce("units", F.lit(0))).over(Window.partitionBy())
    return per.withColumn("unit_share", ratio(F.coalesce("units", F.lit(0)), total))


PRODUCT_DISTRIBUTION_SQL = f"""
WITH per AS (
  SELECT NULLIF(upper({TRIM_SQL.format(x='sub_category')}), '') AS sub_category,
         CAST(SUM(qty) AS BIGINT) AS units
  FROM ledger GROUP BY 1)
SELECT sub_category, units,
       CASE WHEN SUM(COALESCE(units, 0)) OVER () = 0 THEN 0.0
            ELSE round_even(CAST(COALESCE(units, 0) AS DOUBLE) / CAST(SUM(COALESCE(units, 0)) OVER () AS DOUBLE) * 1e10, 0) / 1e10
       END AS unit_share
FROM per
"""


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Row count, dated-row count and first and last sale dates."""
    d = utc_date("sale_at")
    return ledger.agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count("sale_at").alias("dated_rows"),
        F.min(d).alias("first_sale_date"),
        F.max(d).alias("last_sale_date"),
    )


LEDGER_PROFILE_SQL = """
SELECT COUNT(*) AS data_rows, COUNT(sale_at) AS dated_rows,
       MIN(CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) AS first_sale_date,
       MAX(CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) AS last_sale_date
FROM ledger
"""
