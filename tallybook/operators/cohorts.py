"""Store onboarding cohorts: the month of each store's first sale and the
revenue matrix by cohort and months since onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import clean_key
from tallybook.operators.measures import TRIM_SQL, dated, revenue_sum


def _store_rows(ledger: DataFrame) -> DataFrame:
    return dated(ledger).filter(F.col("store_code").isNotNull()).withColumn("store_code", clean_key("store_code"))


def store_cohorts(ledger: DataFrame) -> DataFrame:
    """First sale date, cohort month label, rows and revenue per store code."""
    return (
        _store_rows(ledger)
        .groupBy("store_code")
        .agg(F.min("sale_date").alias("first_sale_date"), F.count(F.lit(1)).alias("rows"), revenue_sum().alias("revenue"))
        .select("store_code", "first_sale_date", F.date_format("first_sale_date", "MMM yyyy").alias("cohort_month"),
                "rows", "revenue")
    )


_ROWS_SQL = f"""
SELECT upper({TRIM_SQL.format(x='store_code')}) AS store_code, CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, bill_val
FROM ledger WHERE sale_at IS NOT NULL AND store_code IS NOT NULL
"""

STORE_COHORTS_SQL = f"""
SELECT store_code, MIN(sale_date) AS first_sale_date, strftime(MIN(sale_date), '%b %Y') AS cohort_month,
       COUNT(*) AS rows, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue
FROM ({_ROWS_SQL}) GROUP BY 1
"""


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def cohort_revenue_matrix(ledger: DataFrame) -> DataFrame:
    """Revenue, rows and active stores per (cohort month, months since onboarding).

    The per-store first dates are an aggregate with one row per store, joined
    back to the rows (a broadcast when small, a shuffle join otherwise).
    Rows are pre-aggregated per (store, month) before the join, so a store
    holding a large share of the rows adds one row per month, not per sale.
    """
    rows = _store_rows(ledger)
    firsts = rows.groupBy("store_code").agg(F.min("sale_date").alias("first_sale_date"))
    monthly = rows.groupBy("store_code", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("bill_val").alias("revenue")
    )
    joined = monthly.join(firsts, "store_code").withColumn(
        "months_since_onboard", (_month_index(F.col("month")) - _month_index(F.col("first_sale_date"))).cast("int")
    ).withColumn("cohort_start", F.trunc("first_sale_date", "month"))
    return joined.groupBy("cohort_start", "months_since_onboard").agg(
        F.date_format(F.first("cohort_start"), "MMM yyyy").alias("cohort_month"),
        F.countDistinct("store_code").alias("stores"),
        F.sum("rows").cast("long").alias("rows"),
        revenue_sum("revenue").alias("revenue"),
    ).select("cohort_start", "cohort_month", "months_since_onboard", "stores", "rows", "revenue")


COHORT_REVENUE_MATRIX_SQL = f"""
WITH r AS ({_ROWS_SQL}),
f AS (SELECT store_code, MIN(sale_date) AS first_sale_date FROM r GROUP BY 1)
SELECT CAST(date_trunc('month', first_sale_date) AS DATE) AS cohort_start,
       strftime(MIN(first_sale_date), '%b %Y') AS cohort_month,
       CAST((year(sale_date) * 12 + month(sale_date)) - (year(first_sale_date) * 12 + month(first_sale_date)) AS INTEGER) AS months_since_onboard,
       COUNT(DISTINCT r.store_code) AS stores, COUNT(*) AS rows,
       CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue
FROM r JOIN f USING (store_code) GROUP BY 1, 3
"""
