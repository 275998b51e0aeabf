"""The dashboard's summary page: every visual under one choice of slicers.

The visuals show the same sales by different labels. Each sale is turned into
one row per visual before the aggregation, so the ledger is scanned once and
the partial sums leave one row per label and task to shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import utc_date
from tallybook.functions.numbers import safe_divide
from tallybook.functions.text import clean_key_or_null
from tallybook.operators.measures import REVENUE, TRIM_SQL
from tallybook.operators.periods import sliced

#: The column behind each visual's labels.
LABEL_COLUMNS = {"brand": "brand", "retailer": "retailer_name", "category": "category_group", "product": "sub_category"}


def dashboard_page(
    ledger: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    brands: list[str] | None = None,
    retailers: list[str] | None = None,
) -> DataFrame:
    """Revenue, units, bills and average bill of each label of each visual.

    The visuals are total (one row, also for an empty slice), day, brand,
    retailer, category and product. Sales without a label are one row with a
    null label, so each visual adds up to the total.
    """
    labels = {"total": F.lit(None).cast("string"), "day": utc_date("sale_at").cast("string")}
    labels |= {visual: clean_key_or_null(column) for visual, column in LABEL_COLUMNS.items()}
    visuals = F.inline(F.array(*(F.struct(F.lit(v).alias("visual"), label.alias("label")) for v, label in labels.items())))
    sales = sliced(ledger, start, end, brands, retailers).select("bill_val", "qty", F.lit(1).alias("bills"), visuals)
    # Nothing sold is still a total.
    nothing = ledger.sparkSession.range(1).select(
        F.lit(None).cast(ledger.schema["bill_val"].dataType).alias("bill_val"),
        F.lit(None).cast(ledger.schema["qty"].dataType).alias("qty"),
        F.lit(0).alias("bills"), F.lit("total").alias("visual"), F.lit(None).cast("string").alias("label"),
    )
    sums = sales.unionByName(nothing).groupBy("visual", "label").agg(
        F.coalesce(F.sum("bill_val"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
        F.sum("bills").alias("bills"),
    )
    return sums.withColumn("avg_bill_value", safe_divide(F.col("revenue"), F.col("bills")))


def dashboard_page_sql(start: str, end: str) -> str:
    """DuckDB statement of :func:`dashboard_page` for a range of dates."""
    labels = {"total": "NULL", "day": "CAST(d AS VARCHAR)"} | {v: f"NULLIF(upper({TRIM_SQL.format(x=c)}), '')" for v, c in LABEL_COLUMNS.items()}
    visuals = " UNION ALL ".join(
        f"SELECT '{visual}' AS visual, {label} AS label, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue, "
        f"CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS units, COUNT(*) AS bills FROM s" + ("" if visual == "total" else " GROUP BY 2")
        for visual, label in labels.items()
    )
    return f"""
WITH s AS (SELECT * FROM (SELECT *, CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS d FROM ledger) WHERE d BETWEEN DATE '{start}' AND DATE '{end}'),
v AS ({visuals})
SELECT *, CASE WHEN bills = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / bills END AS avg_bill_value FROM v
"""
