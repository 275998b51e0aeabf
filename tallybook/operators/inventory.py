"""Inventory cover: days of stock left per style from recent sales velocity.

Two estimates exist.  The depletion estimate assumes one opening stock for
every style and measures velocity over the eight dates ending on the
latest sale date of the whole ledger.  The stock-master estimate reads each
style's opening stock from the stock master and measures velocity over the
eight dates ending on the style's own latest sale date.

Both read the ledger once per style: the ledger-wide latest date is a scalar
subquery, and a style's own latest date comes from a window over the
style's daily totals (one row per style and date), never over sale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import utc_date
from tallybook.functions.numbers import round_half_even
from tallybook.functions.text import trim_ws
from tallybook.operators.measures import TRIM_SQL, dated

# Velocity is the units of the last eight sale dates divided by seven days.
VELOCITY_DAYS = 7
# Stock labels of the depletion estimate, by days remaining: below 7, below 14, else.
CRITICAL, LOW, ADEQUATE = "Critical (<7 days)", "Low (7-14 days)", "Adequate"
# Stock labels of the stock-master estimate, by days remaining: below 7, below 14, else.
MASTER_CRITICAL, MASTER_LOW, MASTER_OK = "Critical", "Low", "OK"
# Days of cover reported when a style sold nothing in its last week.
NO_VELOCITY_DAYS = 999.0


def inventory_depletion(ledger: DataFrame, opening_stock: int = 100) -> DataFrame:
    """Days of stock left per style sold in the last eight sale dates of the
    ledger, from a single ``opening_stock`` for every style."""
    rows = dated(ledger)
    latest = rows.select(F.max("sale_date")).scalar()
    units = F.coalesce(F.col("qty"), F.lit(1))
    recent = F.col("sale_date") >= F.date_sub(latest, VELOCITY_DAYS)
    per_style = (
        rows.filter(F.col("style_code").isNotNull())
        .groupBy("style_code")
        .agg(
            F.sum(units).cast("long").alias("total_units_sold"),
            F.sum(F.when(recent, units)).alias("recent_units"),
            F.count(F.when(recent, 1)).alias("recent_rows"),
        )
        .filter(F.col("recent_rows") > 0)
    )
    avg = round_half_even(F.col("recent_units") / F.lit(float(VELOCITY_DAYS)), 2)
    remaining = F.greatest(F.lit(opening_stock).cast("long") - F.col("total_units_sold"), F.lit(0).cast("long"))
    days = round_half_even(
        F.col("remaining_stock") / F.when(F.col("avg_daily_units") == 0, F.lit(0.01)).otherwise(F.col("avg_daily_units")),
        1,
    )
    status = (
        F.when(F.col("days_remaining") < 7, F.lit(CRITICAL))
        .when(F.col("days_remaining") < 14, F.lit(LOW))
        .otherwise(F.lit(ADEQUATE))
    )
    return (
        per_style.withColumn("avg_daily_units", avg)
        .withColumn("remaining_stock", remaining)
        .withColumn("days_remaining", days)
        .select("style_code", "avg_daily_units", "total_units_sold", "remaining_stock", "days_remaining",
                status.alias("stock_status"))
    )


def sku_velocity(ledger: DataFrame) -> DataFrame:
    """Average units sold per day and style over the last eight sale dates,
    the velocity that :func:`inventory_depletion` divides the stock by."""
    rows = dated(ledger)
    latest = rows.select(F.max("sale_date")).scalar()
    recent = rows.filter((F.col("sale_date") >= F.date_sub(latest, VELOCITY_DAYS)) & F.col("style_code").isNotNull())
    units = recent.groupBy("style_code").agg(F.sum(F.coalesce("qty", F.lit(1))).cast("long").alias("recent_units"))
    return units.withColumn("avg_daily_units", round_half_even(F.col("recent_units") / F.lit(float(VELOCITY_DAYS)), 2))


def reorder_list(ledger: DataFrame, opening_stock: int = 100) -> DataFrame:
    """Styles of :func:`inventory_depletion` with under seven days left."""
    return inventory_depletion(ledger, opening_stock).filter(F.col("days_remaining") < 7)


def _depletion_sql(opening_stock: int = 100) -> str:
    return f"""
WITH d AS (SELECT *, CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, COALESCE(qty, 1) AS u
           FROM ledger WHERE sale_at IS NOT NULL),
s AS (
  SELECT style_code, CAST(SUM(u) AS BIGINT) AS total_units_sold,
         SUM(u) FILTER (WHERE sale_date >= (SELECT MAX(sale_date) FROM d) - INTERVAL 7 DAY) AS recent_units,
         COUNT(*) FILTER (WHERE sale_date >= (SELECT MAX(sale_date) FROM d) - INTERVAL 7 DAY) AS recent_rows
  FROM d WHERE style_code IS NOT NULL GROUP BY 1),
a AS (SELECT style_code, total_units_sold,
             round_even(CAST(recent_units AS DOUBLE) / 7.0 * 100, 0) / 100 AS avg_daily_units,
             CAST(GREATEST({opening_stock} - total_units_sold, 0) AS BIGINT) AS remaining_stock
      FROM s WHERE recent_rows > 0),
r AS (SELECT *, round_even(remaining_stock / (CASE WHEN avg_daily_units = 0 THEN 0.01 ELSE avg_daily_units END) * 10, 0) / 10
                AS days_remaining FROM a)
SELECT style_code, avg_daily_units, total_units_sold, remaining_stock, days_remaining,
       CASE WHEN days_remaining < 7 THEN '{CRITICAL}' WHEN days_remaining < 14 THEN '{LOW}' ELSE '{ADEQUATE}' END
         AS stock_status
FROM r
"""


INVENTORY_DEPLETION_SQL = _depletion_sql()
REORDER_LIST_SQL = f"SELECT * FROM ({INVENTORY_DEPLETION_SQL}) WHERE days_remaining < 7"


def style_key(c: str = "style_code"):
    """Style code compared trimmed and without case, reported upper case."""
    return F.upper(trim_ws(c))


def stock_days_remaining(ledger: DataFrame, stock_master: DataFrame) -> DataFrame:
    """Days of cover per sold style from the stock master's opening stock
    and the style's own last-week velocity; 999 days when it sold nothing
    in that week."""
    daily = (
        ledger.filter(F.col("style_code").isNotNull())
        .withColumn("sale_date", utc_date("sale_at"))
        .groupBy(style_key().alias("style_code"), "sale_date")
        .agg(F.sum("qty").alias("units"))
    )
    own_latest = F.max("sale_date").over(Window.partitionBy("style_code"))
    in_week = F.col("sale_date") >= F.date_sub(F.col("latest"), VELOCITY_DAYS)
    sold = (
        daily.withColumn("latest", own_latest)
        .groupBy("style_code")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_units_sold"),
            (F.coalesce(F.sum(F.when(in_week, F.col("units"))), F.lit(0)) / F.lit(float(VELOCITY_DAYS)))
            .cast("double").alias("avg_daily_units_7d"),
        )
    )
    opening = (
        stock_master.filter(F.col("style_code").isNotNull())
        .groupBy(style_key().alias("style_code"))
        .agg(F.max("opening_stock").cast("int").alias("opening_stock"))
    )
    left = F.greatest(F.coalesce(F.col("opening_stock"), F.lit(0)) - F.col("total_units_sold"), F.lit(0))
    days = (
        F.when(F.col("avg_daily_units_7d") == 0, F.lit(NO_VELOCITY_DAYS))
        .otherwise(left.cast("double") / F.col("avg_daily_units_7d"))
    )
    return sold.join(opening, "style_code", "left").select(
        "style_code", "opening_stock", "total_units_sold", "avg_daily_units_7d", days.alias("days_remaining")
    )


def stock_status(ledger: DataFrame, stock_master: DataFrame) -> DataFrame:
    """:func:`stock_days_remaining` with a Critical / Low / OK label."""
    label = (
        F.when(F.col("days_remaining") < 7, F.lit(MASTER_CRITICAL))
        .when(F.col("days_remaining") < 14, F.lit(MASTER_LOW))
        .otherwise(F.lit(MASTER_OK))
    )
    return stock_days_remaining(ledger, stock_master).withColumn("stock_status", label)


STOCK_DAYS_REMAINING_SQL = f"""
WITH l AS (SELECT upper({TRIM_SQL.format(x='style_code')}) AS style_code,
                  CAST(sale_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, qty
           FROM ledger WHERE style_code IS NOT NULL),
w AS (SELECT *, MAX(sale_date) OVER (PARTITION BY style_code) AS latest FROM l),
s AS (SELECT style_code, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS total_units_sold,
             CAST(COALESCE(SUM(qty) FILTER (WHERE sale_date >= latest - INTERVAL 7 DAY), 0) AS DOUBLE) / 7.0
               AS avg_daily_units_7d
      FROM w GROUP BY 1),
m AS (SELECT upper({TRIM_SQL.format(x='style_code')}) AS style_code, CAST(MAX(opening_stock) AS INTEGER) AS opening_stock
      FROM stock_master WHERE style_code IS NOT NULL GROUP BY 1)
SELECT s.style_code, m.opening_stock, s.total_units_sold, s.avg_daily_units_7d,
       CASE WHEN avg_daily_units_7d = 0 THEN {NO_VELOCITY_DAYS}
            ELSE CAST(GREATEST(COALESCE(m.opening_stock, 0) - s.total_units_sold, 0) AS DOUBLE) / avg_daily_units_7d
       END AS days_remaining
FROM s LEFT JOIN m USING (style_code)
"""

STOCK_STATUS_SQL = f"""
SELECT *, CASE WHEN days_remaining < 7 THEN '{MASTER_CRITICAL}' WHEN days_remaining < 14 THEN '{MASTER_LOW}'
               ELSE '{MASTER_OK}' END AS stock_status
FROM ({STOCK_DAYS_REMAINING_SQL})
"""


def unsold_stock(ledger: DataFrame, stock_master: DataFrame) -> DataFrame:
    """Styles with units left and no sale in the last eight dates of sales:
    units left, the last sale date and the days since then, both null for a
    style that never sold on a known date."""
    sold = ledger.groupBy(style_key().alias("style_code")).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_units_sold"), F.max(utc_date("sale_at")).alias("last_sale_date")
    )
    opening = stock_master.groupBy(style_key().alias("style_code")).agg(F.max("opening_stock").cast("int").alias("opening_stock"))
    stock = (
        opening.join(sold, "style_code", "left")
        .withColumn("total_units_sold", F.coalesce("total_units_sold", F.lit(0).cast("long")))
        .withColumn("units_left", F.col("opening_stock") - F.col("total_units_sold"))
        .withColumn("days_unsold", F.date_diff(ledger.agg(F.max(utc_date("sale_at"))).scalar(), "last_sale_date"))
    )
    return stock.filter((F.col("units_left") > 0) & (F.col("days_unsold").isNull() | (F.col("days_unsold") > VELOCITY_DAYS))).select(
        "style_code", "opening_stock", "total_units_sold", "units_left", "last_sale_date", "days_unsold"
    )
