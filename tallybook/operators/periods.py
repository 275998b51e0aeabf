"""Period figures for the dashboard: day on day, week on week, month and
fiscal year to date, slicers and header labels.

Anchors such as "the latest sale day" come from a one-row aggregate joined
to the rows (a broadcast of one row), so no figure depends on the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import fiscal_year, fiscal_year_start, utc_date, utc_midnight, week_start
from tallybook.functions.text import clean_key, trim_ws
from tallybook.functions.scalars import attach_one_row
from tallybook.operators.measures import (
    REVENUE,
    TRIM_SQL,
    dated,
    ratio,
    revenue_sum,
    since,
)

UP_COLOR, DOWN_COLOR = "#10b981", "#ef4444"


def trend_color(growth: str) -> F.Column:
    """Green for growth at or above 0, red below."""
    return F.when(F.col(growth) >= 0, F.lit(UP_COLOR)).otherwise(F.lit(DOWN_COLOR))


def latest_date(rows: DataFrame, name: str = "anchor_date") -> DataFrame:
    """One row holding the latest ``sale_date`` of ``rows``."""
    return rows.agg(F.max("sale_date").alias(name))


def _anchor(rows: DataFrame, as_of: dt.date | str | None, name: str = "anchor_date") -> DataFrame:
    if as_of is None:
        return latest_date(rows, name)
    return rows.sparkSession.range(1).select(F.lit(as_of).cast("date").alias(name))


def _sum_where(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("bill_val"))), F.lit(0)).cast(REVENUE)


def day_on_day_revenue(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-store revenue on ``as_of`` and the day before, with the change."""
    a = _anchor(dated(ledger), as_of)
    rows = dated(since(ledger, a.select(F.date_sub("anchor_date", 1)))).filter(F.col("store_code").isNotNull())
    d = F.col("sale_date")
    today = d == F.col("anchor_date")
    yesterday = d == F.date_sub(F.col("anchor_date"), 1)
    per = (
        attach_one_row(rows, a)
        .filter(today | yesterday)
        .groupBy(clean_key("store_code").alias("store_code"))
        .agg(_sum_where(today).alias("today_revenue"), _sum_where(yesterday).alias("yesterday_revenue"))
    )
    change = ratio(F.col("today_revenue") - F.col("yesterday_revenue"), F.col("yesterday_revenue"))
    return per.withColumn("dod_change", change).withColumn("trend_color", trend_color("dod_change"))


_UTC_DATE_SQL = "CAST(sale_at AT TIME ZONE 'UTC' AS DATE)"

DAY_ON_DAY_REVENUE_SQL = f"""
WITH r AS (SELECT *, {_UTC_DATE_SQL} AS sale_date FROM ledger WHERE sale_at IS NOT NULL AND store_code IS NOT NULL),
a AS (SELECT MAX({_UTC_DATE_SQL}) AS anchor_date FROM ledger),
per AS (
  SELECT upper({TRIM_SQL.format(x='store_code')}) AS store_code,
    CAST(COALESCE(SUM(CASE WHEN sale_date = anchor_date THEN bill_val END), 0) AS DECIMAL(28,2)) AS today_revenue,
    CAST(COALESCE(SUM(CASE WHEN sale_date = anchor_date - 1 THEN bill_val END), 0) AS DECIMAL(28,2)) AS yesterday_revenue
  FROM r, a WHERE sale_date IN (anchor_date, anchor_date - 1) GROUP BY 1)
SELECT *, CASE WHEN dod_change >= 0 THEN '#10b981' ELSE '#ef4444' END AS trend_color FROM (
  SELECT *, CASE WHEN yesterday_revenue = 0 THEN 0.0 ELSE round_even(CAST(today_revenue - yesterday_revenue AS DOUBLE)
                 / CAST(yesterday_revenue AS DOUBLE) * 1e10, 0) / 1e10 END AS dod_change FROM per)
"""


def week_on_week_revenue(ledger: DataFrame) -> DataFrame:
    """This and last week by the stored ``week`` and ``fy`` columns.

    The greatest week and greatest fiscal year are taken separately and last
    week is ``week - 1`` of the same fiscal year, without wrapping at week 1.
    """
    maxima = ledger.agg(F.max("week").alias("max_week"), F.max("fy").alias("max_fy"))
    this = (F.col("week") == F.col("max_week")) & (F.col("fy") == F.col("max_fy"))
    last = (F.col("week") == F.col("max_week") - 1) & (F.col("fy") == F.col("max_fy"))
    latest = ledger.filter(F.col("fy") == maxima.select("max_fy").scalar()).filter(F.col("week") >= maxima.select(F.col("max_week") - 1).scalar())
    sums = (
        attach_one_row(latest.select("week", "fy", "bill_val"), maxima)
        .groupBy("max_week", "max_fy")
        .agg(_sum_where(this).alias("this_week_revenue"), _sum_where(last).alias("last_week_revenue"))
    )
    # An empty ledger still gives one row.
    out = maxima.join(sums, ["max_week", "max_fy"], "left").select(
        "max_week",
        "max_fy",
        F.coalesce("this_week_revenue", F.lit(0).cast(REVENUE)).alias("this_week_revenue"),
        F.coalesce("last_week_revenue", F.lit(0).cast(REVENUE)).alias("last_week_revenue"),
    )
    out = out.withColumn("wow_growth", ratio(F.col("this_week_revenue") - F.col("last_week_revenue"), F.col("last_week_revenue")))
    return out.withColumn("trend_color", trend_color("wow_growth"))


WEEK_ON_WEEK_REVENUE_SQL = """
WITH m AS (SELECT MAX(week) AS max_week, MAX(fy) AS max_fy FROM ledger),
s AS (
  SELECT m.max_week, m.max_fy,
    CAST(COALESCE(SUM(CASE WHEN week = max_week AND fy = max_fy THEN bill_val END), 0) AS DECIMAL(28,2)) AS this_week_revenue,
    CAST(COALESCE(SUM(CASE WHEN week = max_week - 1 AND fy = max_fy THEN bill_val END), 0) AS DECIMAL(28,2)) AS last_week_revenue
  FROM m LEFT JOIN ledger ON TRUE GROUP BY 1, 2)
SELECT *, CASE WHEN wow_growth >= 0 THEN '#10b981' ELSE '#ef4444' END AS trend_color FROM (
  SELECT *, CASE WHEN last_week_revenue = 0 THEN 0.0 ELSE round_even(CAST(this_week_revenue - last_week_revenue AS DOUBLE)
                 / CAST(last_week_revenue AS DOUBLE) * 1e10, 0) / 1e10 END AS wow_growth FROM s)
"""


def week_on_week_calendar(ledger: DataFrame) -> DataFrame:
    """Per-store revenue of the Monday week holding the latest sale day and
    of the week before."""
    a = latest_date(dated(ledger)).select(week_start("anchor_date").alias("week_start"))
    rows = dated(since(ledger, a.select(F.date_sub("week_start", 7)))).filter(F.col("store_code").isNotNull())
    d = F.col("sale_date")
    ws = F.col("week_start")
    this = (d >= ws) & (d <= F.date_add(ws, 6))
    last = (d >= F.date_sub(ws, 7)) & (d < ws)
    per = (
        attach_one_row(rows, a)
        .filter(this | last)
        .groupBy(clean_key("store_code").alias("store_code"), "week_start")
        .agg(_sum_where(this).alias("this_week_revenue"), _sum_where(last).alias("last_week_revenue"))
    )
    return per.withColumn(
        "wow_growth", ratio(F.col("this_week_revenue") - F.col("last_week_revenue"), F.col("last_week_revenue"))
    )


WEEK_ON_WEEK_CALENDAR_SQL = f"""
WITH r AS (SELECT *, {_UTC_DATE_SQL} AS sale_date FROM ledger WHERE sale_at IS NOT NULL AND store_code IS NOT NULL),
a AS (SELECT CAST(date_trunc('week', MAX({_UTC_DATE_SQL})) AS DATE) AS week_start FROM ledger),
per AS (
  SELECT upper({TRIM_SQL.format(x='store_code')}) AS store_code, week_start,
    CAST(COALESCE(SUM(CASE WHEN sale_date BETWEEN week_start AND week_start + 6 THEN bill_val END), 0) AS DECIMAL(28,2)) AS this_week_revenue,
    CAST(COALESCE(SUM(CASE WHEN sale_date >= week_start - 7 AND sale_date < week_start THEN bill_val END), 0) AS DECIMAL(28,2)) AS last_week_revenue
  FROM r, a WHERE sale_date >= week_start - 7 AND sale_date <= week_start + 6 GROUP BY 1, 2)
SELECT *, CASE WHEN last_week_revenue = 0 THEN 0.0 ELSE round_even(CAST(this_week_revenue - last_week_revenue AS DOUBLE)
       / CAST(last_week_revenue AS DOUBLE) * 1e10, 0) / 1e10 END AS wow_growth FROM per
"""


def _to_date_sums(rows: DataFrame, anchor: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    a = F.col("anchor_date")
    mtd = (d >= F.trunc(a, "month")) & (d <= a)
    ytd = (d >= fiscal_year_start(a)) & (d <= a)
    rows = since(rows, anchor.select(fiscal_year_start("anchor_date")))
    sums = (
        attach_one_row(rows.select("sale_date", "bill_val"), anchor)
        .filter(ytd | mtd)
        .groupBy("anchor_date")
        .agg(_sum_where(mtd).alias("mtd_revenue"), _sum_where(ytd).alias("fiscal_ytd_revenue"))
    )
    return anchor.join(sums, "anchor_date", "left")


def mtd_ytd_revenue(ledger: DataFrame) -> DataFrame:
    """Month-to-date and fiscal-year-to-date revenue at the latest sale day."""
    rows = dated(ledger)
    out = _to_date_sums(rows, latest_date(rows))
    return out.select(
        "anchor_date",
        F.coalesce("mtd_revenue", F.lit(0).cast(REVENUE)).alias("mtd_revenue"),
        F.coalesce("fiscal_ytd_revenue", F.lit(0).cast(REVENUE)).alias("fiscal_ytd_revenue"),
    )


_FY_START_SQL = "make_date(CAST(year({d} - INTERVAL 3 MONTH) AS BIGINT), 4, 1)"

MTD_YTD_REVENUE_SQL = f"""
WITH r AS (SELECT *, {_UTC_DATE_SQL} AS sale_date FROM ledger WHERE sale_at IS NOT NULL),
a AS (SELECT MAX(sale_date) AS anchor_date FROM r)
SELECT anchor_date,
  CAST(COALESCE(SUM(CASE WHEN sale_date >= date_trunc('month', anchor_date) AND sale_date <= anchor_date THEN bill_val END), 0) AS DECIMAL(28,2)) AS mtd_revenue,
  CAST(COALESCE(SUM(CASE WHEN sale_date >= {_FY_START_SQL.format(d='anchor_date')} AND sale_date <= anchor_date THEN bill_val END), 0) AS DECIMAL(28,2)) AS fiscal_ytd_revenue
FROM a LEFT JOIN r ON TRUE GROUP BY 1
"""


def running_mtd_ytd(ledger: DataFrame) -> DataFrame:
    """Daily revenue with running month-to-date and fiscal-year-to-date sums."""
    daily = dated(ledger).groupBy("sale_date").agg(revenue_sum().alias("revenue"))
    daily = daily.withColumn("fy", fiscal_year("sale_date")).withColumn("month", F.trunc("sale_date", "month"))
    upto = Window.unboundedPreceding, Window.currentRow
    by_month = Window.partitionBy("month").orderBy("sale_date").rowsBetween(*upto)
    by_fy = Window.partitionBy("fy").orderBy("sale_date").rowsBetween(*upto)
    return daily.select(
        "sale_date",
        "fy",
        "revenue",
        F.sum("revenue").over(by_month).cast(REVENUE).alias("mtd_revenue"),
        F.sum("revenue").over(by_fy).cast(REVENUE).alias("fiscal_ytd_revenue"),
    )


RUNNING_MTD_YTD_SQL = f"""
WITH d AS (
  SELECT {_UTC_DATE_SQL} AS sale_date, CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS revenue
  FROM ledger WHERE sale_at IS NOT NULL GROUP BY 1),
f AS (SELECT *, printf('%d-%02d', year(sale_date - INTERVAL 3 MONTH), (year(sale_date - INTERVAL 3 MONTH) + 1) % 100) AS fy,
             date_trunc('month', sale_date) AS month FROM d)
SELECT sale_date, fy, revenue,
  CAST(SUM(revenue) OVER (PARTITION BY month ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS mtd_revenue,
  CAST(SUM(revenue) OVER (PARTITION BY fy ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS fiscal_ytd_revenue
FROM f
"""


def slice_filter(
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    brands: list[str] | None = None,
    retailers: list[str] | None = None,
    dates: bool = True,
) -> F.Column:
    """Slicer predicate over ledger rows: an inclusive range of UTC dates
    and brand and retailer lists (trimmed, case-insensitive)."""
    cond = F.lit(True)
    if dates and start is not None:
        cond = cond & (F.col("sale_at") >= utc_midnight(F.lit(start).cast("date")))
    if dates and end is not None:
        cond = cond & (F.col("sale_at") < utc_midnight(F.date_add(F.lit(end).cast("date"), 1)))
    if brands is not None:
        cond = cond & F.upper(trim_ws("brand")).isin([b.strip().upper() for b in brands])
    if retailers is not None:
        cond = cond & F.lower(trim_ws("retailer_name")).isin([r.strip().lower() for r in retailers])
    return cond


def sliced(
    ledger: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    brands: list[str] | None = None,
    retailers: list[str] | None = None,
) -> DataFrame:
    """The ledger rows under the dashboard slicers, for any ledger report."""
    return ledger.filter(slice_filter(start, end, brands, retailers))


def sliced_kpis(
    ledger: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    brands: list[str] | None = None,
    retailers: list[str] | None = None,
) -> DataFrame:
    """Dashboard cards under slicers, with month and fiscal year to date
    anchored on the latest date in the slice."""
    rows = ledger.withColumn("sale_date", utc_date("sale_at"))
    in_slice = slice_filter(start, end, brands, retailers)
    if start is None and end is None:
        sliced = rows.filter(in_slice)
    else:
        sliced = rows.filter(in_slice & F.col("sale_date").isNotNull())
    cards = sliced.agg(
        revenue_sum().alias("total_revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("total_bills"),
        ratio(F.coalesce(F.sum("bill_val"), F.lit(0)), F.count(F.lit(1))).alias("avg_bill_value"),
        F.max("sale_date").alias("anchor_date"),
    )
    listed = rows.filter(slice_filter(brands=brands, retailers=retailers, dates=False) & F.col("sale_date").isNotNull())
    to_date = _to_date_sums(listed, cards.select("anchor_date").filter(F.col("anchor_date").isNotNull()))
    out = cards.join(to_date, "anchor_date", "left")
    has_anchor = F.col("anchor_date").isNotNull()
    return out.select(
        "total_revenue",
        "total_units",
        "total_bills",
        "avg_bill_value",
        "anchor_date",
        F.when(has_anchor, F.coalesce("mtd_revenue", F.lit(0).cast(REVENUE))).alias("mtd_revenue"),
        F.when(has_anchor, F.coalesce("fiscal_ytd_revenue", F.lit(0).cast(REVENUE))).alias("fiscal_ytd_revenue"),
    )


def sliced_kpis_sql(start: str, end: str, brands: list[str] | None = None, retailers: list[str] | None = None) -> str:
    """DuckDB statement of :func:`sliced_kpis` for one slice."""
    conds = ["TRUE"]
    if brands is not None:
        b = ", ".join("'" + x.strip().upper().replace("'", "''") + "'" for x in brands) or "NULL"
        conds.append(f"upper({TRIM_SQL.format(x='brand')}) IN ({b})")
    if retailers is not None:
        r = ", ".join("'" + x.strip().lower().replace("'", "''") + "'" for x in retailers) or "NULL"
        conds.append(f"lower({TRIM_SQL.format(x='retailer_name')}) IN ({r})")
    lists = "COALESCE(" + " AND ".join(conds) + ", FALSE)"
    return f"""
WITH r AS (SELECT *, {_UTC_DATE_SQL} AS sale_date FROM ledger),
s AS (SELECT * FROM r WHERE sale_date BETWEEN DATE '{start}' AND DATE '{end}' AND {lists}),
c AS (SELECT CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS total_revenue, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS total_units,
             COUNT(*) AS total_bills,
             CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round_even(CAST(COALESCE(SUM(bill_val), 0) AS DOUBLE) / COUNT(*) * 1e10, 0) / 1e10 END AS avg_bill_value,
             MAX(sale_date) AS anchor_date FROM s),
t AS (SELECT c.anchor_date,
        CAST(COALESCE(SUM(CASE WHEN r.sale_date >= date_trunc('month', c.anchor_date) AND r.sale_date <= c.anchor_date THEN bill_val END), 0) AS DECIMAL(28,2)) AS mtd_revenue,
        CAST(COALESCE(SUM(CASE WHEN r.sale_date >= {_FY_START_SQL.format(d='c.anchor_date')} AND r.sale_date <= c.anchor_date THEN bill_val END), 0) AS DECIMAL(28,2)) AS fiscal_ytd_revenue
      FROM c LEFT JOIN r ON r.sale_date IS NOT NULL AND {lists.replace('brand', 'r.brand').replace('retailer_name', 'r.retailer_name')}
      WHERE c.anchor_date IS NOT NULL GROUP BY 1)
SELECT total_revenue, total_units, total_bills, avg_bill_value, c.anchor_date, t.mtd_revenue, t.fiscal_ytd_revenue
FROM c LEFT JOIN t ON c.anchor_date = t.anchor_date
"""


def dashboard_period_title(
    ledger: DataFrame,
    name: str = "Sales Dashboard",
    as_of: dt.date | str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Header labels: ``<name>  |  dd MMM yyyy`` and ``Showing: dd MMM – dd MMM yyyy``."""
    rows = dated(ledger)
    sliced = rows.filter(slice_filter(start, end))
    span = sliced.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    title_date = F.lit(as_of).cast("date") if as_of is not None else F.max("sale_date")
    title = rows.agg(title_date.alias("as_of")) if as_of is None else rows.sparkSession.range(1).select(
        title_date.alias("as_of")
    )
    period = F.when(
        F.col("lo").isNotNull(),
        F.concat(F.lit("Showing: "), F.date_format("lo", "dd MMM"), F.lit(" – "), F.date_format("hi", "dd MMM yyyy")),
    )
    return attach_one_row(title, span).select(
        F.concat(F.lit(name), F.lit("  |  "), F.date_format("as_of", "dd MMM yyyy")).alias("title"),
        period.alias("period"),
    )
