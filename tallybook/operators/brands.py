"""Brand growth and the composite brand score.

Growth compares the two most recent Monday-start weeks that have sales.
The week positions and the min/max bounds of the score are one-row global
aggregates used as scalar subqueries, so every brand row sees them without
a join; the ledger itself is read in a single aggregation per brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import week_start
from tallybook.functions.numbers import round_half_even
from tallybook.functions.text import trim_ws
from tallybook.operators.measures import REVENUE, TRIM_SQL, dated, revenue_sum

# Labels of the brand tiers, by composite score: at most 33, at most 66, above.
LOW_BRAND, MID_BRAND, TOP_BRAND = "Underperforming", "Average", "Top Performer"
# Weights of the revenue, units and growth scores in the composite score.
REVENUE_WEIGHT, UNITS_WEIGHT, GROWTH_WEIGHT = 0.40, 0.30, 0.30


def latest_weeks(ledger: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` latest distinct Monday weeks that have dated rows,
    position 1 being the latest.  Only distinct weeks reach the top-k step."""
    weeks = dated(ledger).select(week_start("sale_date").alias("week_start")).distinct()
    top = weeks.orderBy(F.desc("week_start")).limit(count)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("week_start"))).cast("int").alias("position"),
        "week_start",
    )


LATEST_WEEKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY week_start DESC) AS INTEGER) AS position, week_start
FROM (SELECT DISTINCT CAST(date_trunc('week', CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start
      FROM ledger WHERE sale_at IS NOT NULL)
ORDER BY week_start DESC LIMIT 3
"""


def _week_at(ledger: DataFrame, position: int) -> Column:
    """The week at ``position`` of :func:`latest_weeks`, as a scalar subquery
    (null when there are fewer weeks)."""
    return latest_weeks(ledger).filter(F.col("position") == position).select("week_start").scalar()


def brand_week_totals(ledger: DataFrame) -> DataFrame:
    """Per brand (trimmed, upper case) over dated rows: lifetime revenue and
    units, and revenue and row counts in the latest and previous weeks."""
    last, prev = _week_at(ledger, 1), _week_at(ledger, 2)
    rows = (
        dated(ledger)
        .filter(F.col("brand").isNotNull())
        .select(
            F.upper(trim_ws("brand")).alias("brand"),
            week_start("sale_date").alias("ws"),
            "bill_val",
            "qty",
        )
    )
    in_last, in_prev = F.col("ws") == last, F.col("ws") == prev
    totals = rows.groupBy("brand").agg(
        revenue_sum().alias("total_revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum(F.when(in_last, F.coalesce("bill_val", F.lit(0)))), F.lit(0)).cast(REVENUE).alias("last_revenue"),
        F.coalesce(F.sum(F.when(in_prev, F.coalesce("bill_val", F.lit(0)))), F.lit(0)).cast(REVENUE).alias("prev_revenue"),
        F.count(F.when(in_last, 1)).alias("last_rows"),
        F.count(F.when(in_prev, 1)).alias("prev_rows"),
    )
    return totals.withColumn("last_week", last).withColumn("prev_week", prev)


def growth_pct(last: str, prev: str, last_rows: str, prev_rows: str) -> Column:
    """Percent change from ``prev`` to ``last``; 0 when either week has no
    rows for the brand or ``prev`` is 0."""
    change = (F.col(last) - F.col(prev)).cast("double") / F.col(prev).cast("double") * 100.0
    return (
        F.when((F.col(last_rows) == 0) | (F.col(prev_rows) == 0) | (F.col(prev) == 0), F.lit(0.0))
        .otherwise(change)
    )


def brand_wow_growth(ledger: DataFrame) -> DataFrame:
    """Revenue of each brand in the two latest weeks with sales and its growth."""
    t = brand_week_totals(ledger)
    return t.select(
        "brand", "last_week", "prev_week", "last_revenue", "prev_revenue",
        growth_pct("last_revenue", "prev_revenue", "last_rows", "prev_rows").alias("wow_growth_pct"),
    )


_DATED_WEEKS_SQL = """
d AS (SELECT *, CAST(date_trunc('week', CAST(sale_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS ws
      FROM ledger WHERE sale_at IS NOT NULL),
lw AS (SELECT ws, row_number() OVER (ORDER BY ws DESC) AS pos FROM (SELECT DISTINCT ws FROM d)),
wk AS (SELECT (SELECT ws FROM lw WHERE pos = 1) AS last_week, (SELECT ws FROM lw WHERE pos = 2) AS prev_week),
bw AS (
  SELECT upper({trim}) AS brand, wk.last_week, wk.prev_week,
         CAST(COALESCE(SUM(bill_val), 0) AS DECIMAL(28,2)) AS total_revenue,
         CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS total_units,
         CAST(COALESCE(SUM(COALESCE(bill_val, 0)) FILTER (WHERE ws = wk.last_week), 0) AS DECIMAL(28,2)) AS last_revenue,
         CAST(COALESCE(SUM(COALESCE(bill_val, 0)) FILTER (WHERE ws = wk.prev_week), 0) AS DECIMAL(28,2)) AS prev_revenue,
         COUNT(*) FILTER (WHERE ws = wk.last_week) AS last_rows,
         COUNT(*) FILTER (WHERE ws = wk.prev_week) AS prev_rows
  FROM d, wk WHERE brand IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT *, CASE WHEN last_rows = 0 OR prev_rows = 0 OR prev_revenue = 0 THEN 0.0
                 ELSE CAST(last_revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) * 100.0
            END AS wow_growth_pct
  FROM bw)
""".format(trim=TRIM_SQL.format(x="brand"))

BRAND_WOW_GROWTH_SQL = f"""
WITH {_DATED_WEEKS_SQL}
SELECT brand, last_week, prev_week, last_revenue, prev_revenue, wow_growth_pct FROM g
"""


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``x`` scaled to 0-100 between ``lo`` and ``hi``, one decimal; 50 when
    they are equal."""
    span = hi - lo
    return F.when(span == 0, F.lit(50.0)).otherwise(round_half_even((x - lo) / span * 100.0, 1))


def brand_scoring(ledger: DataFrame) -> DataFrame:
    """Revenue, units and growth each scaled over brands to 0-100, weighted
    into a composite score with tier and average-tie rank.

    Scaling bounds and ranks are window aggregates over the per-brand
    totals -- one row per brand, so the single window partition is
    bounded by the number of brands -- computed in one pass with no
    subquery or join back.
    """
    t = brand_week_totals(ledger).select(
        "brand", "total_revenue", "total_units",
        growth_pct("last_revenue", "prev_revenue", "last_rows", "prev_rows").alias("wow_growth_pct"),
    )
    rev, units, growth = (
        F.col("total_revenue").cast("double"), F.col("total_units").cast("double"), F.col("wow_growth_pct")
    )
    all_brands = Window.partitionBy()

    def scaled(x: Column) -> Column:
        return _scaled(x, F.min(x).over(all_brands), F.max(x).over(all_brands))

    composite = round_half_even(
        scaled(rev) * REVENUE_WEIGHT + scaled(units) * UNITS_WEIGHT + scaled(growth) * GROWTH_WEIGHT, 1
    )
    scored = t.withColumn("composite_score", composite)
    first = F.rank().over(Window.orderBy(F.desc("composite_score")))
    peers = F.count(F.lit(1)).over(Window.partitionBy("composite_score"))
    ranked = scored.withColumn("rank", F.floor(first + (peers - 1) / 2).cast("int"))
    tier = (
        F.when(F.col("composite_score") <= 33, F.lit(LOW_BRAND))
        .when(F.col("composite_score") <= 66, F.lit(MID_BRAND))
        .otherwise(F.lit(TOP_BRAND))
    )
    return ranked.select(
        "rank", "brand", "total_revenue", "total_units", "wow_growth_pct", "composite_score",
        tier.alias("tier"),
    )


def top_performer_brands(ledger: DataFrame) -> DataFrame:
    """Brands of the top tier of :func:`brand_scoring`."""
    return brand_scoring(ledger).filter(F.col("tier") == TOP_BRAND)


def _scaled_sql(x: str) -> str:
    return (
        f"CASE WHEN max({x}) OVER () - min({x}) OVER () = 0 THEN 50.0 "
        f"ELSE round_even(({x} - min({x}) OVER ()) / (max({x}) OVER () - min({x}) OVER ()) * 100.0 * 10, 0) / 10 END"
    )


BRAND_SCORING_SQL = f"""
WITH {_DATED_WEEKS_SQL},
s AS (
  SELECT brand, total_revenue, total_units, wow_growth_pct,
         {_scaled_sql('CAST(total_revenue AS DOUBLE)')} AS rs,
         {_scaled_sql('CAST(total_units AS DOUBLE)')} AS us,
         {_scaled_sql('wow_growth_pct')} AS gs
  FROM g),
c AS (SELECT *, round_even((rs * {REVENUE_WEIGHT} + us * {UNITS_WEIGHT} + gs * {GROWTH_WEIGHT}) * 10, 0) / 10
                AS composite_score FROM s)
SELECT CAST(floor(rank() OVER (ORDER BY composite_score DESC)
                  + (COUNT(*) OVER (PARTITION BY composite_score) - 1) / 2.0) AS INTEGER) AS rank,
       brand, total_revenue, total_units, wow_growth_pct, composite_score,
       CASE WHEN composite_score <= 33 THEN '{LOW_BRAND}' WHEN composite_score <= 66 THEN '{MID_BRAND}'
            ELSE '{TOP_BRAND}' END AS tier
FROM c
"""

TOP_PERFORMER_BRANDS_SQL = f"SELECT * FROM ({BRAND_SCORING_SQL}) WHERE tier = '{TOP_BRAND}'"
