"""Reports kept current from the ledger as a stream.

Each report is a streaming aggregation in update mode: every micro-batch
emits only the keys it changed, with their new running totals, and the
versioned writer stores them.  No watermark is set because a row counts
however late it arrives, so the aggregation state holds one entry per key
(store, store-day or week and store/brand) -- bounded by the number of
keys, not by the number of rows.  The final figures are the newest
version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions import trim_ws, utc_date, week_start
from tallybook.operators.alerts import DAILY_TARGET
from tallybook.operators.measures import REVENUE, revenue_sum
from tallybook.sources.tables import LEDGER_SCHEMA
from tallybook.streaming import runs

KPI_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("units", T.LongType()),
        T.StructField("bills", T.LongType()),
    ]
)
DAY_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("total_revenue", T.DecimalType(28, 2)),
        T.StructField("total_bills", T.LongType()),
    ]
)
WEEK_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("brand", T.StringType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
    ]
)


def live_kpis_stream(ledger: DataFrame) -> DataFrame:
    """Running revenue, units and bills per trimmed, upper-cased store code."""
    return ledger.groupBy(F.upper(trim_ws("store_code")).alias("store_code")).agg(
        revenue_sum().alias("revenue"),
        F.sum("qty").cast("long").alias("units"),
        F.count(F.lit(1)).alias("bills"),
    )


def daily_totals_stream(ledger: DataFrame) -> DataFrame:
    """Running revenue and bills per UTC sale day and stored store."""
    return (
        ledger.filter(F.col("sale_at").isNotNull())
        .groupBy(utc_date("sale_at").alias("sale_date"), "retailer_name", "store_code")
        .agg(revenue_sum().alias("total_revenue"), F.count(F.lit(1)).alias("total_bills"))
    )


def weekly_totals_stream(ledger: DataFrame) -> DataFrame:
    """Running revenue per Monday week, brand and store: the finest grain
    the weekly summary rolls up from."""
    return (
        ledger.filter(F.col("sale_at").isNotNull())
        .groupBy(week_start(utc_date("sale_at")).alias("week_start"), "brand", "retailer_name", "store_code")
        .agg(revenue_sum().alias("revenue"))
    )


def low_sales_days(totals: DataFrame, target: float = DAILY_TARGET) -> DataFrame:
    return totals.filter(F.col("total_revenue") < F.lit(target))


def weekly_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Total, per-brand and per-store revenue of each week."""
    none = F.lit(None).cast("string")
    total = totals.groupBy("week_start").agg(revenue_sum("revenue").alias("revenue")).select(
        "week_start", F.lit("total").alias("level"), none.alias("brand"), none.alias("retailer_name"),
        none.alias("store_code"), "revenue",
    )
    brand = totals.groupBy("week_start", "brand").agg(revenue_sum("revenue").alias("revenue")).select(
        "week_start", F.lit("brand").alias("level"), "brand", none.alias("retailer_name"),
        none.alias("store_code"), "revenue",
    )
    store = totals.groupBy("week_start", "retailer_name", "store_code").agg(
        revenue_sum("revenue").alias("revenue")
    ).select("week_start", F.lit("store").alias("level"), none.alias("brand"), "retailer_name", "store_code",
             "revenue")
    return total.unionByName(brand).unionByName(store)


def _run(spark: SparkSession, ledger_path: str, folder: str, build, schema: T.StructType, keys: list[str],
         max_files: int | None) -> DataFrame:
    table = f"{folder}/versions"
    stream = build(runs.table_stream(spark, ledger_path, LEDGER_SCHEMA, max_files))
    writer = stream.writeStream.outputMode("update").foreachBatch(runs.versioned_writer(table))
    runs.run_until_caught_up(writer, f"{folder}/checkpoint")
    values = [f.name for f in schema.fields if f.name not in keys]
    return runs.latest(runs.read_versions(spark, table, schema), keys, values)


def run_live_kpis(spark: SparkSession, ledger_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Bring the live store KPIs up to date with the ledger and return them."""
    out = _run(spark, ledger_path, folder, live_kpis_stream, KPI_SCHEMA, ["store_code"], max_files)
    return out.select("store_code", F.col("revenue").cast(REVENUE), "units", "bills")


def run_daily_alerts(spark: SparkSession, ledger_path: str, folder: str, target: float = DAILY_TARGET,
                     max_files: int | None = None) -> DataFrame:
    """Bring the per-day store totals up to date and return the store-days
    below ``target``."""
    keys = ["sale_date", "retailer_name", "store_code"]
    return low_sales_days(_run(spark, ledger_path, folder, daily_totals_stream, DAY_SCHEMA, keys, max_files), target)


def run_weekly_summary(spark: SparkSession, ledger_path: str, folder: str,
                       max_files: int | None = None) -> DataFrame:
    """Bring the weekly totals up to date and return the weekly summary."""
    keys = ["week_start", "brand", "retailer_name", "store_code"]
    return weekly_summary_from_totals(
        _run(spark, ledger_path, folder, weekly_totals_stream, WEEK_SCHEMA, keys, max_files)
    )
