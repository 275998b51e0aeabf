"""Runnable jobs: each reads the stored tables under a folder ``root`` and
returns the result DataFrame of one report or step.

These are the entry points a scheduler or a notebook calls; the operators
they wire together live in :mod:`tallybook.operators`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import (
    alerts, anomalies, brands, cleanup, cohorts, corrections, daily_totals, forecast, ingest, inventory, measures, periods, ranking, recording, summary_page,
)
from tallybook.plans import bundle
from tallybook.sources import export, storage, workbook
from tallybook.sources import requests as web
from tallybook.sources.ledger_store import SALES_SCHEMA, LedgerStore
from tallybook.sources.tables import REQUEST_SCHEMA, SUBMISSION_SCHEMA, read_table, use_utc
from tallybook.streaming import ledger_feeds, runs, sale_intake

# The fiscal year 2025-26, the default slice of the sliced dashboard cards.
SLICE_START, SLICE_END = "2025-04-01", "2026-03-31"
# The slicers of the sliced dashboard page: dates, brands and retailers.
PAGE_DATES = ("2025-04-01", "2025-12-31")
PAGE_BRANDS = ["kavra", "Blue Fern", "TOWNLINE"]
PAGE_RETAILERS = ["urban loom", "O'BRIEN'S OUTLET", "CAFÉ KURTA"]
# How many days past the last sale day the forecast covers.
FORECAST_DAYS = 30


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger table under ``root``, or the ledger as stored now when
    ``root`` is the folder of a ledger store."""
    store = LedgerStore(spark, root)
    if store.exists():
        use_utc(spark)
        return store.ledger()
    return read_table(spark, root, "ledger")


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_requests")


# Dashboard measures.
def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return measures.dashboard_kpis(_ledger(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    if (store := LedgerStore(spark, root)).exists():
        use_utc(spark)
        return daily_totals.daily_revenue(daily_totals.current(store))
    return measures.daily_revenue(_ledger(spark, root))


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    if (store := LedgerStore(spark, root)).exists():
        use_utc(spark)
        return daily_totals.store_daily_revenue(daily_totals.current(store))
    return measures.store_daily_revenue(_ledger(spark, root))


def brand_totals(spark: SparkSession, root: str) -> DataFrame:
    return measures.brand_totals(_ledger(spark, root))


def retailer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return measures.retailer_revenue(_ledger(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return measures.category_revenue(_ledger(spark, root))


def product_distribution(spark: SparkSession, root: str) -> DataFrame:
    return measures.product_distribution(_ledger(spark, root))


def ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    return measures.ledger_profile(_ledger(spark, root))


# Period comparisons.
def day_on_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return periods.day_on_day_revenue(_ledger(spark, root))


def week_on_week_revenue(spark: SparkSession, root: str) -> DataFrame:
    return periods.week_on_week_revenue(_ledger(spark, root))


def week_on_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    return periods.week_on_week_calendar(_ledger(spark, root))


def mtd_ytd_revenue(spark: SparkSession, root: str) -> DataFrame:
    return periods.mtd_ytd_revenue(_ledger(spark, root))


def running_mtd_ytd(spark: SparkSession, root: str) -> DataFrame:
    return periods.running_mtd_ytd(_ledger(spark, root))


def sliced_kpis(spark: SparkSession, root: str) -> DataFrame:
    return periods.sliced_kpis(_ledger(spark, root), SLICE_START, SLICE_END)


def store_kpis_sliced(spark: SparkSession, root: str) -> DataFrame:
    """The store matrix of one sliced dashboard page."""
    page = periods.sliced(_ledger(spark, root), *PAGE_DATES, brands=PAGE_BRANDS, retailers=PAGE_RETAILERS)
    return ranking.store_matrix(page)


def brand_rank_sliced(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rank of every brand on one sliced dashboard page."""
    page = periods.sliced(_ledger(spark, root), *PAGE_DATES, retailers=PAGE_RETAILERS)
    return ranking.brand_share_rank(page).select("brand", "revenue", "brand_rank")


def dashboard_page(spark: SparkSession, root: str) -> DataFrame:
    """All visuals of the summary page for the page's dates."""
    return summary_page.dashboard_page(_ledger(spark, root), *PAGE_DATES)


def sku_velocity(spark: SparkSession, root: str) -> DataFrame:
    return inventory.sku_velocity(_ledger(spark, root))


def dashboard_period_title(spark: SparkSession, root: str) -> DataFrame:
    return periods.dashboard_period_title(_ledger(spark, root), start=SLICE_START, end=SLICE_END)


# Rankings.
def store_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ranking.store_ranking(_ledger(spark, root))


def store_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ranking.store_matrix(_ledger(spark, root))


def store_bill_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.store_bill_rank(_ledger(spark, root))


def store_percentile_bands(spark: SparkSession, root: str) -> DataFrame:
    return ranking.store_percentile_bands(_ledger(spark, root))


def best_worst_store(spark: SparkSession, root: str) -> DataFrame:
    return ranking.best_worst_store(_ledger(spark, root))


def brand_share_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.brand_share_rank(_ledger(spark, root))


# Brand growth and scoring.
def latest_weeks(spark: SparkSession, root: str) -> DataFrame:
    return brands.latest_weeks(_ledger(spark, root))


def brand_wow_growth(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_wow_growth(_ledger(spark, root))


def brand_scoring(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_scoring(_ledger(spark, root))


def top_performer_brands(spark: SparkSession, root: str) -> DataFrame:
    return brands.top_performer_brands(_ledger(spark, root))


# Inventory cover.
def inventory_depletion(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_depletion(_ledger(spark, root))


def reorder_list(spark: SparkSession, root: str) -> DataFrame:
    return inventory.reorder_list(_ledger(spark, root))


def stock_days_remaining(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_days_remaining(_ledger(spark, root), read_table(spark, root, "stock_master"))


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_status(_ledger(spark, root), read_table(spark, root, "stock_master"))


def unsold_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.unsold_stock(_ledger(spark, root), read_table(spark, root, "stock_master"))


# Cohorts.
def store_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.store_cohorts(_ledger(spark, root))


def cohort_revenue_matrix(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_revenue_matrix(_ledger(spark, root))


# Forecast.
def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.sales_forecast(_ledger(spark, root), days_ahead=FORECAST_DAYS)


def forecast_next_week(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_next_week(forecast.sales_forecast(_ledger(spark, root), days_ahead=FORECAST_DAYS))


def store_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecast.store_forecasts(_ledger(spark, root), FORECAST_DAYS)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of past months beside actual revenue; the accuracy of each
    cutoff is written next to them."""
    out = storage.run_folder(spark, "forecast_backtest")
    forecast.backtest(_ledger(spark, root), FORECAST_DAYS).write.mode("errorifexists").parquet(f"{out}/days")
    tested = spark.read.parquet(f"{out}/days")
    forecast.backtest_accuracy(tested).write.mode("errorifexists").parquet(f"{out}/accuracy")
    return tested


# Anomalies.
def store_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.store_rolling_stats(_ledger(spark, root))


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.revenue_anomalies(_ledger(spark, root))


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.anomaly_counts(anomalies.revenue_anomalies(_ledger(spark, root)))


# Alerts and reports.
def daily_low_sales_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.daily_low_sales_alerts(_ledger(spark, root))


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return alerts.weekly_summary(_ledger(spark, root))


def weekly_top_stores(spark: SparkSession, root: str) -> DataFrame:
    return alerts.weekly_top_stores(_ledger(spark, root))


def weekly_brand_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return alerts.weekly_brand_leaderboard(_ledger(spark, root))


def high_mrp_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.high_mrp_alerts(_ledger(spark, root))


def recent_entries(spark: SparkSession, root: str) -> DataFrame:
    return alerts.recent_entries(_ledger(spark, root))


def zero_mrp_flags(spark: SparkSession, root: str) -> DataFrame:
    return alerts.zero_mrp_flags(_ledger(spark, root))


# Ingest of submissions and logged requests.
def coerce_submissions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.coerce_submissions(_subs(spark, root))


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_submissions(_subs(spark, root))


def dedup_submissions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedup_submissions(_subs(spark, root))


def recent_duplicate_probe(spark: SparkSession, root: str) -> DataFrame:
    return ingest.recent_duplicate_probe(_subs(spark, root), _ledger(spark, root))


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Record the submissions in the ledger and answer each one."""
    subs = _subs(spark, root)
    store = ledger_store(spark, root, "ingest_outcomes")
    recording.record(store, ingest.coerce_fields(subs))
    return recording.receipts(store, subs)


def accepted_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted_ledger_rows(_subs(spark, root))


def ingest_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_price_alerts(_subs(spark, root))


def ingest_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_outcome_summary(_subs(spark, root))


def ingest_query_params(spark: SparkSession, root: str) -> DataFrame:
    return web.ingest_query_params(_requests(spark, root))


def ingest_json_payload(spark: SparkSession, root: str) -> DataFrame:
    return web.ingest_json_payload(_requests(spark, root))


# Stored-ledger maintenance and hand-off.
def nightly_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned ledger as a new snapshot and the zero-price flags
    beside it; return the snapshot read back."""
    out = storage.run_folder(spark, "nightly_cleanup")
    ledger = _ledger(spark, root)
    cleanup.clean_ledger(ledger).write.mode("errorifexists").parquet(f"{out}/ledger")
    alerts.zero_mrp_flags(ledger).write.mode("errorifexists").parquet(f"{out}/zero_mrp_flags")
    return spark.read.parquet(f"{out}/ledger")


def ledger_repeat_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with each sale once as a new snapshot; return the
    sales that were stored more than once."""
    counted = storage.materialize(cleanup.counted_sales(_ledger(spark, root)), "ledger_repeat_repair")
    counted.drop("copies").write.mode("errorifexists").parquet(f"{storage.run_folder(spark, 'ledger_repeat_repair')}/ledger")
    return cleanup.repeated_sales(counted)


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    return corrections.ledger_audit(_ledger(spark, root))


def missing_price_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with usual prices in place of missing ones as a new
    snapshot; return the sales that had none."""
    priced = storage.materialize(corrections.with_usual_prices(_ledger(spark, root)), "missing_price_repair")
    corrections.priced_ledger(priced).write.mode("errorifexists").parquet(f"{storage.run_folder(spark, 'missing_price_repair')}/ledger")
    return corrections.missing_prices(priced)


def sheet_history_import(spark: SparkSession, root: str) -> DataFrame:
    """Store the sheet's history as rows of the ledger and return them read
    back. A rerun replaces what an earlier one stored. Rows without a readable
    date are written apart for correction."""
    sheet = read_table(spark, root, "sheet_export")
    undated = f"{storage.run_folder(spark, 'sheet_history_import')}/undated"
    workbook.undated_rows(sheet).write.mode("errorifexists").parquet(undated)
    store = ledger_store(spark, root, "sheet_history_import")
    store.rewrite(cleanup.clean_ledger(workbook.sheet_history(sheet)))
    return store.ledger()


def workbook_load(spark: SparkSession, root: str) -> DataFrame:
    return workbook.load_workbook(read_table(spark, root, "sheet_export"))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger as text files and return them read back."""
    folder = f"{storage.run_folder(spark, 'csv_export')}/ledger_csv"
    export.write_ledger_csv(_ledger(spark, root), folder)
    return export.read_ledger_csv(spark, folder)


def ledger_store(spark: SparkSession, root: str, job: str) -> LedgerStore:
    """The store in which ``job`` keeps the ledger of ``root``: the same for
    every run, so that reruns and later batches find what is recorded.  Its
    ``folder`` can be the root of any ledger report."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return LedgerStore(spark, f"{storage.shared_root(spark)}/tallybook/ledgers/{job}/{tag}", base=_table_path(root, "ledger"))


def record_sale_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged request as the sale endpoint would, and record
    accepted sales and price alerts in the ledger."""
    reqs = _requests(spark, root)
    store = ledger_store(spark, root, "record_sale_requests")
    recording.record(store, ingest.coerce_fields(web.requests_as_submissions(reqs)), _ledger(spark, root))
    return recording.receipts(store, reqs)


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the accepted submissions to the ledger and return all of it."""
    store = ledger_store(spark, root, "ledger_append")
    recording.record(store, ingest.coerce_fields(_subs(spark, root)))
    return store.ledger()


def stored_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Record the submissions and bring the stored daily totals up to date:
    revenue, units and bills by day, retailer and store.  A next batch sums
    only the days it changes."""
    store = ledger_store(spark, root, "stored_day_totals")
    recording.record(store, ingest.coerce_fields(_subs(spark, root)))
    daily_totals.refresh(store)
    return daily_totals.current(store)


def day_close(spark: SparkSession, root: str) -> DataFrame:
    """Close the trading day: record the submissions, clean the ledger, hold
    each repeated sale once and store the daily totals of its stores.  Reports
    given the store's folder as their root then read the closed ledger."""
    store = ledger_store(spark, root, "day_close")
    recording.record(store, ingest.coerce_fields(_subs(spark, root)))
    recorded = store.read("sales", SALES_SCHEMA).drop("version")
    rows = _ledger(spark, root).withColumn("seq", F.lit(None).cast("long")).unionByName(recorded)
    store.rewrite(cleanup.closed_ledger(rows))
    totals = f"{storage.run_folder(spark, 'day_close')}/store_days"
    measures.store_days(store.ledger()).write.mode("errorifexists").parquet(totals)
    return spark.read.parquet(totals)


def analytics_bundle(spark: SparkSession, root: str) -> DataFrame:
    out = storage.run_folder(spark, "analytics_bundle")
    return bundle.run_bundle(spark, read_table(spark, root, "sheet_export"), out, forecast_days=FORECAST_DAYS)


# Stream jobs: each brings its stream up to date with the stored tables
# (resuming from its checkpoint) and returns the result so far.
def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Record submissions as they arrive; return every receipt so far."""
    store = ledger_store(spark, root, "stream_ingest")
    sale_intake.record_stream(spark, _table_path(root, "submissions"), SUBMISSION_SCHEMA, store, f"{store.folder}/checkpoint")
    return recording.receipts(store)


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return sale_intake.dedup_stream(spark, _table_path(root, "submissions"), runs.stream_folder(spark, "sale_dedup", root))


def stream_record_requests(spark: SparkSession, root: str) -> DataFrame:
    """Record logged requests as they arrive; return every receipt so far."""
    store = ledger_store(spark, root, "stream_record_requests")
    sale_intake.record_stream(
        spark, _table_path(root, "web_requests"), REQUEST_SCHEMA, store, f"{store.folder}/checkpoint",
        as_submissions=web.requests_as_submissions, ledger=_ledger(spark, root),
    )
    return recording.receipts(store)


def stream_daily_alerts(spark: SparkSession, root: str) -> DataFrame:
    folder = runs.stream_folder(spark, "daily_alerts", root)
    return ledger_feeds.run_daily_alerts(spark, _table_path(root, "ledger"), folder)


def stream_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    folder = runs.stream_folder(spark, "weekly_summary", root)
    return ledger_feeds.run_weekly_summary(spark, _table_path(root, "ledger"), folder)


def stream_live_kpis(spark: SparkSession, root: str) -> DataFrame:
    folder = runs.stream_folder(spark, "live_kpis", root)
    return ledger_feeds.run_live_kpis(spark, _table_path(root, "ledger"), folder)
