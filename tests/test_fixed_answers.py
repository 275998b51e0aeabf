"""Reports and parsing against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallybook.operators import brands, cleanup, cohorts, forecast, ingest, inventory, measures, periods, summary_page
from tallybook.sources import workbook
from tallybook.sources.tables import LEDGER_SCHEMA, SUBMISSION_SCHEMA


def ledger(spark, *rows):
    """Ledger rows from the given cells; the others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows], LEDGER_SCHEMA)


def sale(day, revenue=1, **more):
    at = day and dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return {"sale_at": at, "bill_val": Decimal(revenue), "qty": 1, "store_code": "S", "brand": "B", "retailer_name": "R"} | more


def test_latest_day_counts_sales_without_a_store(spark):
    rows = ledger(spark, sale("2025-05-02", 5, store_code=None), sale("2025-05-01", 7))
    (r,) = periods.day_on_day_revenue(rows).collect()
    assert (r.today_revenue, r.yesterday_revenue) == (0, 7)
    rows = ledger(spark, sale("2025-05-05", 5, store_code=None), sale("2025-05-01", 7))
    (r,) = periods.week_on_week_calendar(rows).collect()
    assert (r.this_week_revenue, r.last_week_revenue) == (0, 7)


def test_empty_slice_has_no_units(spark):
    (r,) = periods.sliced_kpis(ledger(spark, sale("2025-05-02")), "2020-01-01", "2020-01-31").collect()
    assert (r.total_units, r.total_bills, r.total_revenue) == (0, 0, 0)


def test_retailer_keeps_its_accented_capital(spark):
    rows = ledger(spark, sale("2025-05-02", retailer_name="ÉCLAT MODE"))
    assert [r.retailer_name for r in measures.retailer_revenue(rows).collect()] == ["ÉClat Mode"]


def test_velocity_divides_eight_dates_by_seven(spark):
    rows = [sale(f"2025-05-0{d}", qty=7, style_code="x") for d in range(1, 9)] + [sale("2025-04-30", qty=70, style_code="x")]
    assert [tuple(r) for r in inventory.sku_velocity(ledger(spark, *rows)).collect()] == [("x", 56, 8.0)]


def test_empty_series_has_no_forecast(spark):
    out = forecast.sales_forecast(ledger(spark))
    assert out.count() == 0 and out.columns[1] == "forecast_revenue"


def test_raw_headers_are_recognised(spark):
    sheet = spark.createDataFrame([("1", "2")], ["Store Code ", "core/non-core"])
    assert workbook.normalize_headers(sheet).columns == ["store_code", "core_non_core"]


def test_summary_page_adds_up(spark):
    rows = ledger(spark, sale("2025-05-02", 5, brand=" b "), sale("2025-05-01", 7, brand=""), sale(None, 2, qty=None, brand=None))
    got = {(r.visual, r.label): (int(r.revenue), r.units, r.bills, r.avg_bill_value) for r in summary_page.dashboard_page(rows).collect()}
    assert got[("total", None)] == (14, 2, 3, 14 / 3)
    assert {k[1]: v[0] for k, v in got.items() if k[0] == "brand"} == {"B": 5, None: 9}
    assert {k[1]: v[0] for k, v in got.items() if k[0] == "day"} == {"2025-05-02": 5, "2025-05-01": 7, None: 2}
    (total,) = summary_page.dashboard_page(rows, "2020-01-01", "2020-01-31").collect()
    assert tuple(total) == ("total", None, 0, 0, 0, 0.0)


def test_repeated_sales_are_kept_once(spark):
    twice, by_hand = sale("2025-05-02", 5, bill_no="1"), sale("2025-05-02", 5)
    rows = ledger(spark, twice, twice, twice, by_hand, by_hand, sale("2025-05-02", 5, bill_no="1", brand="b"), sale(None, 0, bill_no="2"))
    counted = cleanup.counted_sales(rows)
    (r,) = cleanup.repeated_sales(counted).collect()
    assert (r.bill_no, r.copies, r.excess_revenue) == ("1", 3, 10)
    repaired = counted.drop("copies")
    assert repaired.count() == 5 and cleanup.repeated_sales(cleanup.counted_sales(repaired)).isEmpty()


def test_sheet_history_under_its_own_headings(spark):
    cells = dict.fromkeys(workbook.EXPORT_COLUMNS) | {
        "retailer_name": "o'brien's outlet", "sale_date": "05-may-2025", "week": " 7 ", "mrp": "1,299", "discount": "x", "bill_val": "10.5", "time_stamp": "05-MAY-2025 10:30",
    }
    names = ["DATE" if c == "sale_date" else c.replace("_", "/ ").upper() for c in cells]
    schema = ", ".join(f"`{n}` string" for n in reversed(names))
    sheet = spark.createDataFrame([tuple(reversed(cells.values())), (None,) * len(cells)], schema)
    (r,) = cleanup.clean_ledger(workbook.sheet_history(sheet)).collect()
    assert (r.retailer_name, r.week, r.fy, r.mrp, r.qty, r.discount, r.bill_val) == ("O'brien's Outlet", 7, "2025-26", 0, 1, 0, Decimal("10.50"))
    assert r.sale_at == dt.datetime(2025, 5, 5) and r.ts == dt.datetime(2025, 5, 5, 10, 30)
    assert workbook.undated_rows(sheet).count() == 1


def test_cohorts_count_calendar_months(spark):
    rows = ledger(
        spark,
        sale("2024-12-15", 10, store_code="a"), sale("2025-02-01", 3, store_code=" A "),
        sale("2024-12-31", 5, store_code="b"), sale("2025-01-01", 2, store_code="b"), sale(None, 99, store_code="b"),
    )
    got = cohorts.cohort_revenue_matrix(rows).orderBy("months_since_onboard").collect()
    assert [tuple(r)[1:] for r in got] == [("Dec 2024", 0, 2, 2, 15), ("Dec 2024", 1, 1, 1, 2), ("Dec 2024", 2, 1, 1, 3)]


def test_days_of_stock_at_the_last_weeks_pace(spark):
    rows = ledger(spark, *(sale(day, qty=n, style_code="x1") for day, n in [("2025-05-10", 3), ("2025-05-03", 4), ("2025-04-01", 6)]))
    stock = spark.createDataFrame([("X1 ", 20)], "style_code string, opening_stock int")
    (r,) = inventory.stock_days_remaining(rows, stock).collect()
    assert tuple(r)[1:] == (20, 13, 1.0, 7.0)


def test_brand_scores_span_the_scale(spark):
    rows = ledger(spark, *(sale(day, r, qty=r, brand=b) for b, day, r in [("A", "2025-05-06", 10), ("A", "2025-05-13", 30), ("B", "2025-05-06", 10), ("B", "2025-05-13", 5)]))
    got = brands.brand_scoring(rows).orderBy("rank").collect()
    assert [(r.rank, r.brand, r.total_revenue, r.wow_growth_pct, r.composite_score) for r in got] == [(1, "A", 40, 200.0, 100.0), (2, "B", 15, -50.0, 0.0)]


def test_dashboard_title(spark):
    rows = ledger(spark, sale("2025-04-03"), sale("2025-05-02"), sale("2026-06-09"), sale(None))
    assert [tuple(r) for r in periods.dashboard_period_title(rows, start="2025-04-01", end="2026-03-31").collect()] == [("Sales Dashboard  |  09 Jun 2026", "Showing: 03 Apr – 02 May 2025")]
    assert periods.dashboard_period_title(rows, end="2020-01-01").first().period is None


def test_accepted_sales_as_ledger_rows(spark):
    at = dt.datetime(2025, 4, 1, 0, 30, tzinfo=dt.timezone.utc)

    def submission(seq, **fields):
        fields = {"retailer_name": "urban LOOM", "store_code": "S-1", "brand": "kavra", "style_code": "ab1", "mrp": "60000", "qty": "2", "discount": "100"} | fields
        return (seq, at, *(fields.get(c) for c in SUBMISSION_SCHEMA.names[2:]))

    rows = [submission(1), submission(2), submission(3, store_code="S-2", mrp="50", discount="500"), submission(4, store_code=None)]
    subs = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    first, zero = ingest.accepted_ledger_rows(subs).orderBy("seq").collect()
    assert (first.seq, first.retailer_name, first.brand, first.style_code, first.stock_no) == (1, "Urban Loom", "KAVRA", "AB1", "STK-ab1")
    assert (first.week, first.fy, first.bill_no) == (14, "2025-26", "B-1743467400000")
    assert (first.mrp, first.qty, first.mrp_value, first.discount, first.bill_val) == (60000, 2, 120000, 100, 119900)
    assert (zero.seq, zero.mrp_value, zero.bill_val) == (3, 100, 0)
    assert [tuple(r) for r in ingest.ingest_price_alerts(subs).collect()] == [(1, "S-1", "ab1", 60000.0, 120000.0)]
    summary = {r.status: (r.submissions, r.price_alerts, r.zero_bills) for r in ingest.ingest_outcome_summary(subs).collect()}
    assert summary["success"] == (2, 1, 1) and summary["duplicate"] == (1, 0, 0) and sum(n for n, _, _ in summary.values()) == 4
