"""The forecast on a planted series: it recovers the trend and the weekly
cycle, keeps its bounds ordered and covers about 80% of held-out days."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallybook.operators import forecast

START = dt.date(2024, 1, 1)
WEEKLY = [0.0, 300.0, 200.0, 100.0, -100.0, -250.0, -250.0]


def planted(n_days: int, seed: int = 7):
    """Made-up daily revenue: 5000 plus 4 a day, a weekly cycle and noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_days):
        d = START + dt.timedelta(days=i)
        rows.append((d, 5000.0 + 4.0 * i + WEEKLY[d.weekday()] + rng.gauss(0.0, 150.0)))
    return rows


def truth(d: dt.date) -> float:
    return 5000.0 + 4.0 * (d - START).days + WEEKLY[d.weekday()]


def test_planted_trend_and_week(spark):
    rows = planted(500)
    series = spark.createDataFrame(rows[:470], "sale_date date, revenue double")
    out = forecast.fit_forecast(series, days_ahead=30).orderBy("sale_date").collect()
    assert len(out) == 500
    assert [r.is_future for r in out] == [False] * 470 + [True] * 30
    assert [r.sale_date for r in out] == [d for d, _ in rows]
    for r in out:
        assert r.lower_bound <= r.forecast_revenue
        assert r.upper_bound < 0 or r.forecast_revenue <= r.upper_bound
        assert r.forecast_revenue >= 0 and r.lower_bound >= 0
    future = [r for r in out if r.is_future]
    # The forecast follows the planted truth closely on unseen days.
    err = max(abs(r.forecast_revenue - truth(r.sale_date)) for r in future)
    assert err < 250.0
    # Weekday shape of the future days matches the planted cycle.
    by_day = {}
    for r in future:
        by_day.setdefault(r.sale_date.weekday(), []).append(r.forecast_revenue - 4.0 * (r.sale_date - START).days)
    level = sum(sum(v) / len(v) for v in by_day.values()) / 7
    for wd, vals in by_day.items():
        assert abs(sum(vals) / len(vals) - level - (WEEKLY[wd] - sum(WEEKLY) / 7)) < 80.0
    # About 80% of held-out actuals fall within the bounds.
    actual = dict(rows)
    inside = sum(r.lower_bound <= actual[r.sale_date] <= r.upper_bound for r in future)
    assert 0.6 <= inside / len(future) <= 1.0


def test_clipping_and_next_week(spark):
    # Made-up series falling toward zero so the forecast must clip at zero.
    rows = [(START + dt.timedelta(days=i), max(0.0, 1000.0 - 9.0 * i) + 1.0) for i in range(120)]
    series = spark.createDataFrame(rows, "sale_date date, revenue double")
    fc = forecast.fit_forecast(series, days_ahead=5)
    got = fc.collect()
    assert len(got) == 125
    assert all(r.forecast_revenue >= 0 and r.lower_bound >= 0 for r in got)
    nxt = forecast.forecast_next_week(fc).collect()
    assert len(nxt) == 1
    fut = sorted((r for r in got if r.is_future), key=lambda r: r.sale_date)
    assert math.isclose(nxt[0].next_week_avg, sum(r.forecast_revenue for r in fut) / len(fut), rel_tol=1e-9)


def test_ledger_forecast_shape(spark, data_dir):
    from tallybook.plans import jobs

    fc = jobs.sales_forecast(spark, f"{data_dir}/sf0.001")
    assert fc.columns == ["sale_date", "forecast_revenue", "lower_bound", "upper_bound", "is_future"]
    assert fc.filter("is_future").count() == jobs.FORECAST_DAYS
    assert fc.groupBy("sale_date").count().filter("count > 1").count() == 0
    assert fc.filter(F.col("lower_bound") > F.col("forecast_revenue")).count() == 0


def test_backtest_covers_about_four_days_in_five(spark):
    # Made-up sales of one bill a day over eight held-out months.
    rows = [(d, Decimal(round(v, 2)).quantize(Decimal("0.01"))) for d, v in planted(365 + 8 * 30 + 1)]
    ledger = spark.createDataFrame(rows, "day date, bill_val decimal(18,2)").withColumn("sale_at", F.col("day").cast("timestamp")).withColumn("qty", F.lit(1))
    tested = forecast.backtest(ledger).persist()
    scores = forecast.backtest_accuracy(tested).collect()
    assert len(scores) == 8 and tested.count() == 240
    inside = sum(r.share_within_bounds for r in scores) / len(scores)
    assert 0.7 <= inside <= 0.9
    assert all(r.mean_absolute_error < 0.05 * 5000 for r in scores)
    assert forecast.backtest(ledger.filter("day < '2024-06-01'")).isEmpty()
    tested.unpersist()


def test_store_forecasts_keep_steady_stores_and_add_up(spark):
    # Made-up stores: one with a trend and a weekly cycle, a noisy one, one that opened late and sells on few days.
    rng = random.Random(11)
    rows = []
    for i in range(450):
        d = START + dt.timedelta(days=i)
        rows.append((d, " a-1", truth(d)))
        rows.append((d, "B-2", abs(rng.gauss(4000.0, 2500.0))))
        if i > 400 and i % 5 == 0:
            rows.append((d, "C-3", 300.0))
    rows += [(None, "B-2", 9.0), (START, None, 9.0)]
    ledger = spark.createDataFrame([(d, s, Decimal(v).quantize(Decimal("0.01"))) for d, s, v in rows], "day date, store_code string, bill_val decimal(18,2)")
    out = forecast.store_forecasts(ledger.withColumn("sale_at", F.col("day").cast("timestamp")), 30).collect()
    assert len(out) == 4 * 30 and all(0 <= r.lower_bound <= r.forecast_revenue <= r.upper_bound for r in out)
    by = {(r.store_code, r.sale_date): r.forecast_revenue for r in out}
    days = [START + dt.timedelta(days=i) for i in range(450, 480)]
    assert all(abs(by[None, d] - sum(by[s, d] for s in ("A-1", "B-2", "C-3"))) < 0.03 for d in days)
    assert sum(abs(by["A-1", d] / truth(d) - 1) for d in days) / 30 < 0.05
    assert forecast.store_forecasts(ledger.limit(0).withColumn("sale_at", F.col("day").cast("timestamp"))).collect() == []
