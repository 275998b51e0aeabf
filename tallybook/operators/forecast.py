"""Daily revenue forecasts: of the chain, of its stores, and of past months.

The model is additive, in the spirit of the usual decomposable time-series
forecasters: a piecewise-linear trend whose slope may change at 25 points
evenly spread over the first 80% of the history, a yearly season of Fourier
order 10 and a weekly season of order 3.  Priors become a ridge penalty:
every feature is multiplied by its prior scale and all coefficients share
one penalty, so the fit is the posterior mode under Gaussian priors with
those scales.  The noise level is re-estimated from the residuals and the
model is fitted a second time with it.

A series has one row a day, so it is small however many sales it sums up.
Spark sums the sales and deals the series out; each is fitted in one task, and
any number of them side by side.

The 80% bounds start from the outer percentiles of what the model
misses a day by when it is fitted without it -- daily revenue is heavy-tailed,
so a Gaussian band would cover far more than 80% -- and widen with trend
uncertainty that grows with the horizon: future slope changes arrive at the
historical rate with the historical mean size, which gives a variance of
``rate * 2 * b**2 * h**3 / 3`` at scaled horizon ``h``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions.numbers import round_half_even
from tallybook.functions.text import trim_ws
from tallybook.operators.measures import daily_revenue, dated, revenue_sum
from tallybook.sources.storage import materialize

# Model settings: changepoints, the share of history they cover, and the
# prior scales of slope changes, seasonal terms and the base slope.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASON_PRIOR = 10.0
TREND_PRIOR = 5.0
# Fourier orders and periods (days) of the yearly and weekly seasons.
YEARLY_ORDER, YEAR_DAYS = 10, 365.25
WEEKLY_ORDER, WEEK_DAYS = 3, 7.0
# The percentiles of past misses that bound the 80% interval, a little outside
# the outer tenths since coming days also depart from the fitted pattern, and the
# upper 90% point of the standard normal for the trend part of its width.
LOWER_Q, UPPER_Q = 0.08, 0.92
INTERVAL_Z = 1.2815515655446004


FITTED = ["forecast_revenue", "lower_bound", "upper_bound"]


def features(day: np.ndarray, first: float, span: float) -> np.ndarray:
    """The model's features of dates given as days since 1970-01-01."""
    t = (day - first) / span
    changes = CHANGEPOINT_RANGE * np.arange(1, N_CHANGEPOINTS + 1) / N_CHANGEPOINTS
    columns = [t[:, None] * TREND_PRIOR, np.maximum(t[:, None] - changes, 0.0) * CHANGEPOINT_PRIOR]
    for order, period in ((YEARLY_ORDER, YEAR_DAYS), (WEEKLY_ORDER, WEEK_DAYS)):
        angle = day[:, None] * (2.0 * np.pi * np.arange(1, order + 1) / period)
        columns += [np.sin(angle) * SEASON_PRIOR, np.cos(angle) * SEASON_PRIOR]
    return np.hstack(columns)


def fit_series(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast one series (``day``, ``revenue``) on all of its days, also
    those without ``revenue``, from the ones that have it."""
    day, known = rows["day"].to_numpy(float), rows["revenue"].notna().to_numpy()
    if not known.any():
        return rows.iloc[:0].assign(**dict.fromkeys(FITTED, 0.0))
    first, last = day[known].min(), day[known].max()
    span, scale = max(last - first, 1.0), max(rows["revenue"].abs().max(), 1e-9)
    x, y = features(day, first, span), rows["revenue"].to_numpy(float)[known] / scale
    middle, level = x[known].mean(0), y.mean()
    centred = x - middle
    squares, products = centred[known].T @ centred[known], centred[known].T @ (y - level)
    noise = (0.5 * max(y.std(), 1e-9)) ** 2
    for _ in range(2):
        inverse = np.linalg.inv(squares + noise * np.eye(len(squares)))
        weights = inverse @ products
        fitted = centred @ weights + level
        # Each day pulls the fit to itself: fitted without it, the model would miss it by more.
        pull = ((centred @ inverse) * centred).sum(1) + 1 / known.sum()
        missed = (y - fitted[known]) / np.maximum(1 - pull[known], 0.1)
        noise = max((missed**2).mean(), 1e-12)
    low, high = np.quantile(missed, [LOWER_Q, UPPER_Q], method="inverted_cdf")
    doubt = np.where(known, 1.0, np.sqrt(1 + pull))
    change = np.abs(weights[1 : N_CHANGEPOINTS + 1] * CHANGEPOINT_PRIOR).mean()
    ahead = np.maximum((day - first) / span - 1.0, 0.0)
    spread = INTERVAL_Z * np.sqrt(N_CHANGEPOINTS * 2.0 * change**2 / 3.0 * ahead**3)
    bounds = fitted + min(low, 0.0) * doubt - spread, fitted + max(high, 0.0) * doubt + spread
    return rows.assign(**{name: value * scale for name, value in zip(FITTED, (fitted, *bounds), strict=True)})


def fit_each(series: DataFrame, *keys: str) -> DataFrame:
    """Forecast the series of each ``keys``: its ``sale_date``, ``revenue``
    (null on dates to forecast) and the forecast with its bounds, unrounded."""
    rows = series.select(*keys, F.unix_date("sale_date").alias("day"), F.col("revenue").cast("double").alias("revenue"))
    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.DoubleType()) for c in FITTED)])
    fitted = rows.groupBy(*keys).applyInPandas(fit_series, schema)
    return fitted.select(*keys, F.date_from_unix_date("day").alias("sale_date"), "revenue", *FITTED)


def rounded(name: str, floor: float | None = 0.0):
    """A forecast column to the cent, no lower than ``floor``."""
    value = F.col(name) if floor is None else F.greatest(F.col(name), F.lit(floor))
    return round_half_even(value, 2).alias(name)


def days_after(last_day: DataFrame, days: int) -> DataFrame:
    """The ``days`` dates after the one in ``last_day`` (one row and column)."""
    last = F.col(last_day.columns[0])
    dates = F.sequence(F.date_add(last, 1), F.date_add(last, days)) if days > 0 else F.array().cast("array<date>")
    return last_day.select(F.explode(dates).alias("sale_date"))


def fit_forecast(series: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Forecast ``series`` (``sale_date``, ``revenue``) over its own dates
    and ``days_ahead`` further days, with 80% bounds. An empty series gives
    no rows."""
    series = series.select("sale_date", F.col("revenue").cast("double").alias("revenue"))
    future = days_after(series.agg(F.max("sale_date")), days_ahead).withColumn("revenue", F.lit(None).cast("double"))
    fitted = fit_each(series.unionByName(future).withColumn("series", F.lit(0)), "series")
    return fitted.select("sale_date", *map(rounded, FITTED[:2]), rounded(FITTED[2], None), F.col("revenue").isNull().alias("is_future"))


def sales_forecast(ledger: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Forecast of daily revenue, trained on the days with positive revenue."""
    series = daily_revenue(ledger, positive_only=True).select("sale_date", "revenue")
    return fit_forecast(series, days_ahead)


def forecast_next_week(forecast: DataFrame) -> DataFrame:
    """Mean forecast revenue of the first seven future days (one row)."""
    first_week = forecast.filter(F.col("is_future")).orderBy("sale_date").limit(7)
    return first_week.agg(F.avg("forecast_revenue").alias("next_week_avg"))


def backtest(ledger: DataFrame, horizon: int = 30, min_history: int = 365) -> DataFrame:
    """Forecasts of past days from what was known before them.

    Cutoffs lie ``horizon`` days apart, back from the latest day of sales, as
    long as ``min_history`` days lie before them. The model is fitted to the
    days up to each cutoff and compared with the ``horizon`` days after it. A
    short series has no cutoff and gives no rows.
    """
    series = materialize(daily_revenue(ledger, positive_only=True).select("sale_date", "revenue"), "forecast_backtest")
    first, last = series.agg(F.min("sale_date"), F.max("sale_date")).first()
    cutoffs = [] if first is None else [last - dt.timedelta(days=d) for d in range(horizon, (last - first).days - min_history + 1, horizon)]
    result = series.limit(0).select(
        F.col("sale_date").alias("cutoff_date"), "sale_date", F.col("revenue").alias("actual_revenue"),
        *(F.lit(0.0).alias(c) for c in ("forecast_revenue", "lower_bound", "upper_bound")),
    )
    if not cutoffs:
        return result
    # Every cutoff gets the days up to it, and the days to compare without their revenue.
    cutoff = F.explode(F.filter(F.array(*map(F.lit, cutoffs)), lambda c: F.date_add(c, horizon) >= F.col("sale_date"))).alias("cutoff_date")
    known = series.select(cutoff, "sale_date", "revenue").withColumn("revenue", F.when(F.col("sale_date") <= F.col("cutoff_date"), F.col("revenue")))
    actual = series.select("sale_date", F.col("revenue").alias("actual_revenue"))
    return fit_each(known, "cutoff_date").filter("revenue is null").join(actual, "sale_date").select(
        "cutoff_date", "sale_date", "actual_revenue", *map(rounded, FITTED[:2]), rounded(FITTED[2], None)
    )


def store_forecasts(ledger: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Forecast revenue of every store for the ``days_ahead`` days after the
    latest sale, and of the chain, which is the sum of its stores.

    A store's history starts with its first sale; on a day when only others
    sold, it sold nothing. What the chain's own forecast differs from the sum of
    its stores' is shared out by how uncertain each store is, so a store with a
    steady pattern keeps its forecast. Stores are compared trimmed and in upper
    case; undated rows and rows without a store are left out.
    """
    sold = dated(ledger).filter("store_code is not null").groupBy(F.upper(trim_ws("store_code")).alias("store_code"), "sale_date").agg(revenue_sum().alias("revenue"))
    sold = materialize(sold, "store_forecasts")
    chain = sold.groupBy("sale_date").agg(F.sum("revenue").alias("revenue"))
    # The list of all trading days has one date a day, so each store can have a copy.
    trading_days = chain.agg(F.sort_array(F.collect_list("sale_date"))).scalar()
    latest = F.element_at("trading_days", -1)
    ahead = F.transform(F.sequence(F.lit(1), F.lit(days_ahead)), lambda i: F.date_add(latest, i))
    days = (
        sold.groupBy("store_code")
        .agg(F.min("sale_date").alias("since"))
        .withColumn("trading_days", trading_days)
        .select("store_code", latest.alias("latest"), F.explode(F.concat(F.filter("trading_days", lambda d: d >= F.col("since")), ahead)).alias("sale_date"))
    )
    history = F.when(F.col("sale_date") <= F.col("latest"), F.coalesce("revenue", F.lit(0)))
    stores = days.join(sold, ["store_code", "sale_date"], "left").withColumn("revenue", history)
    future = days_after(sold.agg(F.max("sale_date")), days_ahead).withColumn("revenue", F.lit(None).cast("double"))
    whole = fit_each(chain.withColumn("revenue", F.col("revenue").cast("double")).unionByName(future).withColumn("series", F.lit(0)), "series")
    whole = whole.filter("revenue is null").select("sale_date", *(F.col(c).alias(f"chain_{c}") for c in FITTED))
    fitted = materialize(fit_each(stores, "store_code").filter("revenue is null"), "store_forecasts")

    doubt = F.pow(F.col("upper_bound") - F.col("lower_bound"), 2)
    totals = fitted.groupBy("sale_date").agg(F.sum("forecast_revenue").alias("total"), F.sum(doubt).alias("doubts"))
    totals = totals.join(whole, "sale_date")
    shift = F.when(F.col("doubts") > 0, (F.col("chain_forecast_revenue") - F.col("total")) * doubt / F.col("doubts")).otherwise(0.0)
    shifted = fitted.join(F.broadcast(totals), "sale_date").withColumn("shift", shift)
    each = shifted.select(F.lit("store").alias("level"), "store_code", "sale_date", *(round_half_even(F.greatest(F.col(c) + F.col("shift"), F.lit(0.0)), 2).alias(c) for c in FITTED))
    each = materialize(each, "store_forecasts")
    summed = each.groupBy("sale_date").agg(F.sum("forecast_revenue").alias("total")).join(whole, "sale_date")
    bounds = (F.greatest(F.col("total") + F.col(f"chain_{c}") - F.col("chain_forecast_revenue"), F.lit(0.0)) for c in FITTED)
    return each.unionByName(
        summed.select(F.lit("chain").alias("level"), F.lit(None).cast("string").alias("store_code"), "sale_date", *(round_half_even(b, 2).alias(c) for b, c in zip(bounds, FITTED)))
    )


def backtest_accuracy(tested: DataFrame) -> DataFrame:
    """Each cutoff's mean absolute error and share of days within the bounds."""
    actual = F.col("actual_revenue").cast("double")
    return tested.groupBy("cutoff_date").agg(
        F.avg(F.abs(actual - F.col("forecast_revenue"))).alias("mean_absolute_error"),
        F.avg(actual.between(F.col("lower_bound"), F.col("upper_bound")).cast("double")).alias("share_within_bounds"),
    )
