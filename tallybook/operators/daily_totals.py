"""Daily totals of a stored ledger, kept up to date as batches are recorded.

The totals hold one row per day, retailer and store.  They are stored beside the
ledger, together with the versions they cover.  When sales were recorded or
taken back since, only the days these fall on are summed again, so the daily
reports don't read the whole ledger.  After a clean-up, which may change any
day, all of it is summed once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions.dates import utc_date
from tallybook.functions.text import title_case_letters
from tallybook.operators.measures import REVENUE, dated, revenue_sum
from tallybook.sources.ledger_store import SALES_SCHEMA, SUPERSEDED_SCHEMA, VERSION, LedgerStore

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("units", T.LongType()),
        T.StructField("bills", T.LongType()),
        VERSION,
    ]
)


def day_totals(ledger: DataFrame) -> DataFrame:
    """Revenue, units and bills per UTC sale date, retailer (trimmed and title
    cased) and store.  Rows without a sale date are left out; those without a
    retailer or store form groups of their own."""
    return dated(ledger).groupBy("sale_date", title_case_letters("retailer_name").alias("retailer_name"), "store_code").agg(
        revenue_sum().alias("revenue"), F.sum("qty").cast("long").alias("units"), F.count(F.lit(1)).alias("bills")
    )


def _changed_days(store: LedgerStore, versions: list[int]) -> list[dt.date]:
    """Days with sales that the given versions added or took back."""
    added = store.stored("sales", SALES_SCHEMA, versions).select(utc_date("ts"))
    taken_back = store.stored("superseded", SUPERSEDED_SCHEMA, versions).select(utc_date("received_at"))
    return sorted(day for (day,) in added.union(taken_back).distinct().collect())


def _sold_on(days: list[dt.date]) -> Column:
    """Whether ``sale_at`` falls on one of the sorted days.  Days in a row make
    one range, which the scan can use to skip files."""
    ranges: list[list[dt.date]] = []
    for day in days:
        after = day + dt.timedelta(days=1)
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = after
        else:
            ranges.append([day, after])
    at = F.col("sale_at")
    midnight = [[F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in r] for r in ranges]
    return reduce(or_, [(at >= first) & (at < end) for first, end in midnight])


def current(store: LedgerStore, state: dict | None = None) -> DataFrame:
    """The totals of the ledger as it stands, whether or not :func:`refresh` ran."""
    state = state or store.state()
    ledger, covered = store.ledger(state), state.get("totals")
    if not covered or covered["snapshot"] != state["snapshot"] or not set(covered["versions"]) <= set(state["versions"]):
        return day_totals(ledger)
    totals = store.stored("day_totals", TOTALS_SCHEMA, [covered["version"]]).drop("version")
    since = [v for v in state["versions"] if v not in covered["versions"]]
    days = _changed_days(store, since) if since else []
    if not days:
        return totals
    return totals.filter(~F.col("sale_date").isin(days)).unionByName(day_totals(ledger.filter(_sold_on(days))))


def refresh(store: LedgerStore) -> None:
    """Store the totals of the ledger as it stands."""
    state = store.state()
    covers = {"versions": state["versions"], "snapshot": state["snapshot"]}
    if (state.get("totals") or {}).items() >= covers.items():
        return
    version = store.new_version(state)
    store.write("day_totals", version, current(store, state))
    store.publish(state, totals=covers | {"version": version})


def daily_revenue(totals: DataFrame) -> DataFrame:
    """Revenue, units and bills per sale date."""
    return totals.groupBy("sale_date").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").alias("units"), F.sum("bills").alias("bills")
    )


def store_daily_revenue(totals: DataFrame) -> DataFrame:
    """Revenue per retailer, store and sale date, where both are known."""
    return totals.filter("retailer_name is not null and store_code is not null").select("retailer_name", "store_code", "sale_date", "revenue")
