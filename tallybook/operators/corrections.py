"""Stored sales to correct: rows that break the rules of the sale endpoint, and
sales stored without a price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import fiscal_year, iso_week, utc_date
from tallybook.functions.text import trim_ws
from tallybook.operators.ingest import MRP_RANGE, QTY_RANGE
from tallybook.operators.inventory import style_key
from tallybook.sources.tables import LEDGER_COLUMNS, MONEY

REVENUE = "decimal(28,2)"


def _holds(rule: Column, *needed: str) -> Column:
    """Whether a rule holds; it does when a value it is computed from is null,
    and doesn't when only the checked value is."""
    known = F.lit(True)
    for c in needed:
        known &= F.col(c).isNotNull()
    return ~known | F.coalesce(rule, F.lit(False))


def _bill(mrp_value: Column) -> Column:
    return F.greatest(F.lit(0), mrp_value - F.coalesce("discount", F.lit(0)))


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Every stored sale that breaks a rule by which the sale endpoint builds
    its rows, with the names of the rules it breaks."""
    day = utc_date("sale_at")
    rules = {
        **{c: _holds(trim_ws(c) != "") for c in ("retailer_name", "store_code", "brand", "style_code")},
        "mrp": _holds(F.col("mrp").between(*map(int, MRP_RANGE))),
        "qty": _holds(F.col("qty").between(*map(int, QTY_RANGE))),
        "sale_at": F.col("sale_at").isNotNull(),
        "week": _holds(F.col("week") == iso_week(day), "sale_at"),
        "fy": _holds(F.col("fy") == fiscal_year(day), "sale_at"),
        "stock_no": _holds(F.upper("stock_no") == F.upper(F.concat(F.lit("STK-"), "style_code")), "style_code"),
        "mrp_value": _holds(F.col("mrp_value") == F.col("mrp") * F.col("qty"), "mrp", "qty"),
        "bill_val": _holds(F.col("bill_val") == _bill(F.col("mrp_value")), "mrp_value"),
    }
    broken = F.array_compact(F.array(*[F.when(~holds, F.lit(name)) for name, holds in rules.items()]))
    return ledger.withColumn("broken_rules", broken).filter(F.size("broken_rules") > 0).select(
        "retailer_name", "store_code", "bill_no", "sale_at", "style_code", "bill_val", "broken_rules"
    )


def usual_prices(ledger: DataFrame) -> DataFrame:
    """The price each style (trimmed, upper case) is most often sold at; of
    equally frequent ones, the lowest."""
    return (
        ledger.filter(F.col("mrp") > 0)
        .groupBy(style_key().alias("style"), "mrp")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("style <> ''")
        .groupBy("style")
        .agg(F.max_by("mrp", F.struct("n", -F.col("mrp"))).alias("usual"))
    )


def with_usual_prices(ledger: DataFrame) -> DataFrame:
    """The ledger with ``has_price``, the style's ``usual`` price and, for sales
    without a price, ``new_value`` and ``new_bill`` at that price."""
    value = (F.col("usual") * F.col("qty")).cast(REVENUE)
    bill = F.when((F.col("bill_val") > 0) | value.isNull(), F.col("bill_val")).otherwise(_bill(value)).cast(REVENUE)
    rows = ledger.withColumn("style", style_key()).withColumn("has_price", F.coalesce(F.col("mrp") != 0, F.lit(False)))
    return rows.join(usual_prices(ledger), "style", "left").withColumns({"new_value": value, "new_bill": bill})


def missing_prices(priced: DataFrame) -> DataFrame:
    """The sales stored without a price, at their style's usual one, and the
    revenue that recovers."""
    recovered = F.coalesce("new_bill", F.lit(0)) - F.coalesce("bill_val", F.lit(0))
    return priced.filter("not has_price").select(
        "retailer_name", "store_code", "bill_no", "sale_at", "style_code", "qty", F.col("usual").alias("mrp"),
        F.col("new_value").alias("mrp_value"), F.col("new_bill").alias("bill_val"), recovered.cast(REVENUE).alias("recovered_revenue"),
    )


def priced_ledger(priced: DataFrame) -> DataFrame:
    """The ledger with usual prices in place of missing ones; sales of a style
    without any stay as they are."""
    is_new = ~F.col("has_price") & F.col("usual").isNotNull()
    new = {"mrp": "usual", "mrp_value": "new_value", "bill_val": "new_bill"}
    return priced.select(*[F.when(is_new, F.col(new[c])).otherwise(F.col(c)).cast(MONEY).alias(c) if c in new else F.col(c) for c in LEDGER_COLUMNS])
