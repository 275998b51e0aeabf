"""Corrections of stored sales and unsold stock, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallybook.operators import corrections, inventory
from test_fixed_answers import ledger, sale


def good(**more):
    return sale(
        "2025-05-02", 150, retailer_name="R", style_code="x1", stock_no="stk-X1", mrp=Decimal(100), qty=2, mrp_value=Decimal(200),
        discount=Decimal(50), week=18, fy="2025-26",
    ) | more


def test_audit_names_the_broken_rules(spark):
    rows = [
        good(), good(bill_no="a", brand=" \t", qty=None), good(bill_no="b", mrp=Decimal("0.99")), good(bill_no="c", sale_at=None, week=None, fy=None),
        good(bill_no="d", week=None, fy="2024-25"), good(bill_no="e", stock_no=None, bill_val=None), good(bill_no="f", discount=None, mrp_value=None),
        good(bill_no="g", style_code=None, stock_no=None), good(discount=Decimal(999), bill_val=Decimal(0)), good(bill_no="h", discount=None),
    ]
    got = {r.bill_no: r.broken_rules for r in corrections.ledger_audit(ledger(spark, *rows)).collect()}
    assert got == {
        "a": ["brand", "qty"], "b": ["mrp", "mrp_value"], "c": ["sale_at"], "d": ["week", "fy"], "e": ["stock_no", "bill_val"],
        "f": ["mrp_value"], "g": ["style_code"], "h": ["bill_val"],
    }


def test_missing_prices_take_the_usual_one(spark):
    def sold(bill, style, mrp, qty=2, bill_val=None, discount=None):
        money = [None if x is None else Decimal(x) for x in (mrp, bill_val, discount)]
        return sale("2025-05-02", 0, bill_no=bill, style_code=style, mrp=money[0], qty=qty, bill_val=money[1], discount=money[2])

    rows = ledger(
        spark, sold("p", "X ", 30), sold("p", "x", 20), sold("p", "X", 20), sold("p", "x", 30), sold("a", " x", None, discount=5), sold("b", "X", 0, bill_val=7),
        sold("c", "x", 0, qty=None), sold("d", "y", 0, bill_val=3), sold("e", " ", None), sold("p", " ", 9), sold("f", "x", None, discount=99, bill_val=0),
    )
    priced = corrections.with_usual_prices(rows)
    got = {r.bill_no: (r.mrp, r.mrp_value, r.bill_val, r.recovered_revenue) for r in corrections.missing_prices(priced).collect()}
    assert got == {
        "a": (20, 40, 35, 35), "b": (20, 40, 7, 0), "c": (20, None, None, 0), "d": (None, None, 3, 0), "e": (None, None, None, 0), "f": (20, 40, 0, 0),
    }
    written = corrections.priced_ledger(priced)
    assert written.count() == rows.count() and written.schema["mrp"].dataType == rows.schema["mrp"].dataType
    again = corrections.missing_prices(corrections.with_usual_prices(written)).collect()
    assert sorted(r.bill_no for r in again) == ["d", "e"]


def test_unsold_stock(spark):
    rows = ledger(
        spark, sale("2025-05-20", style_code="new"), sale("2025-05-13", style_code="week"), sale("2025-05-12", style_code=" Old ", qty=3),
        sale(None, style_code="old", qty=2), sale("2025-01-01", style_code="gone", qty=9), sale(None, style_code="undated", qty=1),
    )
    stock = [("new", 9), ("week", 9), ("OLD", 8), ("old", 10), ("gone", 9), ("undated", 4), ("never", 1), ("never", None), ("unknown", None)]
    got = inventory.unsold_stock(rows, spark.createDataFrame(stock, "style_code string, opening_stock int")).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("NEVER", 1, 0, 1, None, None), ("OLD", 10, 5, 5, dt.date(2025, 5, 12), 8), ("UNDATED", 4, 1, 3, None, None),
    ]
