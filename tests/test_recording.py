"""Recording submissions in a ledger store in one batch or several."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tallybook.operators import cleanup, ingest, measures
from tallybook.plans import jobs
from tallybook.sources.ledger_store import LedgerStore
from tallybook.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, SUBMISSION_SCHEMA, read_table


def submission(seq, at, store="S-1", mrp="100", retailer="Shop", **others):
    fields = {"retailer_name": retailer, "store_code": store, "brand": "b", "style_code": "x1", "mrp": mrp, "qty": "2", **others}
    return (seq, dt.datetime.fromisoformat(f"2025-05-02T{at}+00:00"), *(fields.get(c) for c in SUBMISSION_SCHEMA.names[2:]))


def bill(at):
    return f"B-{int(dt.datetime.fromisoformat(f'2025-05-02T{at}+00:00').timestamp() * 1000)}"


@pytest.mark.parametrize("growing", [False, True])
def test_day_close_after_each_batch_equals_one_over_all(spark, data_dir, tmp_path, growing):
    odd = f"{data_dir}/odd"
    subs, base, root = read_table(spark, odd, "submissions"), read_table(spark, odd, "ledger"), str(tmp_path)
    base.write.parquet(f"{root}/ledger.parquet")
    cuts = [0, 2500, subs.agg(F.max("seq")).first()[0]]
    for low, high in zip(cuts, cuts[1:]):
        subs.filter((F.col("seq") > (0 if growing else low)) & (F.col("seq") <= high)).write.mode("overwrite").parquet(f"{root}/submissions.parquet")
        got = jobs.day_close(spark, root)
    recorded = ingest.ledger_rows(ingest.decide(ingest.coerce_fields(subs))).drop("seq")
    every = base.select(*LEDGER_COLUMNS).unionByName(recorded)
    closed = cleanup.counted_sales(cleanup.clean_ledger(every)).drop("copies")
    store = jobs.ledger_store(spark, root, "day_close")
    assert rows_of(store.ledger()) == rows_of(closed)
    assert rows_of(got) == rows_of(measures.store_days(closed))
    # Reports given the store as their root read the closed ledger.
    assert rows_of(jobs.brand_totals(spark, store.folder)) == rows_of(measures.brand_totals(closed))


def test_store_days_groups_spellings_and_missing_keys(spark):
    at = dt.datetime(2025, 5, 2, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(at, " s-1 ", 5, 2), (at, "S-1", None, None), (None, "S-1", 7, 1), (at, None, 1, 1), (None, None, None, None)]
    ledger = spark.createDataFrame(rows, "sale_at timestamp, store_code string, bill_val int, qty int")
    day = dt.date(2025, 5, 2)
    assert set(map(tuple, measures.store_days(ledger).collect())) == {(day, "S-1", 5, 2, 2), (None, "S-1", 7, 1, 1), (day, None, 1, 1, 1), (None, None, 0, 0, 1)}


def sale(spark, *rows):
    """Ledger rows of which only bill number, retailer and store are given."""
    given = [{"bill_no": bill_no, "retailer_name": retailer, "store_code": store} for bill_no, retailer, store in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in LEDGER_COLUMNS) for r in given], LEDGER_SCHEMA)


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_closed_ledger_holds_repeats_once(spark, monkeypatch, most_sent):
    monkeypatch.setattr(cleanup, "MOST_SENT_KEYS", most_sent)
    # B-1 is repeated once its retailer is cleaned; B-2 has two stores; sales without a bill number all stay.
    rows = sale(spark, ("B-1", "shop one", "S"), ("B-1", "SHOP ONE", "S"), ("B-2", "x", "S"), ("B-2", "x", "T"), (None, "x", "S"), (None, "x", "S"), ("B-3", "x", "S"))
    closed = cleanup.closed_ledger(rows.withColumn("seq", F.lit(1).cast("long"))).select("bill_no", "retailer_name", "store_code", "seq")
    expected = [("B-1", "Shop One", "S", 1), ("B-2", "X", "S", 1), ("B-2", "X", "T", 1), ("B-3", "X", "S", 1), (None, "X", "S", 1), (None, "X", "S", 1)]
    assert collections.Counter(map(tuple, closed.collect())) == collections.Counter(expected)
    assert {(r.bill_no, r.store_code): r.copies for r in cleanup.counted_sales(cleanup.clean_ledger(rows)).filter("bill_no is not null").collect()} == {
        ("B-1", "S"): 2, ("B-2", "S"): 1, ("B-2", "T"): 1, ("B-3", "S"): 1,
    }


def test_unrepeated_sales_are_not_moved(spark, tmp_path):
    rows = sale(spark, ("B-1", "x", "S"), ("B-1", "x", "S"), *((f"B-{n}", "x", "S") for n in range(2, 50)))
    grouped = cleanup.closed_ledger(rows.withColumn("seq", F.lit(None).cast("long")))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in grouped and "LeftAnti" in grouped
    # Nothing was taken back since the rewrite, so reading the ledger needs no join.
    store = LedgerStore(spark, str(tmp_path))
    store.rewrite(rows)
    assert "Exchange" not in store.ledger()._jdf.queryExecution().executedPlan().toString()
