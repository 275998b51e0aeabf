"""Ingest steps on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from tallybook.functions import fiscal_year, indian_amount_label, leading_decimal, leading_integer
from tallybook.functions import title_case_letters, title_case_tokens, trim_ws
from tallybook.functions.text import trim_padded
from tallybook.operators import ingest
from tallybook.sources.tables import SUBMISSION_SCHEMA

WINDOW_MS = ingest.DUPLICATE_WINDOW_MS


def test_number_readers(spark):
    raw = ["abc", "1,299", "12abc", "1e3", "₹999", "0.99", " 799 ", "", None, "0", "-1", "2.9", ".5"]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    got = df.select(leading_decimal("v", 0.0).alias("d"), leading_integer("v", 1).alias("i")).collect()
    assert [r.d for r in got] == [0.0, 1.0, 12.0, 1000.0, 0.0, 0.99, 799.0, 0.0, 0.0, 0.0, -1.0, 2.9, 0.5]
    assert [r.i for r in got] == [1, 1, 12, 1, 1, 1, 799, 1, 1, 1, -1, 2, 1]


def test_text_cleaning(spark):
    raw = ["  urban loom\t", "o'brien's (new) 7eleven", None, "ÉCLAT  mode"]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    got = df.select(
        trim_ws("v").alias("t"), title_case_tokens("v").alias("a"), title_case_letters("v").alias("b")
    ).collect()
    assert [r.t for r in got] == ["urban loom", "o'brien's (new) 7eleven", None, "ÉCLAT  mode"]
    assert [r.a for r in got] == ["Urban Loom", "O'brien's (New) 7eleven", None, "ÉClat  Mode"]
    assert [r.b for r in got] == ["Urban Loom", "O'Brien'S (New) 7Eleven", None, "Éclat  Mode"]


def test_submitted_fields_are_rewritten_only_when_padded(spark):
    raw = ["  a\t", "b", None, "\u2003c d\u00a0", "", " \n"]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    assert [r.t for r in df.select(trim_padded("v").alias("t")).collect()] == ["a", "b", None, "c d", "", ""]
    plan = ingest.coerce_fields(_subs(spark, []))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == plan.count("regexp_replace") == len(ingest.TEXT_FIELDS)


def test_amount_label_and_fiscal_year(spark):
    df = spark.createDataFrame(
        [(123456.5, dt.date(2025, 3, 31)), (1000.0, dt.date(2025, 4, 1)), (-9876543.25, dt.date(2026, 1, 5))],
        "a double, d date",
    )
    got = df.select(indian_amount_label("a").alias("l"), fiscal_year("d").alias("fy")).collect()
    assert [r.l for r in got] == ["1,23,456.5", "1,000", "-98,76,543.25"]
    assert [r.fy for r in got] == ["2024-25", "2025-26", "2025-26"]


def fold_by_hand(rows):
    """Three-minute suppression the slow way: every key in (t, seq) order."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault((r["dup_store"], r["dup_mrp"], r["dup_qty"]), []).append(r)
    for group in by_key.values():
        last = None
        for r in sorted(group, key=lambda r: (r["t_ms"], r["seq"])):
            dup = r["pre_dup"] or (last is not None and r["t_ms"] - last < WINDOW_MS)
            out[r["seq"]] = dup
            if not dup:
                last = r["t_ms"]
    return out


def test_duplicate_fold_matches_hand_fold(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    base = 1_700_000_000_000
    for key in range(12):
        t = base + key * 7
        for _ in range(rng.randint(1, 40)):
            # Gaps of a few seconds make long retry chains; exact 180 s gaps
            # and long pauses test the window edge and burst cuts.
            t += rng.choice([0, 1_000, 30_000, 90_000, 179_999, 180_000, 180_001, 600_000])
            seq += 1
            stamp = t - rng.choice([0, 0, 0, 3_600_000]) if rng.random() < 0.1 else t
            rows.append(
                {
                    "seq": seq,
                    "t_ms": stamp,
                    "dup_store": "BLR-0001" if key < 6 else f"DEL-{key:05d}",
                    "dup_mrp": float(999 if key % 2 else 1299),
                    "dup_qty": 1 + key % 3,
                    "pre_dup": rng.random() < 0.05,
                }
            )
    df = spark.createDataFrame([Row(**r) for r in rows])
    got = {r.seq: r.is_duplicate for r in ingest.suppress_duplicates(df).collect()}
    assert got == fold_by_hand(rows)


def test_unbroken_chain_is_folded_in_slices(spark):
    """A key that sells every minute for ten hours, with ties, stored repeats
    and exact window gaps, gives the hand fold's answer."""
    rng = random.Random(3)
    t, rows = 1_700_000_000_000, []
    for seq in range(1, 1200):
        t += rng.choice([0, 0, 20_000, 60_000, 60_000, 179_999])
        rows.append({"seq": seq, "t_ms": t, "dup_store": "BLR-0001", "dup_mrp": 999.0, "dup_qty": 1, "pre_dup": rng.random() < 0.1})
    steady = [{**r, "seq": r["seq"] + 5000, "dup_qty": 2, "t_ms": 1_700_000_000_000 + 60_000 * r["seq"], "pre_dup": False} for r in rows]
    df = spark.createDataFrame([Row(**r) for r in rows + steady])
    got = {r.seq: r.is_duplicate for r in ingest.suppress_duplicates(df).collect()}
    assert got == fold_by_hand(rows + steady)


def test_slices_are_rows_and_not_groups_of_their_own(spark):
    """A started group costs more than a short slice's few rows."""
    rows = [(i, 60_000 * i, "BLR-0001", 999.0, 1, False) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, t_ms long, dup_store string, dup_mrp double, dup_qty long, pre_dup boolean")
    found = ingest.suppress_duplicates(df)
    assert "FlatMapGroups" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.seq for r in found.filter("not is_duplicate").orderBy("seq").collect()] == list(range(0, 200, 3))


def test_stored_matches_read_only_the_time_range(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)
    spark.createDataFrame([("A", 9.0, 1, t0)], "store_code string, mrp double, qty int, ts timestamp").write.parquet(f"{tmp_path}/ledger")
    valid = spark.createDataFrame([(1, t0, "A", 9.0, 1)], "seq long, received_at timestamp, store_code string, mrp double, qty long")
    found = ingest.stored_matches(valid, spark.read.parquet(f"{tmp_path}/ledger"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
    assert [(r.seq, r.matched_rows) for r in found.collect()] == [(1, 1)]
    assert ingest.stored_matches(valid.limit(0), spark.read.parquet(f"{tmp_path}/ledger")).count() == 0


def test_stored_matches_send_no_table_to_every_task(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)
    fields = "received_at timestamp, store_code string, mrp double, qty long"
    spark.createDataFrame([(i, t0, "A", 9.0, 1) for i in range(50)], f"seq long, {fields}").write.parquet(f"{tmp_path}/valid")
    ledger = spark.createDataFrame([("A", 9.0, 1, t0)], "store_code string, mrp double, qty int, ts timestamp")
    found = ingest.stored_matches(spark.read.parquet(f"{tmp_path}/valid"), ledger)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 50


def test_fold_does_not_match_stored_sales_again(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)
    spark.createDataFrame([("A", 9.0, 1, t0)], "store_code string, mrp double, qty int, ts timestamp").write.parquet(f"{tmp_path}/stored")
    staged = spark.createDataFrame([(1, t0, "A", 9.0, 1, "valid")], "seq long, received_at timestamp, store_code string, mrp double, qty long, stage string")
    found = ingest.with_stored_matches(staged, spark.read.parquet(f"{tmp_path}/stored"))
    assert not [name for name in found.inputFiles() if "/stored/" in name]
    assert [r.pre_dup for r in found.collect()] == [True]


def test_repeats_are_found_without_parsing_submissions_again(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)
    fields = {"retailer_name": "Shop", "store_code": "A", "brand": "b", "style_code": "x", "mrp": "9", "qty": "1"}
    rows = [(i, t0, *(fields.get(c) for c in SUBMISSION_SCHEMA.names[2:])) for i in (1, 2)]
    _subs(spark, rows).write.parquet(f"{tmp_path}/typed")
    found = ingest.dedup_submissions(spark.read.parquet(f"{tmp_path}/typed"))
    assert not [name for name in found.inputFiles() if "/typed/" in name]
    assert {r.seq: r.is_duplicate for r in found.collect()} == {1: False, 2: True}


def _subs(spark, rows):
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)


def test_receipts_of_odd_submissions(spark):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)

    def s(n):
        return t0 + dt.timedelta(seconds=n)

    fields = ["Urban Loom", "BLR-0001", "solstix", "sol-ts-1", "TOPWEAR", "Kurta", "M", "Red",
              "SS25", "", "CORE", "Slim"]
    rows = [
        (1, s(0), None, *[None] * 14),                        # health check
        (2, s(1), *fields, "999", "1", "0"),                   # accepted
        (3, s(30), *fields, "999", "1", "0"),                  # repeat within 3 min
        (4, s(181), *fields, "999", "1", "0"),                 # exactly 180 s after 2: accepted
        (5, s(200), *fields, "abc", "1", "0"),                 # mrp 0 -> error
        (6, s(210), *fields, "999", "1000", "0"),              # qty too large
        (7, s(220), " ", *fields[1:], "999", "1", "0"),        # blank retailer after trim
        (8, s(230), *fields[:2], "", *fields[3:], "999", "1", "0"),  # brand missing
        (9, s(240), *fields, "100001", "1", "0"),              # mrp above range
    ]
    got = {r.seq: (r.status, r.message) for r in ingest.ingest_outcomes(_subs(spark, rows)).collect()}
    assert got == {
        1: ("ok", ingest.HEALTH_MESSAGE),
        2: ("success", None),
        3: ("duplicate", ingest.DUPLICATE_MESSAGE),
        4: ("success", None),
        5: ("error", ingest.MRP_MESSAGE),
        6: ("error", ingest.QTY_MESSAGE),
        7: ("error", "retailer_name is required"),
        8: ("error", "brand is required"),
        9: ("error", ingest.MRP_MESSAGE),
    }


def test_stored_matches_by_hand(spark):
    t0 = dt.datetime(2025, 6, 1, 10, 0, 0)
    ledger_ts = [t0 + dt.timedelta(seconds=x) for x in (0, 100, 179, 400, 1000)]
    ledger = spark.createDataFrame(
        [(" BLR-0001 ", 999.0, 1, t) for t in ledger_ts] + [("BLR-0001", 999.0, 2, t0), (None, 1.0, 1, t0)],
        "store_code string, mrp double, qty int, ts timestamp",
    ).withColumn("mrp", F.col("mrp").cast("decimal(18,2)"))
    probes = [t0 + dt.timedelta(seconds=x) for x in (0, 50, 179, 180, 250, 1179, 1180, 5000)]
    valid = spark.createDataFrame(
        [(i, t, "BLR-0001", 999.0, 1) for i, t in enumerate(probes)],
        "seq long, received_at timestamp, store_code string, mrp double, qty long",
    )
    got = {r.seq: r.matched_rows for r in ingest.stored_matches(valid, ledger).collect()}
    expected = {}
    for i, p in enumerate(probes):
        n = sum(1 for t in ledger_ts if p - dt.timedelta(minutes=3) < t <= p)
        if n:
            expected[i] = n
    assert got == expected


def test_old_request_adds_one_day_to_the_ledger_scan(spark):
    rows = spark.sql("SELECT timestamp_seconds(s) AS received_at FROM VALUES (0), (86399), (86400), (864000) t(s)")
    day = 86_400_000_000
    assert ingest._day_spans(rows) == [(0, 2 * day), (10 * day, 11 * day)]
    assert ingest._day_spans(rows.limit(0)) == []
