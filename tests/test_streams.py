"""Stream jobs fed in several files, one file per micro-batch, stopped and
resumed half-way: their final results equal the batch jobs over the
whole table.  The tables hold rows stamped earlier than rows before them,
so the duplicate fold must revise decisions it already made."""

from __future__ import annotations

import datetime as dt
import glob
import random
import shutil

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from tallybook.operators import alerts, ingest
from tallybook.sources.tables import  read_table
from tallybook.streaming import ledger_feeds, sale_intake, slices

PARTS = 5


def write_parts(df, order_col, folder):
    """Write ``df`` as PARTS files cut along ``order_col``; return their paths."""
    cut = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, PARTS + 1):
        path = f"{folder}/part{i}"
        cut.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, parts, src, run):
    """Copy the first parts into ``src``, run, copy the rest, run again."""
    src.mkdir()
    half = len(parts) // 2
    for k, chunk in enumerate((parts[:half], parts[half:])):
        for i, p in enumerate(chunk):
            f = glob.glob(f"{p}/*.parquet")[0]
            shutil.copy(f, src / f"k{k}-{i}.parquet")
        result = run()
    return result


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_dedup_stream_equals_batch(spark, odd, tmp_path):
    subs = read_table(spark, odd, "submissions")
    parts = write_parts(subs, "seq", str(tmp_path / "parts"))
    src = tmp_path / "src"
    got = feed(spark, parts, src, lambda: sale_intake.dedup_stream(spark, str(src), str(tmp_path / "s"), max_files=1))
    assert rows_of(got) == rows_of(ingest.dedup_submissions(subs))


def test_slices_fold_like_one_list():
    # Made-up arrivals of one key over three hours, dealt out in random order.
    made = random.Random(4)
    window = ingest.DUPLICATE_WINDOW_MS
    times = sorted(made.randrange(3 * slices.SLICE_MS) for _ in range(400))
    times += [slices.SLICE_MS - 1, slices.SLICE_MS, slices.SLICE_MS + window - 1, slices.SLICE_MS + window]
    rows = list(enumerate(times))
    expected, last = {}, None
    for seq, t in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[seq] = last is not None and t - last < window
        last = last if expected[seq] else t
    made.shuffle(rows)
    state, opened, decided = {}, [], {}
    for low in range(0, len(rows), 7):
        new = pd.DataFrame(rows[low : low + 7], columns=["seq", "t_ms"])
        for _ in range(2):
            # A replayed batch changes nothing.
            changed = slices.fold_slices(new, window, state.get, state.__setitem__)
            decided |= changed
        assert changed == {}
    assert decided == expected
    # A late row in the first slice opens that one and, at most, the next.
    slices.fold_slices(pd.DataFrame({"seq": [999], "t_ms": [5]}), window, lambda n: opened.append(n) or state.get(n), state.__setitem__)
    assert set(opened) <= {-1, 0, 1}


def test_ledger_feeds_equal_batch(spark, odd, tmp_path):
    ledger = read_table(spark, odd, "ledger")
    parts = write_parts(ledger.withColumn("_o", F.monotonically_increasing_id()), "_o", str(tmp_path / "parts"))
    parts_plain = []
    for i, p in enumerate(parts):
        q = f"{tmp_path}/plain{i}"
        spark.read.parquet(p).drop("_o").coalesce(1).write.parquet(q)
        parts_plain.append(q)
    src = tmp_path / "src"
    kpis = feed(spark, parts_plain, src,
                lambda: ledger_feeds.run_live_kpis(spark, str(src), str(tmp_path / "k"), max_files=1))
    trimmed = F.upper(F.regexp_replace("store_code", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    expected = ledger.groupBy(trimmed.alias("store_code")).agg(
        F.coalesce(F.sum("bill_val"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.sum("qty").cast("long").alias("units"),
        F.count(F.lit(1)).alias("bills"),
    )
    assert rows_of(kpis) == rows_of(expected)

    days = ledger_feeds.run_daily_alerts(spark, str(src), str(tmp_path / "d"))
    some_days = [r.d for r in ledger.select(F.to_date("sale_at").alias("d")).distinct().limit(5).collect() if r.d]
    for d in some_days:
        want = alerts.daily_low_sales_alerts(ledger, as_of=d).select(
            F.lit(d).alias("sale_date"), "retailer_name", "store_code", "total_revenue", "total_bills"
        )
        assert rows_of(days.filter(F.col("sale_date") == F.lit(d))) == rows_of(want)

    weeks = ledger_feeds.run_weekly_summary(spark, str(src), str(tmp_path / "w"))
    for ws in [r.week_start for r in weeks.select("week_start").distinct().limit(4).collect()]:
        end = dt.datetime.combine(ws + dt.timedelta(days=7), dt.time())
        want = alerts.weekly_summary(ledger, end.strftime("%Y-%m-%d %H:%M:%S"))
        got = weeks.filter(F.col("week_start") == F.lit(ws)).drop("week_start")
        assert rows_of(got) == rows_of(want)
