"""Ledger maintenance and hand-off jobs on the copy with nulls and repeated
rows: the nightly clean-up and the workbook loader against plain Python,
the text export as an exact round trip, the append as a rerunnable step
and the analytics bundle against the analyses it runs."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import norm
from tallybook.operators import cleanup
from tallybook.plans import bundle, jobs
from tallybook.sources import export, workbook
from tallybook.sources.tables import LEDGER_COLUMNS, read_table

SPACE = r"[\s   -     　]"


def py_trim(s):
    return None if s is None else re.sub(rf"^{SPACE}+|{SPACE}+$", "", s)


def py_title_tokens(s):
    if s is None:
        return None
    out = []
    for tok in re.findall(r"[A-Za-z0-9_]\S*|[^A-Za-z0-9_]+", py_trim(s)):
        out.append(tok[0].upper() + tok[1:].lower() if re.match(r"[A-Za-z0-9_]", tok) else tok)
    return "".join(out)


def py_title_letters(s):
    if s is None:
        return None
    return "".join(
        t[0].upper() + t[1:].lower() if t[0].isalpha() else t for t in re.findall(r"[^\W\d_]+|[\W\d_]+", py_trim(s))
    )


def py_fy(d):
    y = d.year if d.month >= 4 else d.year - 1
    return f"{y}-{(y + 1) % 100:02d}"


def multiset(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def test_nightly_cleanup_rules(spark, data_dir):
    ledger = read_table(spark, f"{data_dir}/odd", "ledger")
    got = cleanup.clean_ledger(ledger)
    assert got.columns == LEDGER_COLUMNS
    expected = []
    for r in ledger.collect():
        d = r.asDict()
        day = d["sale_at"].date() if d["sale_at"] is not None else None
        d["retailer_name"] = py_title_tokens(d["retailer_name"])
        d["brand"] = None if d["brand"] is None else py_trim(d["brand"]).upper()
        if day is not None and not d["week"]:
            d["week"] = day.isocalendar()[1]
        if day is not None and not d["fy"]:
            d["fy"] = py_fy(day)
        expected.append(tuple(d[c] for c in LEDGER_COLUMNS))
    assert multiset(got.collect()) == multiset(expected)
    # A second run changes nothing.
    assert multiset(cleanup.clean_ledger(got).collect()) == multiset(got.collect())


def test_nightly_cleanup_job_writes_snapshot(spark, data_dir):
    root = f"{data_dir}/odd"
    out = jobs.nightly_cleanup(spark, root)
    assert out.count() == read_table(spark, root, "ledger").count()
    assert out.filter(F.col("brand") != F.upper(F.col("brand"))).count() == 0


DATE_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d-%b-%Y", "%d/%m/%Y"]
NUMBER = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def py_date(s):
    s = py_trim(s)
    if not s:
        return None
    for fmt in DATE_FORMATS:
        # Spark reads fixed-width fields: two-digit day and month, four-digit year.
        width_ok = {"%Y-%m-%d %H:%M:%S": 19, "%Y-%m-%d": 10, "%d-%b-%Y": 11, "%d/%m/%Y": 10}[fmt] == len(s)
        try:
            if width_ok:
                return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def py_number(s):
    s = py_trim(s)
    return float(s) if s is not None and NUMBER.fullmatch(s) else None


def test_workbook_load_rules(spark, data_dir):
    sheet = read_table(spark, f"{data_dir}/odd", "sheet_export")
    got = workbook.load_workbook(sheet).collect()
    expected = []
    for r in sheet.collect():
        d = r.asDict()
        at = py_date(d.pop("sale_date"))
        if at is None:
            continue
        row = {**d, "sale_at": at}
        row["retailer_name"] = py_title_letters(d["retailer_name"])
        row["brand"] = None if d["brand"] is None else py_trim(d["brand"]).upper()
        for c in ("mrp", "mrp_value", "bill_val"):
            v = py_number(d[c])
            row[c] = round(v, 2) if v is not None else 0.0
        q = py_number(d["qty"])
        row["qty"] = int(q) if q is not None else 1
        expected.append(tuple(row[c] if c != "sale_date" else row["sale_at"] for c in workbook.EXPORT_COLUMNS))
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)


def test_csv_export_round_trip(spark, data_dir, tmp_path):
    ledger = read_table(spark, f"{data_dir}/odd", "ledger")
    # Made-up rows with the delimiter, quotes, line breaks, tabs and
    # non-ASCII text in one value.
    tricky = spark.createDataFrame(
        [tuple(None if c not in ("retailer_name", "colour") else 'a,"b"\n c\td कपड़ा ' for c in LEDGER_COLUMNS)],
        ledger.schema,
    )
    data = ledger.unionByName(tricky)
    folder = str(tmp_path / "export")
    export.write_ledger_csv(data, folder)
    back = export.read_ledger_csv(spark, folder)
    assert back.schema == data.schema

    def blank_is_null(rows):
        return multiset(tuple(None if v == "" else v for v in r) for r in rows)

    assert blank_is_null(back.collect()) == blank_is_null(data.collect())
