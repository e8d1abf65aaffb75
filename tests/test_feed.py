"""Landed sales files: the Spark parse agrees with a line-by-line Python reading."""

from __future__ import annotations

import csv
import io
import re
import tempfile
from datetime import datetime

import pytest

from tillsight.plans import feed as feed_jobs
from tillsight.sources import sales_feed as feed_ops

from .conftest import data_dir

REQUIRED = feed_ops.REQUIRED_COLUMNS
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _files(spark, d):
    rows = spark.read.parquet(f"{d}/sales_feed.parquet").collect()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], {})[r["line_no"]] = bytes(r["line"])
    return files


def _decode(lines):
    try:
        [b.decode("utf-8") for b in lines.values()]
        enc = "utf-8"
    except UnicodeDecodeError:
        enc = "latin-1"
    return {k: re.sub("\r$", "", v.decode(enc)) for k, v in lines.items()}


def _fields(text):
    return next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True))


def _ts(v):
    v = (v or "").strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return datetime.strptime(v, fmt)
        except ValueError:
            pass
    return None


def _num(v):
    v = (v or "").strip()
    return float(v) if NUMBER.match(v) else None


def brute_force(files):
    accepted, tolerant, checks = {}, {}, {}
    for name, raw in files.items():
        text = _decode(raw)
        header = [h.strip() for h in _fields(text[1])]
        missing = [c for c in REQUIRED if c not in header]
        checks[name] = missing
        n = len(header)
        for no in sorted(text):
            if no == 1 or text[no].strip() == "":
                continue
            f = _fields(text[no])
            if len(f) <= n:
                tolerant[(name, no)] = tuple(f + [None] * (n - len(f)))
            if no - 1 in raw and raw[no - 1] == raw[no]:
                continue
            if missing or len(f) > n:
                continue
            row = dict(zip(header, f + [None] * (n - len(f))))
            ts = _ts(row.get("InvoiceDate"))
            if ts is None:
                continue
            accepted[(name, no)] = (ts, _num(row.get("Quantity")), (row.get("StockCode") or "").strip() or None)
    return accepted, tolerant, checks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_jobs_match_python_reading(spark, folder):
    d = data_dir(folder)
    accepted, tolerant, checks = brute_force(_files(spark, d))
    got_checks = {r["file_name"]: list(r["missing"]) for r in feed_jobs.required_columns_check(spark, d).collect()}
    assert got_checks == checks
    got_tol = {(r["file_name"], r["line_no"]): tuple(r["fields"]) for r in feed_jobs.read_sales_tolerant(spark, d).collect()}
    assert got_tol == tolerant
    out = tempfile.mkdtemp(prefix="ingest-")
    got = {(r["file_name"], r["line_no"]): (r["invoice_ts"], r["quantity"], r["stock_code"])
           for r in feed_jobs.ingest_sales_feed(spark, d, out_dir=out).collect()}
    assert got == accepted
    again = feed_jobs.ingest_sales_feed(spark, d, out_dir=out).count()
    assert again == len(accepted)


def test_quoted_and_odd_lines(spark):
    # Made-up landed file: quoted commas, doubled quotes, short, long and CR-ended lines.
    lines = [b"InvoiceDate,StockCode,Description,Quantity,People_Count,Time_Spent,Price\r",
             b'2024-01-02 10:00:00, 123 ,"MUG ""HOME"", BLUE",2,5,1.5,"1,25"\r',
             b"1/2/2024 9:05,124,PLATE,1e3,4",
             b"2024-01-02T11:00:00,125,BOWL,3,4,5,2.5,EXTRA",
             b"2024-01-02T11:00:00,125,BOWL,3,4,5,2.5,EXTRA",
             b"",
             b"not a date,126,CUP,1,1,1,1"]
    df = spark.createDataFrame([("f.csv", i + 1, bytearray(b)) for i, b in enumerate(lines)],
                               "file_name string, line_no bigint, line binary")
    parsed = {r["line_no"]: r for r in feed_ops.parse_sales_feed(df).collect()}
    assert parsed[2]["description"] == 'MUG "HOME", BLUE' and parsed[2]["stock_code"] == "123"
    assert parsed[2]["price"] is None and parsed[2]["quantity"] == 2.0
    assert parsed[3]["quantity"] is None and parsed[3]["time_spent"] is None and parsed[3]["reason"] is None
    assert parsed[4]["reason"] == "too many fields" and parsed[5]["repeat"]
    assert 6 not in parsed and parsed[7]["reason"] == "unreadable invoice time"
