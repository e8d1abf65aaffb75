"""The lockout fold equals a sequential scan, whatever the ordering buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillsight.operators.demand import refresh_schedule
from tillsight.operators.tags import debounce


@pytest.mark.parametrize("bucket_seconds", [1, 2, 600])
def test_debounce_matches_sequential_scan(spark, bucket_seconds):
    # Made-up reads from two readers, some closer than the lockout, some exactly one second apart.
    random.seed(5)
    base = dt.datetime(2024, 1, 1, 0, 59, 58)
    rows, t = [], 0.0
    for i in range(300):
        t += random.choice([0.0, 0.2, 0.3, 0.5, 0.9, 1.0, 1.4, 3.0])
        rows.append((i, random.choice(["R1", "R2"]), base + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "scan_id long, reader_id string, ts timestamp")
    got = sorted(r["scan_id"] for r in debounce(df, "reader_id", 1.0, ["ts", "scan_id"], bucket_seconds).collect())
    want, last = [], {}
    for i, reader, ts in sorted(rows, key=lambda r: (r[2], r[0])):
        if reader not in last or (ts - last[reader]).total_seconds() >= 1.0:
            want.append(i)
            last[reader] = ts
    assert got == sorted(want)


def test_refits_of_a_busy_product(spark, capsys):
    # Made-up scans: one product is scanned every few minutes for weeks, others now and then.
    r = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(i, r.choice(["A", "A", "A", "B", "C", None]), base + dt.timedelta(minutes=5 * (i // 2))) for i in range(25_000)]
    want, last = [], {}
    for i, code, ts in rows:
        if code and (code not in last or ts - last[code] >= dt.timedelta(hours=1)):
            want.append(i)
            last[code] = ts
    r.shuffle(rows)
    refits = refresh_schedule(spark.createDataFrame(rows, "scan_id long, stock_code string, ts timestamp"))
    assert sorted(x.scan_id for x in refits.collect()) == want
    refits.explain()
    assert "collect_list" not in capsys.readouterr().out  # no row holds all scans of a product
