"""Stored demand models are reused while young; needs by live dwell equal the model's own predictions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tillsight.operators import demand, features
from tillsight.operators.modelstore import ModelStore

PANEL = "stock_code string, date date, quantity double, avg_people_count double, avg_time_spent double"
NOON = dt.datetime(2024, 3, 20, 12)


@pytest.fixture(scope="module")
def panel(spark):
    r = np.random.default_rng(1)
    rows = [(code, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(r.integers(0, 40)), float(r.integers(5, 60)), float(r.integers(90, 300)))
            for code, days in (("A", 100), ("B", 100), ("short", 9)) for d in range(days)]
    return spark.createDataFrame(rows, PANEL)


def scans(spark, *rows):
    return spark.createDataFrame([(i, code, NOON + dt.timedelta(minutes=m)) for i, (code, m) in enumerate(rows)], "scan_id long, stock_code string, ts timestamp")


def test_models_are_fitted_when_missing_or_old(spark, panel, tmp_path):
    rows, path = features.lag_features(panel), os.path.join(tmp_path, "models")

    def run(*seen):
        store = ModelStore(spark, path)  # a new run reads what earlier ones stored
        n = store.refresh(scans(spark, *seen), rows)
        return n, {r.stock_code: int((r.trained_at - NOON).total_seconds() // 60) for r in store.models().collect()}

    assert run(("A", 0), ("A", 10), ("short", 0)) == (2, {"A": 0})
    assert run(("A", 0), ("A", 59), ("short", 30)) == (0, {"A": 0})
    assert run(("A", 59), ("B", 20)) == (1, {"A": 0, "B": 20})
    assert run(("A", 60), ("A", 70), ("A", 121), ("B", 30)) == (1, {"A": 121, "B": 20})
    # Only three days are known by then, so this fit fails and its entry goes.
    assert ModelStore(spark, path).refresh(scans(spark, ("B", 90)), rows.where("date < '2024-01-07'")) == 1
    assert {r.stock_code for r in ModelStore(spark, path).models().collect()} == {"A"}
    known = spark.read.parquet(path).where("stock_code = 'A'").select("n_rows").distinct().collect()
    assert [r.n_rows for r in known] == [(NOON.date() - dt.date(2024, 1, 4)).days]
