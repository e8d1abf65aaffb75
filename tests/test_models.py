"""Model jobs: known processes are recovered, gates and clamps hold, folds never see the future."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import arima, demand, features, series
from tillsight.operators.stockplan import stock_plan


def test_all_footfall_scenarios_come_from_one_fit(spark):
    rng = np.random.default_rng(2)
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(q), float(p), 1.0) for i, (q, p) in enumerate(rng.integers(1, 9, size=(30, 2)))]
    sparse = spark.createDataFrame(rows, "stock_code string, date date, quantity double, avg_people_count double, avg_time_spent double")
    found = {mode: sorted(map(str, demand.people_scenarios(sparse, mode).collect())) for mode in ("sweep", "scenarios", "both")}
    assert found["both"] == sorted(found["sweep"] + found["scenarios"]) and len(found["both"]) == 13


def _series(spark, values, start=dt.date(2024, 1, 1), code="A", step=1):
    rows = [(code, start + dt.timedelta(days=step * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "stock_code string, date date, quantity double")


def test_ar_forecast_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    phi = np.array([0.5, -0.3, 0.2, 0.1, -0.05])
    d = list(rng.normal(size=5))
    for _ in range(400):
        d.append(float(np.dot(phi, d[-1:-6:-1]) + rng.normal(scale=0.1)))
    y = np.cumsum(d) + 100
    got = {r["step"]: r["forecast"] for r in arima.ar_difference_forecast(_series(spark, y), horizon=2).collect()}
    dy = np.diff(y)
    X = np.column_stack([dy[5 - k:len(dy) - k] for k in range(1, 6)])
    beta = np.linalg.lstsq(X, dy[5:], rcond=None)[0]
    h = list(dy[::-1][:5])
    n1 = float(np.dot(beta, h))
    n2 = float(np.dot(beta, [n1] + h[:4]))
    assert got[1] == pytest.approx(y[-1] + n1, rel=1e-9)
    assert got[2] == pytest.approx(y[-1] + n1 + n2, rel=1e-9)
    assert np.allclose(beta, phi, atol=0.1)
    flat = arima.ar_difference_forecast(_series(spark, [4.0] * 12, code="B")).collect()
    assert flat[0]["forecast"] == pytest.approx(4.0) and flat[0]["status"] == "ok"
    short = arima.ar_difference_forecast(_series(spark, [1.0] * 9, code="C")).collect()
    assert short[0]["status"] == "short" and short[0]["forecast"] is None


def test_seasonal_model_continues_a_weekly_pattern():
    y = np.tile([5, 1, 2, 8, 3, 0, 4], 13).astype(float)
    order, aic, forecast, _ = arima.fit_seasonal(y, 7, 1, 1, arima.order_grid(3, 3, 2, 2), 14)
    assert np.allclose(forecast, np.tile([5, 1, 2, 8, 3, 0, 4], 2), atol=1e-6)


def test_seasonal_search_takes_products_together(spark):
    rows = [(f"P{k}", dt.date(2024, 1, 1) + dt.timedelta(days=i), float((i * (k + 3)) % 7 + i % 3)) for k in range(6) for i in reversed(range(40 if k else 9))]
    found = arima.seasonal_search(spark.createDataFrame(rows, "stock_code string, date date, quantity double"), 7, 3, arima.order_grid(1, 1, 1, 1), 1, 1, min_points=10)
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()
    for row in found.collect():
        y = np.array([q for code, _, q in reversed(rows) if code == row.stock_code])
        order, _, forecast, _ = (arima.fit_seasonal(y, 7, 1, 1, arima.order_grid(1, 1, 1, 1), 3) if len(y) >= 10 else ((None,) * 4, 0, None, 0))
        assert (row.p, row.q, row.sp, row.sq) == order and row.n_points == len(y)
        assert row.forecast == (None if forecast is None else forecast.tolist())
    assert found.count() == 6


def test_seasonal_search_estimates_few_orders(monkeypatch):
    estimate, calls = np.linalg.lstsq, []
    monkeypatch.setattr(np.linalg, "lstsq", lambda *a, **k: calls.append(1) or estimate(*a, **k))
    grid = arima.order_grid(3, 3, 2, 2)
    for seed in range(5):
        y = np.random.default_rng(seed).poisson(5, 91) + np.tile([0.0, 1, 2, 3, 4, 9, 0], 13)
        calls.clear()
        order, aic, *_ = arima.fit_seasonal(y, 7, 1, 1, grid, 14)
        assert len(calls) < len(grid) / 2
        # Alone in the grid, and looking back as far, no other order is better.
        for other in grid:
            if other[2] == 2 or other[3] == 2:
                rival = arima.fit_seasonal(y, 7, 1, 1, [other], 14)
                assert rival is None or rival[1] >= aic - 1e-9


def test_stock_plan_gate_and_fallback(spark):
    # Made-up sales lines: product A sells on 5 days only (fallback), B sells daily with a weekly cycle.
    rows = []
    for i in range(5):
        rows.append((i, "A", dt.datetime(2024, 3, 1 + i, 10), 3.0))
    for i in range(91):
        rows.append((100 + i, "B ", dt.datetime(2024, 1, 1) + dt.timedelta(days=i, hours=9), float([5, 1, 2, 8, 3, 0, 4][i % 7])))
    lines = spark.createDataFrame(rows, "line_id long, stock_code string, invoice_ts timestamp, quantity double")
    plan, models = stock_plan(lines, F.lit(dt.date(2024, 4, 1)))
    got = {(r["stock_code"], r["date"]): r for r in plan.collect()}
    a = [got[("A", dt.date(2024, 4, 1) + dt.timedelta(days=k))] for k in range(14)]
    assert all(r["method"] == "fallback" and r["predicted_quantity"] == 1 for r in a)
    assert a[0]["total_stock_needed"] == 14 and a[0]["history_end"] == dt.date(2024, 3, 5)
    b = [got[("B", dt.date(2024, 4, 1) + dt.timedelta(days=k))] for k in range(14)]
    assert all(r["method"] == "model" and r["predicted_quantity"] >= 0 for r in b)
    assert sum(r["predicted_quantity"] for r in b) == b[0]["total_stock_needed"]


def test_fallback_plans_from_the_last_31_days(spark):
    # Made-up lines: A sold 31 units on each of its 10 last days and much more before; M has no known quantity.
    day = lambda k: dt.datetime(2024, 6, 30, 12) - dt.timedelta(days=k)
    rows = [(k, "A", day(k), 31.0) for k in range(10)] + [(50, "A ", day(40), 5000.0), (60, "M", day(3), None), (61, "M", day(2), float("nan"))]
    rows += [(70, "H", day(0), 77.5)]
    lines = spark.createDataFrame(rows, "line_id long, stock_code string, invoice_ts timestamp, quantity double")
    plan = stock_plan(lines, F.lit(dt.date(2024, 7, 1)))[0].collect()
    found = {(r["stock_code"], r["predicted_quantity"], r["total_stock_needed"], r["avg_daily_need"], r["history_end"].day) for r in plan}
    assert len(plan) == 42 and found == {("A", 10, 140, 10.0, 30), ("M", 1, 14, 1.0, 28), ("H", 2, 28, 2.5, 30)}


def _panel_rows(spark, n_days, code="P", seed=0):
    # Made-up daily panel rows for one product.
    rng = np.random.default_rng(seed)
    rows = [(code, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(rng.integers(0, 20)),
             float(rng.integers(5, 30)), float(rng.normal(150, 20))) for i in range(n_days)]
    return spark.createDataFrame(rows, "stock_code string, date date, quantity double, avg_people_count double, "
                                       "avg_time_spent double")


def test_next_day_need_gates_and_is_non_negative(spark):
    panel = _panel_rows(spark, 40).unionByName(_panel_rows(spark, 10, code="S"))
    need = {r["stock_code"]: r for r in demand.next_day_need(panel, features.next_step_features(panel)).collect()}
    assert need["S"]["status"] == "short" and need["S"]["need"] is None
    assert need["P"]["status"] == "ok" and need["P"]["need"] >= 0
    assert need["P"]["date"] == dt.date(2024, 1, 1) + dt.timedelta(days=40)


def test_backtest_tests_the_last_thirty_days_and_ignores_later_rows(spark):
    panel = _panel_rows(spark, 60)
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    cut = day(50)
    changed = panel.withColumn("quantity", F.when(F.col("date") >= cut, F.lit(999.0)).otherwise(F.col("quantity")))
    rows, later = features.lag_features(panel), features.lag_features(changed)
    base = {r["fold"]: r for r in demand.walk_forward_backtest(rows).collect()}
    assert {f: r["date"] for f, r in base.items()} == {f: day(30 + f) for f in range(30)}
    quantity = {r["date"]: r["quantity"] for r in panel.collect()}
    assert all(r["actual"] == quantity[r["date"]] for r in base.values())
    for r in demand.walk_forward_backtest(later, together=30).collect():
        if r["date"] <= cut:
            assert r["predicted"] == base[r["fold"]]["predicted"]
    folds = features.walk_forward_folds(rows.unionByName(features.lag_features(_panel_rows(spark, 47, code="S")))).collect()
    tests = {r["fold"]: r["date"] for r in folds if r["role"] == "test"}
    assert tests == {f: day(30 + f) for f in range(30)} and {r["stock_code"] for r in folds} == {"P"}
    for f, date in tests.items():
        assert sorted(r["date"] for r in folds if r["fold"] == f and r["role"] == "train") == [day(k) for k in range(3, 30 + f)]


def test_backtest_metrics_formula(spark):
    preds = spark.createDataFrame(
        [("A", 0, 3.0, 1), ("A", 1, 5.0, 5), ("A", 2, 1.0, 2), ("C", 0, 2.0, 2), ("C", 1, 2.0, 2),
         ("D", 0, 2.0, 3), ("D", 1, 2.0, 2)],
        "stock_code string, fold int, actual double, predicted bigint")
    got = {r["stock_code"]: r for r in demand.backtest_metrics(preds).collect()}
    e = np.array([2.0, 0.0, -1.0])
    a = np.array([3.0, 5.0, 1.0])
    assert got["A"]["mae"] == pytest.approx(np.abs(e).mean())
    assert got["A"]["rmse"] == pytest.approx(np.sqrt((e ** 2).mean()))
    assert got["A"]["r2"] == pytest.approx(1 - (e ** 2).sum() / ((a - a.mean()) ** 2).sum())
    assert got["C"]["r2"] == 1.0 and got["D"]["r2"] == 0.0


def test_gap_fill_keeps_totals(spark):
    s = _series(spark, [1, 2, 3], step=3)
    filled = series.fill_gaps(s, "stock_code", "date", "1 DAY", ["quantity"])
    rows = filled.orderBy("date").collect()
    assert len(rows) == 7 and sum(r["quantity"] for r in rows) == 6


def test_refitted_models_see_no_later_days(spark):
    rows = spark.sql("select code as stock_code, date_add(date'2024-03-01', d) as date from values ('a'), ('b') t(code), (select explode(sequence(0, 9)) as d)")
    refits = spark.sql("select 'a' as stock_code, timestamp'2024-03-05 10:00:00' as trained_at")
    found = demand.known_at_fit(rows, refits)
    assert found.columns == rows.columns
    assert sorted((r.stock_code, r.date.day) for r in found.collect()) == [("a", d) for d in range(1, 5)]


def test_groups_are_whole_however_their_rows_arrive():
    rows = pd.DataFrame({"code": ["a"] * 5 + ["b"] + [None] * 3 + ["c"] * 4, "v": range(13)})
    for size in (1, 4, 13):
        batches = [rows[i:i + size] for i in range(0, 13, size)]
        lists = list(demand._complete_groups(iter([rows[:0], *batches]), ["code"], 2))
        assert [g["v"].tolist() for groups in lists for g in groups] == [[0, 1, 2, 3, 4], [5], [6, 7, 8], [9, 10, 11, 12]]
        assert all(len(groups) <= 2 for groups in lists)
