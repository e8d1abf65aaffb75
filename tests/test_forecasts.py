"""Forecast jobs on small made-up sales: histories, labels, gates and columns that do not depend on the fit."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest

from tillsight.operators import demand
from tillsight.plans import forecast, reports

LINES = ("line_id long, invoice string, invoice_ts timestamp, stock_code string, description string, quantity double, "
         "price decimal(18,4), people_count double, time_spent double, customer_id string, country string, category string")
LAST = dt.datetime(2024, 6, 30, 18)
WEEK = [5, 1, 2, 8, 3, 0, 4]


def line(i, code, ts, quantity):
    return (i, f"I{i}", ts, code, f"thing {code.strip()}", quantity, Decimal("2.5"), 10.0 + i % 5, 100.0, None, "UK", None)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up sales: W sells daily in a weekly cycle, its code often padded; N is new; Z sold once long ago."""
    rows = [line(k, "W" if k % 3 else " W ", LAST - dt.timedelta(days=k), float(WEEK[k % 7]) + 1) for k in range(200)]
    rows += [line(500 + k, "N", LAST - dt.timedelta(days=k), 3.0) for k in range(5)] + [line(600, "Z", LAST - dt.timedelta(days=150), 9.0)]
    folder = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    return folder


def test_timeline_joins_history_and_plan(spark, shop):
    rows = forecast.forecast_timeline(spark, shop).collect()
    plan = {(r.stock_code, r.date): float(r.predicted_quantity) for r in forecast.stock_plan(spark, shop).collect()}
    for code, end in (("W", LAST), ("N", LAST), ("Z", LAST - dt.timedelta(days=150))):
        own = {(r.kind, r.date): r.quantity for r in rows if r.stock_code == code}
        assert len(own) == 44
        days = [end.date() - dt.timedelta(days=k) for k in range(30)]
        sold = {"W": [WEEK[k % 7] + 1.0 for k in range(30)], "N": [3.0] * 5 + [0.0] * 25, "Z": [9.0] + [0.0] * 29}[code]
        assert [own["history", d] for d in days] == sold
        ahead = [LAST.date() + dt.timedelta(days=k) for k in range(1, 15)]
        assert [own["forecast", d] for d in ahead] == [plan[code, d] for d in ahead]
    assert {r.stock_code for r in rows} == {"W", "N", "Z"}


@pytest.fixture(scope="module")
def weekly_shop(spark, tmp_path_factory):
    """Made-up sales on Wednesdays: two steady products, one that shrinks to a last unit, one sold for four weeks only."""
    wednesday = dt.datetime(2024, 6, 26, 11)
    units = {"ten": [10] * 20, "twenty": [20] * 20, "ending": list(range(1, 21)), "new": [7] * 4}
    rows = [line(1000 * i + k, code, wednesday - dt.timedelta(weeks=k), float(q)) for i, (code, past) in enumerate(units.items())
            for k, q in enumerate(past)]
    folder = str(tmp_path_factory.mktemp("weekly"))
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    return folder


def test_weekly_forecasts_and_rankings(spark, weekly_shop):
    rows = {(r.stock_code, r.step): r for r in forecast.weekly_forecast(spark, weekly_shop, 4).collect()}
    assert len(rows) == 13 and (rows["new", 1].status, rows["new", 1].forecast) == ("short", None)
    for step in (1, 2, 3, 4):
        assert rows["ten", step].week_end == dt.date(2024, 6, 30) + dt.timedelta(weeks=step)
        assert rows["ten", step].forecast == pytest.approx(10) and rows["twenty", step].forecast == pytest.approx(20)
        assert rows["ending", step].forecast == pytest.approx(0, abs=1e-6)  # it would fall below zero
    top = forecast.forecast_top(spark, weekly_shop).orderBy("rank").collect()
    assert [(r.rank, r.stock_code, r.label) for r in top] == [
        (1, "twenty", "thing twenty (twenty)"), (2, "ten", "thing ten (ten)"), (3, "ending", "thing ending (ending)")]
    bottom = forecast.forecast_bottom(spark, weekly_shop).orderBy("rank").collect()
    assert [r.stock_code for r in bottom if r.forecast > 1e-6] == ["ten", "twenty"]


def test_daily_model_goes_on_in_the_weekly_cycle(spark, shop):
    found = {r.stock_code: r for r in forecast.daily_seasonal_model(spark, shop).collect()}
    assert set(found) == {"W"} and (found["W"].status, found["W"].d, found["W"].sd, found["W"].period) == ("ok", 1, 1, 7)
    assert found["W"].forecast == pytest.approx([WEEK[-k % 7] + 1 for k in range(1, 15)], abs=1e-6)


def test_hourly_forecasts_have_a_band_and_a_holdout_score(spark, tmp_path):
    # Made-up sales of one product in every hour of twelve days, the same each day, and of one that is too new.
    start = dt.datetime(2024, 6, 1)
    rows = [line(h, "H", start + dt.timedelta(hours=h), float(1 + h % 24 % 7)) for h in range(288)] + [line(900, "S", start, 1.0)]
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(tmp_path, "invoice_lines.parquet"))
    ahead = forecast.hourly_forecast(spark, str(tmp_path)).orderBy("hour").collect()
    assert [r.hour for r in ahead] == [start + dt.timedelta(hours=288 + k) for k in range(24)] and {r.stock_code for r in ahead} == {"H"}
    assert [r.forecast for r in ahead] == pytest.approx([1 + k % 7 for k in range(24)], abs=1e-6)
    assert all(r.lower == pytest.approx(0.8 * r.forecast) and r.upper == pytest.approx(1.2 * r.forecast) for r in ahead)
    score = forecast.holdout_evaluation(spark, str(tmp_path)).collect()
    assert [(r.stock_code, r.n_hours) for r in score] == [("H", 288)] and score[0].rmse < 1e-6 and score[0].mape < 1e-4


def test_people_scenarios_follow_the_traffic(spark):
    # Made-up days on which twice as many units are sold as people came the day before.
    people = [10.0, 40.0, *np.random.default_rng(2).integers(10, 41, 298).astype(float).tolist()]
    rows = [("P", dt.date(2024, 1, 1) + dt.timedelta(days=k), 2 * people[k - 1], people[k], 100.0) for k in range(1, 300)]
    sparse = spark.createDataFrame(rows, "stock_code string, date date, quantity double, avg_people_count double, avg_time_spent double")
    sweep = demand.people_scenarios(sparse, "sweep").orderBy("point").collect()
    assert [r.people_value for r in sweep] == pytest.approx(np.linspace(min(people[1:]), 40, 10))
    assert sweep[0].prediction < 30 and sweep[-1].prediction > 65
    three = {r.label: r for r in demand.people_scenarios(sparse, "scenarios").collect()}
    assert three["current"].people_value == people[-1]
    assert [three[k].people_value for k in ("low", "high")] == pytest.approx(np.quantile(people[1:], [0.25, 0.75]))
    assert three["low"].prediction < three["high"].prediction
    assert demand.people_scenarios(sparse.limit(6), "sweep").count() == 0


def test_weekly_report_has_all_sections(spark, weekly_shop):
    rows = reports.weekly_forecast_report(spark, weekly_shop).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    assert set(by) == {"compare_products", "volume_extremes", "launches", "traffic_vs_sales", "weekly_forecast", "forecast_top", "forecast_bottom"}
    assert {r.stock_code for r in by["weekly_forecast"]} == {"twenty"} and len(by["traffic_vs_sales"]) == 40
    first = {r.item: r.value for r in by["launches"]}
    days = (dt.date(2024, 6, 26) - dt.date(1970, 1, 1)).days
    assert first == {"lowest: thing new": days - 21, "highest: thing twenty": days - 133}
