"""Jobs over products agree with their DuckDB statements or with a plain version on made-up lines."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel

from tillsight.operators import demand, features, shared
from tillsight.operators.products import match_returns
from tillsight.plans import products
from tillsight.plans import shops as shop_jobs

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "product_catalogue": (products.product_catalogue, products.PRODUCT_CATALOGUE_SQL),
    "stockout_runs": (products.stockout_runs, products.STOCKOUT_RUNS_SQL),
    "measured_footfall": (shop_jobs.measured_footfall, shop_jobs.MEASURED_FOOTFALL_SQL),
}
NOON = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_statement(spark, name, folder):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder))
    assert_same_rows(rows_of_spark(got, got.columns), rows_of_duck(duck(data_dir(folder)), sql, got.columns), context=name)


def test_returns_take_from_the_latest_sales(spark):
    # Made-up lines of a few customers, many at the same moment.
    r = random.Random(9)
    rows = [(i, r.choice(["7", "7.0", "8", None]), r.choice(["A", " A", "B"]), r.choice([NOON + dt.timedelta(minutes=r.randint(0, 40)), None]) if r.random() < 0.1
             else NOON + dt.timedelta(minutes=r.randint(0, 40)), r.choice([1.0, 2.0, 5.0, 0.5, -1.0, -2.0, -3.5, 0.0, float("nan"), None]))
            for i in range(400)]
    left, want = {i: q for i, _, _, _, q in rows if q and q > 0}, []
    key = lambda x: (x[1] and x[1].removesuffix(".0"), x[2].strip())
    for back in sorted((x for x in rows if x[4] and x[4] < 0), key=lambda x: (x[3] is None, x[3] or NOON, x[0])):
        wanted, part = -back[4], 1
        sales = [x for x in rows if x[4] and x[4] > 0 and x[3] and back[3] and x[3] < back[3] and x[1] and key(x) == key(back)]
        for sale in sorted(sales, key=lambda x: (x[3], x[0]), reverse=True):
            if (units := min(wanted, left[sale[0]])) > 0:
                want.append((back[0], part, key(back)[1], sale[0], sale[3].date(), units))
                wanted, part, left[sale[0]] = wanted - units, part + 1, left[sale[0]] - units
        if wanted > 0:
            want.append((back[0], part, key(back)[1], None, None, wanted))
    df = spark.createDataFrame(rows, "line_id long, customer_id string, stock_code string, invoice_ts timestamp, quantity double")
    found = match_returns(df.union(df.limit(50))).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_footfall_in_forecasts(spark):
    # Made-up days on which sales follow the people of the day before.
    r = random.Random(3)
    people = [float(r.randint(5, 60)) for _ in range(150)]
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    panel = spark.createDataFrame([("P", day(k), people[k - 1], people[k], 100.0) for k in range(150)],
                                  "stock_code string, date date, quantity double, avg_people_count double, avg_time_spent double")
    rows = features.lag_features(panel)
    full, plain = (demand.walk_forward_backtest(rows, inputs=[c for c in features.FEATURES if c.startswith(kind)]) for kind in ("", "quantity_"))
    uplift = demand.footfall_uplift(full, plain).first()
    assert uplift.uplift_pct > 50 and uplift.mae_with_footfall < 5 < uplift.mae_sales_only

    scanned = spark.createDataFrame([("P", day(k), 2, people[k - 1] if k % 2 else 60.0) for k in (5, 14, 15, 100, 101, 149, 150)],
                                    "stock_code string, date date, scans long, live_dwell double")
    found = {x.date: x for x in demand.live_need_backtest(rows, scanned, together=2).collect()}
    assert set(found) == {day(k) for k in (15, 100, 101, 149)}
    for x in found.values():
        assert x.scans == 2 and (x.live_dwell != x.people_lag_1 or x.need_live == x.need_plain)
    assert found[day(100)].need_live > 45 and abs(found[day(149)].need_live - found[day(149)].actual) < 15
    changed = demand.live_need_backtest(rows.where(rows.date <= day(101)), scanned).collect()
    assert {x.date: x.need_plain for x in changed} == {d: x.need_plain for d, x in found.items() if d <= day(101)}


def test_shared_model_forecasts_new_products(spark, tmp_path):
    # Made-up sales: all products sell five times as much on Saturdays; the newest has been there for four days.
    r = random.Random(1)
    end = dt.date(2024, 6, 28)  # a Friday
    units = lambda day, size: float(size * (5 if day.weekday() == 5 else 1) + r.randint(0, 1))
    panel = [(f"P{p}", end - dt.timedelta(days=k), units(end - dt.timedelta(days=k), 4 + p), 5.0, 9.0) for p in range(12) for k in range(120 if p else 4)]
    df = spark.createDataFrame(panel, "stock_code string, date date, quantity double, avg_people_count double, avg_time_spent double")
    rows, following = features.lag_features(df), features.next_step_features(df)
    earlier = shared.fit_shared_model(rows.where(rows.date <= end - dt.timedelta(days=30)))
    earlier.save(str(tmp_path / "model"))
    found = {x.stock_code: x for x in shared.shared_forecast(rows, following, shared.fit_shared_model(rows), earlier).collect()}
    assert len(found) == 12 and {x.date for x in found.values()} == {end + dt.timedelta(days=1)}
    assert found["P0"].test_days == 1 and found["P3"].test_days == 30
    assert found["P0"].need > 12 and all(x.mae < 0.6 * x.mae_naive for p, x in found.items() if p != "P0")
    again = shared.shared_forecast(rows, following, PipelineModel.load(str(tmp_path / "model")), None)
    assert again.where("need > 12 and mae is null").count() == 12
