"""Jobs over several tables agree with their DuckDB statements; plans for chosen and past days follow their rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillsight.plans import shops
from tillsight.sources.tables import invoice_lines

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "shop_conversion": (shops.shop_conversion, shops.SHOP_CONVERSION_SQL),
    "product_interest": (shops.product_interest, shops.PRODUCT_INTEREST_SQL),
    "bought_together": (shops.bought_together, shops.BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_statement(spark, name, folder):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder))
    assert_same_rows(rows_of_spark(got, got.columns), rows_of_duck(duck(data_dir(folder)), sql, got.columns), context=name)


def test_plan_of_chosen_products(spark):
    d = data_dir("sf0.001")
    code = invoice_lines(spark, d).where("invoice_ts IS NOT NULL AND quantity > 0").select(F.trim(F.mode("stock_code"))).first()[0]
    rows = {r.stock_code: r for r in shops.chosen_products_plan(spark, d, [f" {code} ", code, "never sold"], 5).collect()}
    assert set(rows) == {code, "never sold"}
    assert rows["never sold"].method == "none" and rows["never sold"].total_stock_needed is None
    assert rows[code].method in ("model", "fallback") and abs(rows[code].total_stock_needed - 5 * rows[code].avg_daily_need) <= 2.5


def test_backtest_of_plans(spark):
    rows = shops.stock_plan_backtest(spark, data_dir("sf0.001")).collect()
    codes = {r.stock_code for r in rows}
    assert {r.stock_code for r in rows if r.method == "fallback"} == codes and codes
    assert sorted(r.stock_code for r in rows if r.best) == sorted(codes)
    for r in rows:
        assert r.planned_total >= 0 and math.isfinite(r.mae) and 14 * r.mae >= abs(r.planned_total - r.actual_total) - 1e-6
