"""Rare inputs of reports, files and forecasts; all rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillsight.operators import demand, reports
from tillsight.operators.arima import fit_seasonal, order_grid
from tillsight.sources.sales_feed import _number
from tillsight.sources.tables import invoice_lines

from .conftest import data_dir


def test_two_pack_descriptions_fill_both_slots(spark):
    lines = invoice_lines(spark, data_dir("sf0.001")).withColumn(
        "description", F.when(F.col("line_id") % 3 == 0, "PACK OF 2").otherwise("PACK OF 6"))
    assert {r.slot: r.description for r in reports.compare_products(lines).collect()} == {1: "PACK OF 6", 2: "PACK OF 2"}


def test_constant_actuals_give_no_r2(spark):
    rows = spark.createDataFrame([("A", 0.1, 0.3)] * 30 + [("B", 0.1, 0.1)] * 30, "stock_code string, actual double, predicted double")
    assert {r.stock_code: r.r2 for r in demand.backtest_metrics(rows).collect()} == {"A": 0.0, "B": 1.0}


def test_price_too_long_for_its_type_is_missing(spark):
    row = spark.createDataFrame([("123456789012345678901",)], "price string")
    assert row.select(_number(F.col("price"), "decimal(18,4)")).first()[0] is None


def test_seasonal_forecasts_stay_near_the_level():
    rng = np.random.default_rng(4)
    grid = order_grid(2, 2, 1, 1)
    level = fit_seasonal(20 + rng.normal(0, 1, 30), 24, 0, 0, grid, 24)[2]
    assert np.all(np.abs(level - 20) < 3)
    for seed in range(40):
        rng = np.random.default_rng(seed)
        sparse = rng.poisson(0.3, 91) * rng.pareto(1.5, 91) * 50
        fit = fit_seasonal(sparse, 7, 0, 0, grid, 14)
        assert fit is None or np.all(np.abs(fit[2]) <= 2 * sparse.max() + 1)
