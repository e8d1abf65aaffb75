"""Feature, fallback and advice jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tillsight.plans import advice, features

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "lag_features": (features.lag_features, features.LAG_FEATURES_SQL),
    "next_step_features": (features.next_step_features, features.NEXT_STEP_FEATURES_SQL),
    "chronological_split": (features.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL),
    "walk_forward_folds": (features.walk_forward_folds, features.WALK_FORWARD_FOLDS_SQL),
    "live_dwell_features": (features.live_dwell_features, features.LIVE_DWELL_FEATURES_SQL),
    "fallback_forecast": (advice.fallback_forecast, advice.FALLBACK_FORECAST_SQL),
    "best_seller_stock_plan": (advice.best_seller_stock_plan, advice.BEST_SELLER_STOCK_PLAN_SQL),
    "advice_report": (advice.advice_report, advice.ADVICE_REPORT_SQL),
    "advice_class": (advice.advice_class, advice.ADVICE_CLASS_SQL),
    "advice_requests": (advice.advice_requests, advice.ADVICE_REQUESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(d), sql, cols), context=f"{name}@{folder}")


def test_folds_never_train_on_later_rows(spark):
    d = data_dir("sf0.001")
    rows = features.walk_forward_folds(spark, d).collect()
    tests = {(r["stock_code"], r["fold"]): r["date"] for r in rows if r["role"] == "test"}
    for r in rows:
        if r["role"] == "train":
            assert r["date"] < tests[(r["stock_code"], r["fold"])]
