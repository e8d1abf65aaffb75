"""Sales series and reports agree with their DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from tillsight.plans import sales

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "report_lines": (sales.report_lines, sales.REPORT_LINES_SQL),
    "daily_sparse": (sales.daily_sparse, sales.DAILY_SPARSE_SQL),
    "daily_trailing": (sales.daily_trailing, sales.DAILY_TRAILING_SQL),
    "hourly_series": (sales.hourly_series, sales.HOURLY_SERIES_SQL),
    "weekly_series": (sales.weekly_series, sales.WEEKLY_SERIES_SQL),
    "first_descriptions": (sales.first_descriptions, sales.FIRST_DESCRIPTIONS_SQL),
    "product_summary": (sales.product_summary, sales.PRODUCT_SUMMARY_SQL),
    "average_line_quantity": (sales.average_line_quantity, sales.AVERAGE_LINE_QUANTITY_SQL),
    "compare_products": (sales.compare_products, sales.COMPARE_PRODUCTS_SQL),
    "traffic_vs_sales": (sales.traffic_vs_sales, sales.TRAFFIC_VS_SALES_SQL),
    "launch_vs_volume": (sales.launch_vs_volume, sales.LAUNCH_VS_VOLUME_SQL),
    "daily_total": (sales.daily_total, sales.DAILY_TOTAL_SQL),
    "footfall_correlation": (sales.footfall_correlation, sales.FOOTFALL_CORRELATION_SQL),
    "code_for_description": (sales.code_for_description, sales.CODE_FOR_DESCRIPTION_SQL),
    "volume_extremes": (sales.volume_extremes, sales.VOLUME_EXTREMES_SQL),
    "top_sellers": (sales.top_sellers, sales.TOP_SELLERS_SQL),
    "top_codes": (sales.top_codes, sales.TOP_CODES_SQL),
    "recent_frequent_codes": (sales.recent_frequent_codes, sales.RECENT_FREQUENT_CODES_SQL),
    "first_codes": (sales.first_codes, sales.FIRST_CODES_SQL),
    "sales_by_weekday_hour": (sales.sales_by_weekday_hour, sales.SALES_BY_WEEKDAY_HOUR_SQL),
    "history_gate": (sales.history_gate, sales.HISTORY_GATE_SQL),
    "build_daily_panel": (sales.build_daily_panel, sales.DAILY_PANEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(d), sql, cols), context=f"{name}@{folder}")
