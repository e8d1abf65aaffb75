"""Profile and stockout jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight.plans import profile
from tillsight.sources.tables import read_table

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "dataset_overview": (profile.dataset_overview, profile.DATASET_OVERVIEW_SQL),
    "missing_values": (profile.missing_values, profile.MISSING_VALUES_SQL),
    "lines_per_product": (profile.lines_per_product, profile.LINES_PER_PRODUCT_SQL),
    "category_distribution": (profile.category_distribution, profile.CATEGORY_DISTRIBUTION_SQL),
    "describe_measures": (profile.describe_measures, profile.DESCRIBE_MEASURES_SQL),
    "histograms": (profile.histograms, profile.HISTOGRAMS_SQL),
    "stockout_rate": (profile.stockout_rate, profile.STOCKOUT_RATE_SQL),
    "stockout_by_product": (profile.stockout_by_product, profile.STOCKOUT_BY_PRODUCT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(d), sql, cols), context=f"{name}@{folder}")


def test_approx_quartiles_within_rank_bound(spark):
    d = data_dir("odd")
    exact = {r["measure"]: r for r in profile.describe_measures(spark, d).collect()}
    values = duck(d).execute(
        "SELECT 'quantity' AS m, quantity AS v FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines) "
        "WHERE invoice_ts IS NOT NULL AND NOT isnan(quantity)").fetchall()
    vs = sorted(v for _, v in values)
    for r in profile.approx_describe_measures(spark, d).collect():
        e = exact[r["measure"]]
        assert r["count"] == e["count"] and r["min"] == e["min"] and r["max"] == e["max"]
        if r["measure"] == "quantity":
            n = len(vs)
            for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
                lo = sum(1 for v in vs if v < got)
                hi = sum(1 for v in vs if v <= got)
                target = q * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_large_shuffles_are_split_by_size(spark, tmp_path):
    spark.range(1_500_000).selectExpr("id", "sha2(string(id), 256) AS text").write.parquet(str(tmp_path / "frames.parquet"))
    table = read_table(spark, str(tmp_path), "frames")
    rows = table.groupBy("id").agg(F.max("text").alias("text")).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("text")).collect()
    assert len(rows) > 4 and max(r["rows"] for r in rows) < 300_000
