"""One demand model for all products together, so that new products get a forecast too.

The trees of one model are grown by Spark over the rows of all products, which
stay spread over the cluster. Quantities are compared on a logarithmic scale,
where a best seller does not outweigh all other products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_even
from .features import FEATURES

TEST_DAYS = 30
QUANTITY_LAGS = [c for c in FEATURES if c.startswith("quantity_")]


def _log_scale(quantity: Column | str) -> Column:
    """Like a logarithm for large quantities of either sign, and zero for none."""
    return F.asinh(quantity)


def _inputs(rows: DataFrame) -> DataFrame:
    """The logarithmic lags and their mean, people, time and the weekday of the predicted day."""
    lags = [_log_scale(c) if c in QUANTITY_LAGS else F.col(c) for c in FEATURES]
    mean = _log_scale(sum(F.col(c) for c in QUANTITY_LAGS) / len(QUANTITY_LAGS))
    known = {f"in_{i}": F.coalesce(c.cast("double"), F.lit(0.0)) for i, c in enumerate([*lags, mean, F.weekday("date")])}
    return rows.withColumns(known)


def fit_shared_model(rows: DataFrame) -> PipelineModel:
    """Boosted trees over the lag rows of all products."""
    assembler = VectorAssembler(inputCols=[f"in_{i}" for i in range(len(FEATURES) + 2)], outputCol="inputs")
    trees = GBTRegressor(featuresCol="inputs", labelCol="label", predictionCol="on_log_scale", maxIter=20, maxDepth=5, stepSize=0.2, seed=42)
    return Pipeline(stages=[assembler, trees]).fit(_inputs(rows).withColumn("label", _log_scale("quantity")))


def predict_quantities(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``prediction`` to lag rows or next-step rows."""
    kept = [c for c in rows.columns if c != "prediction"]
    return model.transform(_inputs(rows)).select(*kept, F.sinh("on_log_scale").alias("prediction"))


def shared_forecast(rows: DataFrame, next_rows: DataFrame, model: PipelineModel, earlier_model: PipelineModel | None) -> DataFrame:
    """Each product's next-day need, and the error on its last ``TEST_DAYS`` days against that of the mean of its last three days.

    ``earlier_model`` was fitted without the days it is judged on; without it there is no error.
    """
    first = F.date_sub(rows.select(F.max("date")).scalar(), TEST_DAYS - 1)
    tests = rows.where(F.col("date") >= first)
    tests = predict_quantities(tests, earlier_model) if earlier_model else tests.withColumn("prediction", F.lit(None).cast("double"))
    naive = sum(F.col(c) for c in QUANTITY_LAGS) / len(QUANTITY_LAGS)
    errors = tests.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("test_days"), F.avg(F.abs(F.col("quantity") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("quantity") - naive)).alias("mae_naive"))
    need = F.greatest(F.lit(0), round_half_even("prediction").cast("bigint"))
    return predict_quantities(next_rows, model).join(errors, "stock_code", "left").select(
        "stock_code", "date", need.alias("need"), F.coalesce("test_days", F.lit(0)).alias("test_days"), "mae", "mae_naive")
