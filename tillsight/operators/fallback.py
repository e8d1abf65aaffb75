"""Flat fallback forecast: the rounded mean of a code's trailing daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_even
from .series import trailing_daily


def flat_forecast(trailing: DataFrame, start, horizon: int = 14, days: int = 30) -> DataFrame:
    """``round_half_even(max(1, mean))`` per code on each of ``horizon`` days from ``start``.

    ``trailing`` is a ``(stock_code, date, quantity)`` series of ``days + 1``
    rows per code; ``start`` is a date Column (the first forecast day).
    """
    means = trailing.groupBy("stock_code").agg((F.sum("quantity") / F.lit(days + 1)).alias("mean_daily"))
    return means.select(
        "stock_code",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_d"),
        round_half_even(F.greatest(F.lit(1.0), F.col("mean_daily"))).cast("bigint").alias("predicted_quantity"),
        "mean_daily",
    ).select("stock_code", F.date_add(start, F.col("_d")).alias("date"), "predicted_quantity", "mean_daily")


def fallback_forecast(clean: DataFrame, start, horizon: int = 14, days: int = 30) -> DataFrame:
    """Flat forecast from ``clean`` lines (``stock_code, invoice_ts, quantity``)."""
    return flat_forecast(trailing_daily(clean, days), start, horizon, days)
