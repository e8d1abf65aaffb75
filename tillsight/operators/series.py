"""Time series per product: sparse and dense daily, trailing, hourly, weekly.

All series are long tables ``(stock_code, period, measures...)``. Lines are
reduced to one row per product and period *before* any window runs, so a hot
product never puts raw lines into one task; gap filling then works on at most
one row per calendar period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (days_interval, is_present, nan_to_null, strip_edges, utc_date,
                         week_ending_sunday, zero_if_missing)
from .cleaning import dated_lines, priced_lines, report_lines, unique_lines


def fill_gaps(df: DataFrame, key: str, period: str, step: str, measures: list[str],
              keep: list[str] | None = None) -> DataFrame:
    """Add the missing periods between each key's first and last period.

    ``step`` is an interval literal such as ``'1 DAY'``. Added periods carry 0
    in every measure; ``keep`` columns are constant per key and copied.
    """
    keep = keep or []
    w = Window.partitionBy(key).orderBy(period)
    step_expr = F.expr(f"INTERVAL {step}")
    with_next = df.withColumn("_next", F.lead(period).over(w))
    upto = F.coalesce(F.col("_next") - step_expr, F.col(period))
    spread = with_next.select(key, *keep, *measures,
                              F.posexplode(F.sequence(F.col(period), upto, step_expr)).alias("_pos", period))
    return spread.select(
        key, period,
        *[F.when(F.col("_pos") == 0, F.col(m)).otherwise(F.lit(0.0)).alias(m) for m in measures],
        *keep,
    )


def daily_sparse(lines: DataFrame) -> DataFrame:
    """Per code (as given) and UTC day with a line: net quantity and mean measures."""
    keep = F.col("invoice_ts").isNotNull() & is_present("quantity")
    clean = unique_lines(lines, ["stock_code", "invoice_ts", "quantity", "people_count", "time_spent"], keep)
    return (clean.groupBy("stock_code", utc_date("invoice_ts").alias("date"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.avg(nan_to_null("people_count")).alias("avg_people_count"),
                 F.avg(nan_to_null("time_spent")).alias("avg_time_spent")))


def first_descriptions(lines: DataFrame) -> DataFrame:
    """Each trimmed code's description on its lowest line_id, trimmed; 'Unknown' if NULL."""
    clean = unique_lines(lines, ["stock_code", "description"])
    return (clean.select(strip_edges("stock_code").alias("stock_code"), "line_id",
                         strip_edges("description").alias("description"))
            .where(F.col("stock_code").isNotNull())
            .groupBy("stock_code")
            .agg(F.min_by("description", "line_id").alias("description"))
            .select("stock_code", F.coalesce("description", F.lit("Unknown")).alias("description")))


def build_daily_panel(lines: DataFrame) -> DataFrame:
    """Dense daily panel per trimmed code, gaps zero-filled, with its first description.

    Stage one sums per (code, description, day); stage two per (code, day),
    where people and time are unweighted means of the stage-one means.
    """
    clean = dated_lines(lines, ["stock_code", "description", "invoice_ts", "quantity",
                                "people_count", "time_spent"])
    stage1 = (clean.select(strip_edges("stock_code").alias("stock_code"),
                           strip_edges("description").alias("description"),
                           utc_date("invoice_ts").alias("date"), "line_id",
                           zero_if_missing("quantity").alias("q"),
                           zero_if_missing("people_count").alias("p"),
                           zero_if_missing("time_spent").alias("t"))
              .where(F.col("stock_code").isNotNull())
              .groupBy("stock_code", "description", "date")
              .agg(F.sum("q").alias("q"), F.avg("p").alias("p"), F.avg("t").alias("t"),
                   F.min("line_id").alias("first_line")))
    stage2 = (stage1.groupBy("stock_code", "date")
              .agg(F.sum("q").alias("quantity"), F.avg("p").alias("avg_people_count"),
                   F.avg("t").alias("avg_time_spent"),
                   F.min_by("description", "first_line").alias("day_description"),
                   F.min("first_line").alias("day_first_line")))
    by_code = Window.partitionBy("stock_code")
    described = stage2.withColumn(
        "description",
        F.coalesce(F.min_by("day_description", "day_first_line").over(by_code), F.lit("Unknown")))
    return fill_gaps(described, "stock_code", "date", "1 DAY",
                     ["quantity", "avg_people_count", "avg_time_spent"], keep=["description"])


def daily_panel_size(lines: DataFrame) -> DataFrame:
    """The number of rows of the dense daily panel as ``panel_rows``: every day from each code's first to its last."""
    days = (dated_lines(lines, ["stock_code", "invoice_ts"])
            .select(strip_edges("stock_code").alias("stock_code"), utc_date("invoice_ts").alias("date"))
            .where(F.col("stock_code").isNotNull())
            .groupBy("stock_code").agg((F.date_diff(F.max("date"), F.min("date")) + 1).alias("days")))
    return days.agg(F.coalesce(F.sum("days"), F.lit(0)).alias("panel_rows"))


def trailing_daily(clean: DataFrame, days: int) -> DataFrame:
    """Daily net quantity over the ``days + 1`` dates ending on each code's last sale.

    ``clean`` holds ``stock_code, invoice_ts, quantity`` (one row per line).
    Lines before the code's last timestamp minus ``days`` are cut, so the first
    date may be partial. Returns ``stock_code, date, quantity, last_ts``.
    """
    last = clean.groupBy("stock_code").agg(F.max("invoice_ts").alias("last_ts"))
    kept = (clean.join(last, "stock_code")
            .where(F.col("invoice_ts") >= F.col("last_ts") - days_interval(days)))
    sums = kept.groupBy("stock_code", utc_date("invoice_ts").alias("date")).agg(
        F.sum("quantity").alias("day_quantity"))
    last_date = utc_date("last_ts")
    spine = last.select("stock_code", "last_ts",
                        F.explode(F.sequence(F.date_sub(last_date, days), last_date)).alias("date"))
    return (spine.join(sums, ["stock_code", "date"], "left")
            .select("stock_code", "date",
                    F.coalesce("day_quantity", F.lit(0.0)).alias("quantity"), "last_ts",
                    F.col("day_quantity").isNotNull().alias("has_lines")))


def daily_trailing(lines: DataFrame, days: int = 90) -> DataFrame:
    """Per code as given: net quantity on each of the 91 dates ending on its last sale."""
    clean = dated_lines(lines, ["stock_code", "invoice_ts", "quantity"]).select(
        "stock_code", "invoice_ts", zero_if_missing("quantity").alias("quantity"))
    return trailing_daily(clean, days).select("stock_code", "date", "quantity")


def hourly_series(lines: DataFrame) -> DataFrame:
    """Hourly quantity of positive, priced lines, empty hours inside a code's span as 0."""
    clean = priced_lines(lines)
    hourly = clean.groupBy("stock_code", F.date_trunc("hour", "invoice_ts").alias("hour")).agg(
        F.sum("quantity").alias("quantity"))
    return fill_gaps(hourly, "stock_code", "hour", "1 HOUR", ["quantity"])


def weekly_series(lines: DataFrame) -> DataFrame:
    """Weekly quantity of report lines, Monday to Sunday, labelled by the Sunday."""
    weekly = (report_lines(lines)
              .groupBy("stock_code", week_ending_sunday("date").alias("week_end"))
              .agg(F.sum("quantity").alias("quantity")))
    return fill_gaps(weekly, "stock_code", "week_end", "7 DAYS", ["quantity"])
