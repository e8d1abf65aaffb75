"""Sales reports: rankings, comparisons, per-day traffic and per-product summaries.

Where a chart would be drawn, the operator returns the table behind it.
Top-k selections use ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a small merge (no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_present, strip_edges, trunc_toward_zero, zero_if_missing
from .cleaning import dated_lines, net_quantity_lines, priced_lines, report_lines, unique_lines
from .series import trailing_daily


def _numbered(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number an already-limited handful of rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sellers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n best (code, description) pairs by net quantity, numbered from 1."""
    clean = dated_lines(lines, ["stock_code", "description", "quantity"])
    totals = (clean.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
              .groupBy("stock_code", "description")
              .agg(F.sum(zero_if_missing("quantity")).alias("net_quantity")))
    order = [F.col("net_quantity").desc(), F.col("stock_code"), F.col("description")]
    top = totals.orderBy(*order).limit(n)
    return _numbered(top, order).select("rank", "stock_code", "description", "net_quantity")


def top_codes(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n codes with the most units in positive, priced lines."""
    totals = priced_lines(lines).groupBy("stock_code").agg(F.sum("quantity").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("stock_code")]
    return _numbered(totals.orderBy(*order).limit(n), order).select("rank", "stock_code", "quantity")


def recent_frequent_codes(lines: DataFrame, n: int = 5, days: int = 84) -> DataFrame:
    """The n codes with most report lines in the last ``days`` days of data."""
    rep = report_lines(lines).select("stock_code", "date")
    last_date = rep.select(F.max("date")).scalar()
    counts = (rep.where(F.col("date") >= F.date_sub(last_date, days))
              .groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines")))
    order = [F.col("lines").desc(), F.col("stock_code")]
    return _numbered(counts.orderBy(*order).limit(n), order).select("rank", "stock_code", "lines")


def first_codes(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest distinct codes (binary order) among daily-series codes."""
    keep = F.col("invoice_ts").isNotNull() & is_present("quantity")
    codes = lines.where(keep).select("stock_code").distinct()
    order = [F.col("stock_code")]
    return _numbered(codes.orderBy(*order).limit(n), order).select("rank", "stock_code")


def product_summary(lines: DataFrame, days: int = 90) -> DataFrame:
    """First description, lifetime net quantity and trailing mean daily quantity per code."""
    clean = net_quantity_lines(lines)
    lifetime = clean.groupBy("stock_code").agg(
        F.min_by("description", "line_id").alias("description"),
        F.sum("quantity").alias("total_quantity"))
    trailing = (trailing_daily(clean.select("stock_code", "invoice_ts", "quantity"), days)
                .groupBy("stock_code").agg(F.sum("quantity").alias("trailing_sum")))
    return (lifetime.join(trailing, "stock_code")
            .select("stock_code", strip_edges("description").alias("description"), "total_quantity",
                    (F.col("trailing_sum") / F.lit(days + 1)).alias("daily_average")))


def average_line_quantity(lines: DataFrame) -> DataFrame:
    """Mean whole-unit quantity per line for each code as given, returns included."""
    clean = unique_lines(lines, ["stock_code", "quantity"], is_present("quantity"))
    return (clean.groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg(trunc_toward_zero("quantity")).alias("avg_line_quantity")))


def compare_products(lines: DataFrame) -> DataFrame:
    """Total quantity of the two most frequent descriptions.

    When both start with 'PACK OF', the third most frequent, if there is one, replaces the second.
    """
    per_desc = (report_lines(lines).groupBy("description")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("total_quantity")))
    order = [F.col("lines").desc(), F.col("description")]
    top3 = _numbered(per_desc.orderBy(*order).limit(3), order, "pos")
    packs = F.sum(F.when((F.col("pos") <= 2) & F.col("description").startswith("PACK OF"), 1)
                  .otherwise(0)).over(Window.partitionBy())
    packs = F.when(F.count("*").over(Window.partitionBy()) == 3, packs).otherwise(0)
    picked = top3.withColumn("_packs", packs).where(
        (F.col("pos") == 1)
        | ((F.col("pos") == 2) & (F.col("_packs") < 2))
        | ((F.col("pos") == 3) & (F.col("_packs") == 2)))
    return picked.select(F.when(F.col("pos") == 1, 1).otherwise(2).alias("slot"),
                         "description", "total_quantity")


def traffic_vs_sales(lines: DataFrame) -> DataFrame:
    """Per day: summed people count over lines and distinct invoices."""
    per_invoice = (report_lines(lines).groupBy("date", "invoice")
                   .agg(F.sum("people_count").alias("people")))
    return per_invoice.groupBy("date").agg(F.sum("people").alias("people"),
                                           F.count(F.lit(1)).alias("invoices"))


def launch_vs_volume(lines: DataFrame) -> DataFrame:
    """Per description: first sale date and total quantity."""
    return (report_lines(lines).groupBy("description")
            .agg(F.min("date").alias("first_sale"), F.sum("quantity").alias("total_quantity")))


def volume_extremes(lines: DataFrame) -> DataFrame:
    """Lowest- and highest-volume descriptions; ties to the smaller description."""
    volumes = launch_vs_volume(lines)
    low = F.min(F.struct(F.col("total_quantity"), F.col("description")))
    high = F.min(F.struct((-F.col("total_quantity")).alias("neg"), F.col("description")))
    ends = volumes.agg(low.alias("low"), high.alias("high"))
    return ends.select(F.inline(F.array(
        F.struct(F.lit("lowest").alias("kind"), F.col("low.description").alias("description"),
                 F.col("low.total_quantity").alias("total_quantity")),
        F.struct(F.lit("highest").alias("kind"), F.col("high.description").alias("description"),
                 (-F.col("high.neg")).alias("total_quantity"))))).where(F.col("description").isNotNull())


def code_for_description(lines: DataFrame) -> DataFrame:
    """Per description: the code on its lowest line_id."""
    return (report_lines(lines).groupBy("description")
            .agg(F.min_by("stock_code", "line_id").alias("stock_code")))


def daily_total(panel: DataFrame) -> DataFrame:
    """Panel quantity per date over all products."""
    return panel.groupBy("date").agg(F.sum("quantity").alias("quantity"))


def footfall_correlation(sparse: DataFrame, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily people count and quantity per code."""
    both = F.col("avg_people_count").isNotNull() & F.col("quantity").isNotNull()
    x = F.when(both, F.col("avg_people_count"))
    y = F.when(both, F.col("quantity"))
    stats = sparse.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp(x, y).alias("cov"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    return (stats.where(F.col("n_days") >= min_days)
            .select("stock_code", "n_days",
                    F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")).alias("correlation")))


def sales_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Report lines per weekday and hour: lines, units, revenue and mean people count."""
    return (report_lines(lines).groupBy("day_name", "hour")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum("revenue").alias("revenue"), F.avg("people_count").alias("mean_people")))
