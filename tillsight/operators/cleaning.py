"""Cleaning profiles for sales lines.

Each downstream job reads the lines under one of a few explicit rules: which
rows count, how missing numbers are treated and whether text is trimmed.
Copies of a line (same ``line_id``) always count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_present, strip_edges, utc_date, zero_if_missing
from ..sources.tables import once_per

REQUIRED_SALES_COLUMNS = ("StockCode", "Description", "Quantity", "InvoiceDate", "People_Count", "Time_Spent")

REPORT_COLUMNS = ["line_id", "invoice", "invoice_ts", "stock_code", "description", "quantity",
                  "price", "people_count", "time_spent"]


def unique_lines(lines: DataFrame, columns: list[str] | None = None,
                 where=None) -> DataFrame:
    """One copy per ``line_id``, projected (and filtered) before the shuffle."""
    if where is not None:
        lines = lines.where(where)
    return once_per(lines, "line_id", columns)


def dated_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lines with a readable invoice time."""
    return unique_lines(lines, columns, F.col("invoice_ts").isNotNull())


def report_lines(lines: DataFrame) -> DataFrame:
    """Complete, positive, described lines with calendar columns and revenue."""
    keep = (F.col("invoice_ts").isNotNull()
            & is_present("quantity") & F.col("price").isNotNull()
            & is_present("people_count") & is_present("time_spent")
            & (F.col("quantity") > 0) & F.col("description").isNotNull())
    clean = unique_lines(lines, REPORT_COLUMNS, keep)
    return clean.select(
        *REPORT_COLUMNS,
        utc_date("invoice_ts").alias("date"),
        F.hour("invoice_ts").alias("hour"),
        F.date_format("invoice_ts", "EEEE").alias("day_name"),
        F.weekofyear("invoice_ts").alias("iso_week"),
        F.year("invoice_ts").alias("year"),
        (F.col("quantity") * F.col("price").cast("double")).alias("revenue"),
    )


def priced_lines(lines: DataFrame) -> DataFrame:
    """Dated lines with quantity > 0 and price > 0 (the hourly model's input)."""
    keep = (F.col("invoice_ts").isNotNull() & (F.col("quantity") > 0) & ~F.isnan("quantity")
            & (F.col("price") > 0))
    return unique_lines(lines, ["stock_code", "invoice_ts", "quantity"], keep)


def net_quantity_lines(lines: DataFrame, trim_codes: bool = False) -> DataFrame:
    """Dated lines with missing quantities as 0: code, line_id, invoice_ts, quantity."""
    base = dated_lines(lines, ["stock_code", "invoice_ts", "quantity", "description"])
    code = strip_edges("stock_code") if trim_codes else F.col("stock_code")
    return base.select("line_id", code.alias("stock_code"), "invoice_ts",
                       zero_if_missing("quantity").alias("quantity"), "description")
