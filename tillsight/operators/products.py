"""Products as the tills know them: one clean record each, days without sales, and returns traced to their sales."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_present, strip_edges, utc_date
from .cleaning import unique_lines
from .series import build_daily_panel

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
USUAL_DAYS = 31
LEAST_UNITS = 1e-9


def _upper(text: Column) -> Column:
    """Upper case for a-z only; other letters stay."""
    return F.translate(text, _LETTERS, _LETTERS.upper())


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """Per code the most frequent value of a column, the smaller text of equally frequent ones."""
    counts = rows.where(F.col(column).isNotNull()).groupBy("stock_code", column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("stock_code").agg(F.min_by(column, F.struct(-F.col("n"), column)).alias(column))


def clean_code(code: Column | str) -> Column:
    return _upper(strip_edges(code))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One record per product, whatever case and edge white space its code was typed with.

    Description, prices and selling period come from lines that sold something,
    the category from all lines.
    """
    clean = unique_lines(lines, ["stock_code", "description", "category", "price", "invoice_ts", "quantity"])
    text = F.trim(F.regexp_replace("description", "[ \\t\\r\\n]+", " "))
    clean = clean.select("line_id", clean_code("stock_code").alias("stock_code"), F.col("stock_code").alias("spelling"), "category", "price",
                         "invoice_ts", F.when(text != "", _upper(text)).alias("description"),
                         F.coalesce(is_present("quantity") & (F.col("quantity") > 0), F.lit(False)).alias("sale"))
    dated = F.col("sale") & F.col("invoice_ts").isNotNull()
    priced = dated & (F.col("price") > 0)
    day = F.when(dated, utc_date("invoice_ts"))
    records = clean.groupBy("stock_code").agg(
        F.max_by("price", F.when(priced, F.struct("invoice_ts", "line_id"))).alias("price"), F.min(day).alias("first_sale"),
        F.max(day).alias("last_sale"), F.count_distinct("spelling").alias("code_spellings"))
    return (records.join(_most_frequent(clean.where("sale"), "description"), "stock_code", "left")
            .join(_most_frequent(clean, "category"), "stock_code", "left")
            .select("stock_code", "description", "category", "price", "first_sale", "last_sale", "code_spellings"))


def stockout_runs(lines: DataFrame) -> DataFrame:
    """Every run of days on which a product sold nothing, up to the last day of all sales, and the units it probably missed.

    The usual daily quantity is the mean of the 31 days before a run. Many
    selling days among them point to an empty shelf, few to a slow product.
    """
    last = lines.select(F.max(utc_date("invoice_ts"))).scalar()
    panel = build_daily_panel(lines).select("stock_code", "date", "quantity")
    after = panel.groupBy("stock_code").agg(F.max("date").alias("date")).where(F.col("date") < last).select(
        "stock_code", F.explode(F.sequence(F.date_add("date", 1), last)).alias("date"), F.lit(0.0).alias("quantity"))
    by_day = Window.partitionBy("stock_code").orderBy("date")
    before = by_day.rowsBetween(-USUAL_DAYS, -1)
    empty = F.col("quantity") <= 0
    days = panel.unionByName(after).select(
        "stock_code", "date", empty.alias("empty"), F.avg("quantity").over(before).alias("usual_daily"),
        F.count_if(F.col("quantity") > 0).over(before).alias("selling_days"), F.count_if(~empty).over(by_day).alias("run"))
    runs = days.where("empty").groupBy("stock_code", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.min_by(F.struct("selling_days", "usual_daily"), "date").alias("b"))
    return runs.select("stock_code", "first_day", "last_day", "days", (F.col("last_day") == last).alias("ongoing"), "b.selling_days",
                       "b.usual_daily", F.when(F.col("b.usual_daily").isNotNull(), F.greatest(F.lit(0.0), F.col("days") * F.col("b.usual_daily")))
                       .alias("missed_units"))


_PARTS = "return_line_id long, part int, stock_code string, sale_line_id long, sale_ts timestamp, units double"


def _served(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in order of customer, product and time: returns take units from the latest sales that have some left."""
    current, open_sales = None, []
    for batch in batches:
        found = []
        for customer, code, ts, line, quantity in zip(*(batch.column(c).to_pylist() for c in ("customer", "stock_code", "invoice_ts", "line_id", "quantity"))):
            if (customer, code) != current:
                current, open_sales = (customer, code), []
            if quantity > 0:
                open_sales.append([line, ts, quantity])
                continue
            wanted, part = -quantity, 1
            while open_sales and wanted > LEAST_UNITS:
                sale = open_sales[-1]
                units = min(wanted, sale[2])
                found.append((line, part, code, sale[0], sale[1], units))
                wanted, part, sale[2] = wanted - units, part + 1, sale[2] - units
                if sale[2] <= LEAST_UNITS:
                    open_sales.pop()
            if wanted > LEAST_UNITS:
                found.append((line, part, code, None, None, wanted))
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.float64()]
        columns = zip(*found) if found else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in _PARTS.split(", ")])


def match_returns(lines: DataFrame) -> DataFrame:
    """The sales that each returned unit came from: of the same customer and product, the latest before the return.

    Lines pass by in order of time with only the sales that have units left in
    mind, and only for customers who returned the product. Units that no sale
    covers have no sale; so have returns of unknown customers or times.
    """
    clean = unique_lines(lines, ["customer_id", "stock_code", "invoice_ts", "quantity"], is_present("quantity") & (F.col("quantity") != 0)).select(
        F.regexp_replace("customer_id", r"\.0$", "").alias("customer"), strip_edges("stock_code").alias("stock_code"), "invoice_ts", "line_id", "quantity")
    known = F.col("customer").isNotNull() & F.col("invoice_ts").isNotNull() & F.col("stock_code").isNotNull()
    key = ["customer", "stock_code"]
    wanted = clean.where(known & (F.col("quantity") < 0)).select(*key).distinct()
    # Of lines at one moment returns come first, as a sale must be earlier than its return.
    ordered = clean.where(known).join(wanted, key, "left_semi").repartition(*key).sortWithinPartitions(
        *key, "invoice_ts", F.col("quantity") > 0, "line_id")
    lost = clean.where(~known & (F.col("quantity") < 0)).select(
        F.col("line_id").alias("return_line_id"), F.lit(1).alias("part"), "stock_code", F.lit(None).cast("long").alias("sale_line_id"),
        F.lit(None).cast("timestamp").alias("sale_ts"), (-F.col("quantity")).alias("units"))
    found = ordered.mapInArrow(_served, _PARTS).unionByName(lost)
    return found.select("return_line_id", "part", "stock_code", "sale_line_id", utc_date("sale_ts").alias("sale_date"), "units")
