"""Landed sales CSV files, kept one row per physical line: parse, check, ingest.

Every step is a column expression or an equi-join keyed by file and line
number, so a file holding most of the lines still spreads over many tasks.
Per-file facts (encoding, header) are reduced to one small row per file first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import strip_edges

# Column names of the shop export and the ones every file must carry.
REQUIRED_COLUMNS = ["StockCode", "Description", "Quantity", "InvoiceDate", "People_Count", "Time_Spent"]
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy H:mm"]
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decoded_lines(feed: DataFrame) -> DataFrame:
    """Decode each file as UTF-8 when every line is valid UTF-8, else ISO-8859-1; drop one trailing CR.

    Returns ``file_name, line_no, line (bytes), text``.
    """
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    per_file = feed.groupBy("file_name").agg(F.bool_and(valid).alias("utf8"))
    joined = feed.join(per_file, "file_name")
    text = F.when(F.col("utf8"), F.decode("line", "UTF-8")).otherwise(F.decode("line", "ISO-8859-1"))
    return joined.select("file_name", "line_no", "line", F.regexp_replace(text, "\r$", "").alias("text"))


# A field and the comma before it. A field that starts with a quote runs to the closing quote, doubled ones aside.
# Nothing is tried twice, so the time grows with the length of the line only.
FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?+|[^,]*+)'
QUOTED = r'^"((?:[^"]++|"")*+)"?'


def split_fields(text) -> F.Column:
    """CSV fields of a line, unquoted: quoted fields may hold commas and doubled quotes."""
    def unquote(x):
        return F.when(x.startswith('"'), F.replace(F.regexp_replace(x, QUOTED, "$1"), F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1), unquote)


def field_count(fields) -> F.Column:
    return F.size(fields)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (trimmed) and field count, from line 1."""
    head = lines.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("_f"))
    names = F.transform("_f", lambda x: strip_edges(x))
    return head.select("file_name", names.alias("names")).select("file_name", "names",
                                                                  F.size("names").alias("n_fields"))


def required_columns_check(feed: DataFrame) -> DataFrame:
    """Per file: which required columns its header lacks, in the required order."""
    h = headers(decoded_lines(feed))
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(req, lambda c: ~F.array_contains(F.col("names"), c))
    files = feed.select("file_name").distinct()
    return (files.join(h, "file_name", "left")
            .select("file_name", F.coalesce(missing, req).alias("missing"))
            .select("file_name", (F.size("missing") == 0).alias("ok"), "missing"))


def _body(feed: DataFrame) -> DataFrame:
    """Non-header, non-blank lines with fields, joined to their file's header."""
    lines = decoded_lines(feed)
    h = headers(lines)
    body = (lines.where((F.col("line_no") > 1) & (F.trim("text") != ""))
            .withColumn("fields", split_fields(F.col("text"))))
    return body.join(h, "file_name", "left").withColumn("n_line_fields", field_count(F.col("fields")))


def read_sales_tolerant(feed: DataFrame) -> DataFrame:
    """Lines with at most as many fields as the header, padded with NULL to the header's width."""
    body = _body(feed).where(F.col("n_line_fields") <= F.col("n_fields"))
    padded = F.transform(F.sequence(F.lit(1), F.col("n_fields")), lambda i: F.try_element_at("fields", i))
    return body.select("file_name", "line_no", padded.alias("fields"))


def _pick(name: str) -> F.Column:
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _text(c: F.Column) -> F.Column:
    t = strip_edges(c)
    return F.when(t != "", t)


def _number(c: F.Column, type_: str = "double") -> F.Column:
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(type_))


def _timestamp(c: F.Column) -> F.Column:
    t = F.trim(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])


def lines_of_texts(files: DataFrame) -> DataFrame:
    """Whole CSV texts (``file_name, text``) as the numbered lines that ``parse_sales_feed`` reads."""
    return files.select("file_name", F.posexplode(F.split("text", "\n")).alias("_at", "_line")).where(F.col("_line") != "").select(
        "file_name", (F.col("_at") + 1).cast("long").alias("line_no"), F.encode("_line", "UTF-8").alias("line"))


def parse_sales_feed(feed: DataFrame) -> DataFrame:
    """Every body line with its typed values and a rejection ``reason`` (NULL when accepted)."""
    body = _body(feed)
    prev = feed.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev"))
    body = body.join(prev, ["file_name", "line_no"], "left")
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                       lambda c: ~F.array_contains(F.col("names"), c))
    ts = _timestamp(_pick("InvoiceDate"))
    reason = (F.when(F.col("names").isNull() | (F.size(missing) > 0),
                     F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")))
              .when(F.col("n_line_fields") > F.col("n_fields"), F.lit("too many fields"))
              .when(ts.isNull(), F.lit("unreadable invoice time")))
    return body.select(
        "file_name", "line_no", "line",
        F.coalesce(F.col("_prev") == F.col("line"), F.lit(False)).alias("repeat"),
        reason.alias("reason"),
        _text(_pick("Invoice")).alias("invoice"),
        ts.alias("invoice_ts"),
        _text(_pick("StockCode")).alias("stock_code"),
        _text(_pick("Description")).alias("description"),
        _number(_pick("Quantity")).alias("quantity"),
        _number(_pick("Price"), "decimal(18,4)").alias("price"),
        _number(_pick("People_Count")).alias("people_count"),
        _number(_pick("Time_Spent")).alias("time_spent"),
        _text(F.coalesce(_pick("Customer ID"), _pick("CustomerID"))).alias("customer_id"),
        _text(_pick("Country")).alias("country"),
    )


SALES_COLUMNS = ["file_name", "line_no", "invoice", "invoice_ts", "stock_code", "description", "quantity", "price",
                 "people_count", "time_spent", "customer_id", "country"]


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull() & ~F.col("repeat")).select(*SALES_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull() & ~F.col("repeat")).select("file_name", "line_no", "line",
                                                                                "reason")
