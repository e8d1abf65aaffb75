"""Plain-file sources: the tag map round trip, a missing map, and a quoted sales export."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.sources import sales_feed
from tillsight.sources.tables import read_table


def test_sales_from_csv_text(spark):
    # Two made-up files: one with a quoted comma and a blank line, one without its quantity.
    head = "InvoiceDate,StockCode,Description,Quantity,People_Count,Time_Spent,Invoice,Price,CustomerID,Country"
    texts = [("a.csv", f'{head}\r\n2024-01-02 10:00:00,123,"MUG, BLUE",2,4,60,I1,1.5,7,UK\r\n\r\n'),
             ("b.csv", "InvoiceDate,StockCode\n2024-01-02 10:00:00,123")]
    rows = sales_feed.parse_sales_feed(sales_feed.lines_of_texts(spark.createDataFrame(texts, "file_name string, text string"))).collect()
    assert sorted((r.file_name, r.line_no, r.description, r.quantity, r.reason is None) for r in rows) == [
        ("a.csv", 2, "MUG, BLUE", 2.0, True), ("b.csv", 2, None, None, False)]


def test_large_files_are_read_in_pieces(spark, tmp_path):
    path = tmp_path / "frames.parquet"
    noise = pa.table({"frame_id": np.random.default_rng(1).integers(0, 1 << 62, size=5_000_000)})  # made up, 40 MB
    pq.write_table(noise, path, row_group_size=500_000)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "frames").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
