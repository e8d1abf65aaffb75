"""RFID tags: reader lines to scan events, the effective tag map, lookups,
assignment of new tags to unmapped best sellers, coverage and debouncing.

The same expressions serve batch and streaming reads of the reader lines.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_edges, utc_date, zero_if_missing
from ..sources.tables import once_per
from .cleaning import dated_lines
from .ranking import numbered

SCAN_PREFIX = "RFID_UID:"
NOT_MAPPED = "Not Mapped"


def scan_events(scan_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Reader lines that carry a tag UID: ``scan_id, store_id, reader_id, ts, rfid_uid``.

    A line counts when, after edge white space is removed, it starts with
    ``RFID_UID:`` exactly; the UID is the trimmed rest, case and inner spacing kept.
    """
    text = strip_edges("line")
    events = (scan_lines
              .select("scan_id", "store_id", "reader_id", "ts", text.alias("_text"))
              .where(F.col("_text").startswith(SCAN_PREFIX))
              .select("scan_id", "store_id", "reader_id", "ts",
                      strip_edges(F.substring("_text", len(SCAN_PREFIX) + 1, 1 << 30)).alias("rfid_uid"))
              .where(F.length("rfid_uid") > 0))
    return once_per(events, "scan_id") if dedupe else events


def latest_tag_map(tag_map: DataFrame) -> DataFrame:
    """One entry per exact UID; the lowest entry_no wins."""
    first = F.min_by(F.struct("stock_code", "description", "entry_no"), "entry_no")
    return (tag_map.groupBy("rfid_uid").agg(first.alias("e"))
            .select("rfid_uid", "e.stock_code", "e.description", "e.entry_no"))


def resolve_tags(events: DataFrame, effective_map: DataFrame) -> DataFrame:
    """Attach each scan to its mapped product; unknown tags read 'Not Mapped'.

    Works for a streaming ``events`` with a static map (stream-static join).
    """
    m = effective_map.select("rfid_uid", "stock_code", "description", F.lit(True).alias("mapped"))
    joined = events.join(m, "rfid_uid", "left")
    return joined.select(
        *[c for c in events.columns],
        "stock_code",
        F.when(F.col("mapped").isNull(), F.lit(NOT_MAPPED)).otherwise(F.col("description")).alias("description"),
        F.coalesce("mapped", F.lit(False)).alias("mapped"))


def mapped_codes(tag_map: DataFrame) -> DataFrame:
    """Distinct trimmed product codes that carry a tag."""
    return tag_map.select(strip_edges("stock_code").alias("stock_code")).where(
        F.col("stock_code").isNotNull()).distinct()


def unmapped_products(lines: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Trimmed codes that were sold but carry no tag (EXCEPT DISTINCT)."""
    sold = lines.select(strip_edges("stock_code").alias("stock_code")).where(F.col("stock_code").isNotNull())
    return sold.subtract(mapped_codes(tag_map))


def tag_coverage(lines: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Map rows, distinct mapped products and sold products without a tag."""
    unmapped = unmapped_products(lines, tag_map).select(F.count(F.lit(1))).scalar()
    mapped = tag_map.agg(F.count(F.lit(1)).alias("map_rows"),
                         F.count_distinct(strip_edges("stock_code")).alias("mapped_products"))
    return mapped.select("map_rows", "mapped_products", unmapped.alias("unmapped_products"))


def unmapped_candidates(lines: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Sold, untagged trimmed codes with net quantity and first description."""
    clean = dated_lines(lines, ["stock_code", "description", "quantity"])
    per_code = (clean.select(strip_edges("stock_code").alias("stock_code"), "line_id",
                             strip_edges("description").alias("description"),
                             zero_if_missing("quantity").alias("quantity"))
                .where(F.col("stock_code").isNotNull())
                .groupBy("stock_code")
                .agg(F.sum("quantity").alias("net_quantity"),
                     F.min_by("description", "line_id").alias("description")))
    return (per_code.join(mapped_codes(tag_map), "stock_code", "left_anti")
            .select("stock_code", F.coalesce("description", F.lit("Unknown")).alias("description"),
                    "net_quantity"))


def best_unmapped_product(lines: DataFrame, tag_map: DataFrame) -> DataFrame:
    """The untagged code with the highest net quantity (ties to the smaller code)."""
    return (unmapped_candidates(lines, tag_map)
            .orderBy(*best_sellers_first()).limit(1))


def new_tags(events: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Scanned UIDs absent from the map (exact), with their first scan_id."""
    firsts = events.groupBy("rfid_uid").agg(F.min("scan_id").alias("first_scan_id"))
    return firsts.join(tag_map.select("rfid_uid").distinct(), "rfid_uid", "left_anti")


def best_sellers_first() -> list[Column]:
    return [F.col("net_quantity").desc(), F.col("stock_code")]


def in_order_of_arrival() -> list[Column]:
    return [F.col("first_scan_id"), F.col("rfid_uid")]


def pair_tags(tags: DataFrame, candidates: DataFrame) -> DataFrame:
    """Give the k-th new tag (by first scan) the k-th best product; tags beyond the products get none.

    Both rankings are split into ranges, so neither needs a task that sees all rows.
    """
    ranked = numbered(candidates.select("stock_code", "description", "net_quantity"), best_sellers_first(), "rank")
    return numbered(tags, in_order_of_arrival(), "rank").join(ranked, "rank", "left").select(
        "rfid_uid", "rank", "first_scan_id", "stock_code", "description")


def assign_new_tags(events: DataFrame, tag_map: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair the tags that the map lacks with the best-selling products that have no tag."""
    return pair_tags(new_tags(events, tag_map), unmapped_candidates(lines, tag_map))


def _last_kept(times: np.ndarray, gap: int) -> np.ndarray:
    """For each event the last one kept after it, if it is kept itself."""
    after = np.searchsorted(times, times + gap)
    last = np.where(after < len(times), after, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    return times[last]


def debounce(events: DataFrame, key: str, gap_seconds: float, order: list[str], bucket_seconds: int = 600) -> DataFrame:
    """Keep an event only if it comes ``gap_seconds`` after the last *kept* event of its key.

    ``order`` names the time column first. A key's events are split into buckets
    of time. Which events of a bucket are kept depends only on the last one kept
    before it, and only through the bucket's first ``gap_seconds``. So each
    bucket is first summed up by what it would hand on in each case; these short
    summaries are joined in order of time, and then every bucket can be decided
    by itself. Returns the input rows that are kept.
    """
    gap, bucket = int(round(gap_seconds * 1_000_000)), bucket_seconds * 1_000_000
    kind = events.schema[key].dataType.simpleString()
    timed = events.withColumn("_t", F.unix_micros(order[0])).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))

    def sum_up(part: pa.Table) -> pa.Table:
        times = np.sort(part["_t"].to_numpy())
        first = times[:np.searchsorted(times, times[0] + gap) + 1]
        last = _last_kept(times, gap)[:len(first)]
        steps = np.flatnonzero(np.append(last[1:] != last[:-1], True))
        row = [part[key][:1].combine_chunks(), part["_b"][:1].combine_chunks(), [first[steps]], [last[steps]]]
        kinds = [row[0].type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table([pa.array(v, k) for v, k in zip(row, kinds)], names=[key, "_b", "starts", "lasts"])

    def hand_on(buckets: pa.Table) -> pa.Table:
        buckets, kept, before = buckets.sort_by("_b"), None, []
        for starts, lasts in zip(buckets["starts"].to_pylist(), buckets["lasts"].to_pylist()):
            before.append(kept)
            at = 0 if kept is None else bisect_left(starts, kept + gap)
            kept = lasts[at] if at < len(lasts) else kept
        return buckets.select([key, "_b"]).append_column("before", pa.array(before, pa.int64()))

    def keep(part: pa.Table, carried: pa.Table) -> pa.Table:
        part = part.sort_by([("_t", "ascending"), *((c, "ascending") for c in order[1:])])
        times, before, kept = part["_t"].to_numpy(), carried["before"][0].as_py(), []
        at = 0 if before is None else int(np.searchsorted(times, before + gap))
        while at < len(times):
            kept.append(at)
            at = int(np.searchsorted(times, times[at] + gap))
        return part.drop_columns(["_t", "_b"]).take(pa.array(kept, pa.int64()))

    summaries = (timed.select(key, "_b", "_t").groupBy(key, "_b")
                 .applyInArrow(sum_up, f"{key} {kind}, _b long, starts array<long>, lasts array<long>"))
    carried = summaries.groupBy(key).applyInArrow(hand_on, f"{key} {kind}, _b long, before long")
    return timed.groupBy(key, "_b").cogroup(carried.groupBy(key, "_b")).applyInArrow(keep, events.schema)


def debounce_scans(events: DataFrame, lockout_seconds: float = 1.0) -> DataFrame:
    """Per reader: after a kept scan, nothing is reported for one second, whatever the tag."""
    kept = debounce(events.select("scan_id", "reader_id", "ts", "rfid_uid"), "reader_id",
                    lockout_seconds, ["ts", "scan_id"])
    return kept.select("scan_id", "reader_id", "ts", "rfid_uid")


def daily_distinct_tags(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tags per shop and UTC day (HyperLogLog++, fixed memory)."""
    return (events.groupBy("store_id", utc_date("ts").alias("date"))
            .agg(F.approx_count_distinct("rfid_uid", rsd).alias("distinct_tags")))
