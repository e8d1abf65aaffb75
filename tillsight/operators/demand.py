"""Per-product boosted-tree demand models as grouped Spark jobs.

Every product (and every few folds of its backtest) is an independent group of
daily rows (never raw lines). A Python worker takes a few groups at a time and
grows their models side by side, each as if it were alone. Rows are sorted
inside the group and the seed is fixed, so results do not depend on how Spark
partitions the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import round_half_even, utc_date
from ..session import for_fits
from . import boosting
from .features import FEATURES, MEASURE_LAGS, folded_rows, lag_features

MODEL_COLUMNS = ("base_score double, max_depth int, feature array<int>, threshold array<double>, "
                 "value array<double>, importance array<double>")
MODEL_SCHEMA = f"stock_code string, status string, n_rows int, {MODEL_COLUMNS}"
MIN_PANEL_DAYS = 15
MIN_BACKTEST_ROWS = 45
SIDE_BY_SIDE = 30  # models grown at the same time in one task


def _model_row(code: str, status: str, n_rows: int, forest: boosting.Forest | None) -> dict:
    if forest is None:
        return dict(stock_code=code, status=status, n_rows=n_rows, base_score=None, max_depth=None,
                    feature=None, threshold=None, value=None, importance=None)
    return dict(stock_code=code, status=status, n_rows=n_rows, base_score=forest.base_score,
                max_depth=forest.max_depth, feature=forest.feature.tolist(), threshold=forest.threshold.tolist(),
                value=forest.value.tolist(), importance=forest.importance.tolist())


def forest_of(row) -> boosting.Forest:
    return boosting.Forest(float(row["base_score"]), int(row["max_depth"]), np.asarray(row["feature"], np.int32),
                           np.asarray(row["threshold"], float), np.asarray(row["value"], float),
                           np.asarray(row["importance"], float))


def _fit_each(data, preset):
    """One model for each ``(X, y)``, grown side by side; None without rows or where a number is missing."""
    usable = [i for i, (X, y) in enumerate(data) if len(y) and np.all(np.isfinite(X)) and np.all(np.isfinite(y))]
    models = [None] * len(data)
    for i, forest in zip(usable, boosting.fit_many([data[i] for i in usable], **boosting.PRESETS[preset]) if usable else []):
        models[i] = forest
    return models


def _complete_groups(batches: Iterator[pd.DataFrame], keys: list[str], together: int) -> Iterator[list[pd.DataFrame]]:
    """Lists of up to ``together`` groups, each with all its rows, from rows that arrive in order of the keys."""
    found, last = [], []
    for batch in batches:
        if len(batch):
            *ended, last_rows = [g for _, g in pd.concat([*last, batch]).groupby(keys, sort=False, dropna=False)]
            found, last = found + ended, [last_rows]  # the last group may go on in the next batch
            while len(found) >= together:
                yield found[:together]
                found = found[together:]
    if found or last:
        yield found + last


def fit_groups(df: DataFrame, keys: list[str], run: Callable[[list[pd.DataFrame]], pd.DataFrame], schema: str, together: int) -> DataFrame:
    """The rows that ``run`` returns for the groups of ``df``, of which it gets up to ``together`` at a time."""
    def run_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(run, _complete_groups(batches, keys, together))

    return for_fits(df, *keys).sortWithinPartitions(*keys).mapInPandas(run_all, schema)


def _examples(rows: pd.DataFrame, inputs: list[str] = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    return rows[inputs].to_numpy(float), rows["quantity"].to_numpy(float)


def train_demand_models(rows: DataFrame, preset: str = "monitor", min_rows: int = MIN_PANEL_DAYS - 3) -> DataFrame:
    """One fitted model per product from its lag rows (the model table)."""
    def fit(products: list[pd.DataFrame]) -> pd.DataFrame:
        models = _fit_each([_examples(p.sort_values("date") if len(p) >= min_rows else p[:0]) for p in products], preset)
        return pd.DataFrame([_model_row(p["stock_code"].iloc[0], "short" if len(p) < min_rows else "ok" if forest else "failed", len(p), forest)
                             for p, forest in zip(products, models)])

    return fit_groups(rows.select("stock_code", "date", "quantity", *FEATURES), ["stock_code"], fit, MODEL_SCHEMA, SIDE_BY_SIDE)


def next_day_need(panel: DataFrame, next_rows: DataFrame, preset: str = "monitor") -> DataFrame:
    """Tomorrow's unit need per panel product: max(0, round-half-even(prediction)).

    Training rows and the next-step row travel in one group per product, so
    the fit and the score happen in the same task. Products with fewer than
    15 panel days get status 'short'.
    """
    train = lag_features(panel).select("stock_code", "date", "quantity", *FEATURES, F.lit(False).alias("score"))
    score = next_rows.select("stock_code", "date", F.lit(None).cast("double").alias("quantity"), *FEATURES,
                             F.lit(True).alias("score"))

    def fit_score(products: list[pd.DataFrame]) -> pd.DataFrame:
        parts = [(p[~p["score"]].sort_values("date"), p[p["score"]]) for p in products]
        short = [len(known) < MIN_PANEL_DAYS - 3 or len(asked) == 0 for known, asked in parts]
        models = _fit_each([_examples(known[:0] if few else known) for (known, _), few in zip(parts, short)], preset)
        return pd.DataFrame({
            "stock_code": [p["stock_code"].iloc[0] for p in products],
            "prediction": [float(boosting.predict(forest, asked[FEATURES].to_numpy(float))[0]) if forest else None
                           for (_, asked), forest in zip(parts, models)],
            "status": ["short" if few else "ok" if forest else "failed" for few, forest in zip(short, models)]})

    scored = fit_groups(train.unionByName(score), ["stock_code"], fit_score, "stock_code string, prediction double, status string", SIDE_BY_SIDE)
    days = panel.groupBy("stock_code").agg(F.date_add(F.max("date"), 1).alias("date"))
    return (days.join(scored, "stock_code", "left")
            .select("stock_code", "date",
                    F.when(F.col("status") == "ok",
                           F.greatest(F.lit(0), round_half_even("prediction").cast("bigint"))).alias("need"),
                    F.coalesce("status", F.lit("short")).alias("status")))


def need_steps(next_rows: DataFrame, models: DataFrame, feature: str = "people_lag_1") -> DataFrame:
    """Tomorrow's unit need of each product as a step function of one feature, the others being known.

    Trees only compare a feature with thresholds, so between two neighbouring
    thresholds the need is constant. Returns ``stock_code, starts, needs``:
    from ``starts[i]`` on, and below the next start, the need is ``needs[i]``.
    See ``need_at``.
    """
    at = FEATURES.index(feature)

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for row in pdf.to_dict("records"):
                forest = forest_of(row)
                starts = np.concatenate([[-np.inf], np.unique(forest.threshold[forest.feature == at])])
                X = np.tile([float(row[f]) for f in FEATURES], (len(starts), 1))
                X[:, at] = starts
                needs = np.maximum(0, np.round(boosting.predict(forest, X))).astype(int)
                kept = np.append(True, needs[1:] != needs[:-1])
                found.append((row["stock_code"], starts[kept].tolist(), needs[kept].tolist()))
            yield pd.DataFrame(found, columns=["stock_code", "starts", "needs"])

    fitted = models.where(F.col("status") == "ok").drop("n_rows", "status")
    return for_fits(next_rows.join(fitted, "stock_code"), "stock_code").mapInPandas(
        steps, "stock_code string, starts array<double>, needs array<bigint>")


def need_at(value: Column) -> Column:
    """The need where the feature of ``need_steps`` has this value; NULL for an unknown value or product."""
    return F.get("needs", F.size(F.filter("starts", lambda start: start <= value)) - 1)


def walk_forward_backtest(rows: DataFrame, folds: int = 30, min_rows: int = 45, preset: str = "monitor",
                          together: int = 5, inputs: list[str] = FEATURES) -> DataFrame:
    """Predict each of a product's last ``folds`` rows by a model refitted on all rows before it (clamped, rounded).

    ``rows`` are lag rows, of which models see the columns ``inputs``. A product's rows go to a task once for every
    ``together`` folds, so a product with a long history still uses several tasks.
    Returns ``stock_code, fold, date, actual, predicted, importance``.
    """
    columns = ["stock_code", "fold", "date", "actual", "predicted", "importance"]

    def run_folds(groups: list[pd.DataFrame]) -> pd.DataFrame:
        tests, found = [], []
        for pdf in groups:
            pdf = pdf.sort_values("_rn")
            (X, y), group, n = _examples(pdf, inputs), int(pdf["_group"].iloc[0]), int(pdf["_n"].iloc[0])
            tests += [(pdf, X, y, fold, n - folds + fold) for fold in range(group * together, min(folds, (group + 1) * together))]
        for (pdf, X, y, fold, test), forest in zip(tests, _fit_each([(X[:test], y[:test]) for _, X, y, _, test in tests], preset)):
            if forest is not None:
                p = float(boosting.predict(forest, X[test:test + 1])[0])
                found.append((pdf["stock_code"].iloc[0], fold, pdf["date"].iloc[test], float(y[test]), max(0, int(np.round(p))),
                              forest.importance.tolist()))
        return pd.DataFrame(found, columns=columns)

    spread = folded_rows(rows.select("stock_code", "date", "quantity", *inputs), folds, min_rows, together)
    needed = spread.where(F.col("_rn") <= F.col("_n") - folds + (F.col("_group") + 1) * together)
    return fit_groups(needed, ["stock_code", "_group"], run_folds, "stock_code string, fold int, date date, actual double, predicted bigint, "
                       "importance array<double>", max(1, SIDE_BY_SIDE // together))


def footfall_uplift(with_footfall: DataFrame, sales_only: DataFrame) -> DataFrame:
    """By how many percent footfall and dwell history lower each product's mean forecast error; negative where they raise it."""
    plain, full = (backtest_metrics(p).select("stock_code", F.col("mae").alias(name))
                   for p, name in ((sales_only, "mae_sales_only"), (with_footfall, "mae_with_footfall")))
    better = F.when(F.col("mae_sales_only") != 0, 100 * (F.col("mae_sales_only") - F.col("mae_with_footfall")) / F.col("mae_sales_only"))
    return plain.join(full, "stock_code").select("*", better.alias("uplift_pct"))


def live_need_backtest(rows: DataFrame, scanned: DataFrame, min_rows: int = MIN_PANEL_DAYS - 3, preset: str = "monitor",
                       together: int = 5) -> DataFrame:
    """What the live forecast would have said on past days, with the live dwell and without, against what sold.

    ``rows`` are lag rows; ``scanned`` holds ``stock_code, date, scans,
    live_dwell`` with the day after the scans as ``date``. Each forecast comes
    from a model fitted on the earlier rows, ``min_rows`` at least.
    """
    by_code = Window.partitionBy("stock_code").orderBy("date")
    numbered = rows.select("stock_code", "date", "quantity", *FEATURES, F.row_number().over(by_code).alias("_rn"))
    tests = numbered.where(F.col("_rn") > min_rows).join(scanned, ["stock_code", "date"]).select(
        "stock_code", "_rn", "scans", "live_dwell", F.floor((F.row_number().over(by_code) - 1) / together).cast("int").alias("_own"))
    groups = tests.groupBy("stock_code", F.col("_own").alias("_group")).agg(F.max("_rn").alias("_upto"))
    spread = numbered.join(tests, ["stock_code", "_rn"], "left").join(groups, "stock_code").where("_rn <= _upto").drop("_upto")
    columns = ["stock_code", "date", "scans", "people_lag_1", "live_dwell", "need_plain", "need_live", "actual"]

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        tests, found = [], []
        for pdf in groups:
            pdf = pdf.sort_values("_rn")
            X, y = _examples(pdf)
            tests += [(pdf.iloc[at], X, y, at) for at in np.flatnonzero(pdf["_own"] == pdf["_group"])]
        for (row, X, y, at), forest in zip(tests, _fit_each([(X[:at], y[:at]) for _, X, y, at in tests], preset)):
            both = np.tile(X[at], (2, 1))
            both[1, FEATURES.index("people_lag_1")] = row["live_dwell"]
            needs = [None, None] if forest is None else [max(0, int(p)) for p in np.round(boosting.predict(forest, both))]
            found.append((row["stock_code"], row["date"], int(row["scans"]), row["people_lag_1"], row["live_dwell"], *needs, y[at]))
        return pd.DataFrame(found, columns=columns)

    return fit_groups(spread, ["stock_code", "_group"], run, "stock_code string, date date, scans bigint, people_lag_1 double, "
                       "live_dwell double, need_plain bigint, need_live bigint, actual double", max(1, SIDE_BY_SIDE // together))


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, RMSE and R^2 per product; constant actuals give R^2 1 for a perfect fit, else 0."""
    e = F.col("actual") - F.col("predicted")
    per = predictions.groupBy("stock_code").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("sse"), F.avg("actual").alias("mean_actual"),
        F.collect_list("actual").alias("_a"), (F.min("actual") < F.max("actual")).alias("varies"))
    sst = F.aggregate("_a", F.lit(0.0), lambda acc, a: acc + (a - F.col("mean_actual")) * (a - F.col("mean_actual")))
    return per.select("stock_code", "mae", "rmse",
                      F.when(F.col("varies"), 1 - F.col("sse") / sst)
                      .when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("r2"))


def feature_importance(predictions: DataFrame) -> DataFrame:
    """Each lag feature's importance averaged over the product's folds, largest first."""
    names = F.array(*[F.lit(f) for f in FEATURES])
    exploded = predictions.select("stock_code", F.posexplode("importance").alias("pos", "importance"))
    per = (exploded.groupBy("stock_code", "pos").agg(F.avg("importance").alias("importance"),
                                                    F.count(F.lit(1)).alias("folds"))
           .select("stock_code", F.element_at(names, F.col("pos") + 1).alias("feature"), "importance", "folds"))
    rank = F.row_number().over(Window.partitionBy("stock_code").orderBy(F.col("importance").desc(), "feature"))
    return per.withColumn("rank", rank.cast("int"))


def _people_scenarios(products: list[pd.DataFrame], mode: str) -> pd.DataFrame:
    products = [p.sort_values("date") for p in products]
    known = [_examples(p[p["training"]]) for p in products]
    first = [int(np.floor(0.8 * len(y))) if len(y) > 5 else 0 for _, y in known]
    found = [pd.DataFrame(columns=["stock_code", "label", "point", "people_value", "prediction"])]
    for pdf, (X, _), forest in zip(products, known, _fit_each([(X[:n], y[:n]) for (X, y), n in zip(known, first)], "scenario")):
        if forest is None:
            continue
        people = pdf["avg_people_count"].astype(float)
        values, labels, points = np.zeros(0), [], []
        if mode != "scenarios":
            values, labels, points = np.linspace(people.min(), people.max(), 10), [None] * 10, [*range(10)]
        if mode != "sweep":
            values = np.append(values, [people.quantile(0.25), people.iloc[-1], people.quantile(0.75)])
            labels, points = [*labels, "low", "current", "high"], [*points, 0, 1, 2]
        base = np.tile(X[-1], (len(values), 1))
        for k, f in enumerate(FEATURES):
            if f.startswith("people_lag_"):
                base[:, k] = values
        preds = np.where(np.isnan(values), np.nan, boosting.predict(forest, base))  # no prediction for an unknown count
        found.append(pd.DataFrame({"stock_code": pdf["stock_code"].iloc[0], "label": labels, "point": points,
                                   "people_value": values, "prediction": preds}))
    return pd.concat(found[1:] or found)


def people_scenarios(sparse: DataFrame, mode: str = "sweep") -> DataFrame:
    """Predicted quantity per product with every people-count lag set to chosen values.

    ``mode='sweep'``: ten evenly spaced values from the least to the greatest
    daily people count; ``'scenarios'``: lower quartile, latest and upper
    quartile; ``'both'``: all of these from one fit, the first ten without a
    label. Models train on the first 80% of the product's sale-day lag rows.
    """
    w = Window.partitionBy("stock_code").orderBy("date")
    lags = [F.lag(src, k).over(w).alias(f"{short}_lag_{k}")
            for src, short in MEASURE_LAGS for k in range(1, 4)]
    allrows = sparse.select("stock_code", "date", "quantity", "avg_people_count", "avg_time_spent", *lags)
    complete = F.lit(True)
    for c in ["quantity", "avg_people_count", "avg_time_spent", *FEATURES]:
        complete = complete & F.col(c).isNotNull()
    allrows = allrows.withColumn("training", complete)
    return fit_groups(allrows, ["stock_code"], lambda products: _people_scenarios(products, mode),
                       "stock_code string, label string, point int, people_value double, prediction double", SIDE_BY_SIDE)


def known_at_fit(rows: DataFrame, refits: DataFrame) -> DataFrame:
    """The lag rows of refitted products for days that were over when the fit took place (``trained_at``)."""
    fits = refits.select("stock_code", utc_date("trained_at").alias("_fit_day"))
    return rows.join(fits, "stock_code").where(F.col("date") < F.col("_fit_day")).drop("_fit_day")


def refresh_schedule(scans: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Refit times per product: a scan refits when the product's model is missing or older than the limit.

    Scans pass by in order of product and time, and only the last refit of the
    current product is kept in mind, so a product may have any number of scans.
    Returns ``scan_id, stock_code, ts`` for every refit.
    """
    max_age = round(max_age_seconds * 1_000_000)

    def refits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, due = None, 0
        for batch in batches:
            times = batch.column("ts").cast(pa.int64()).to_numpy()
            runs = pc.run_end_encode(batch.column("stock_code"))
            kept, start = [], 0
            for code, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if code != product:
                    product, due = code, times[start]
                while (at := start + int(np.searchsorted(times[start:end], due))) < end:
                    kept.append(at)
                    start, due = at + 1, times[at] + max_age
                start = end
            yield batch.take(pa.array(kept, pa.int64()))

    scans = scans.select("scan_id", "stock_code", "ts").where("stock_code is not null and ts is not null")
    return (scans.repartition("stock_code").sortWithinPartitions("stock_code", "ts", "scan_id")
            .mapInArrow(refits, scans.schema))
