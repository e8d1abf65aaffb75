"""ARIMA-family forecasts per product.

Non-seasonal ARIMA(p,1,0) is fitted by conditional least squares on first
differences without intercept: Spark reduces each product's series to the
cross-product sums of its lagged differences and its last values, and a
vectorised solve per batch of products finishes the fit and the forecast.

Seasonal models use two-stage (Hannan-Rissanen) regression: a long
autoregression estimates the innovations, then the differenced series is
regressed on its own and the innovations' regular and seasonal lags. Orders
are chosen by AIC over a bounded grid on a common set of rows. A Python task
takes the (short, aggregated) series of several products at a time.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .demand import fit_groups

# ---------------------------------------------------------------------------
# ARIMA(p, 1, 0) by conditional least squares, reduced in Spark
# ---------------------------------------------------------------------------


def ar_difference_forecast(series: DataFrame, p: int = 5, horizon: int = 1, min_points: int = 10,
                           key: str = "stock_code", order: str = "date", value: str = "quantity") -> DataFrame:
    """Forecast ``horizon`` steps of each key's series with ARIMA(p,1,0), unclamped.

    Returns ``key, step, forecast, status, last_<order>`` with status 'ok',
    'short' (fewer than ``min_points`` points) or 'failed'; non-ok keys have
    one row with step 1 and a NULL forecast.
    """
    w = Window.partitionBy(key).orderBy(order)
    d = series.select(key, order, F.col(value).cast("double").alias("y"),
                      (F.col(value) - F.lag(value).over(w)).cast("double").alias("d0"))
    d = d.select("*", *[F.lag("d0", i).over(w).alias(f"d{i}") for i in range(1, p + 1)])
    full = F.lit(True)
    for i in range(0, p + 1):
        full = full & F.col(f"d{i}").isNotNull()
    sums = [F.sum(F.when(full, F.col(f"d{i}") * F.col(f"d{j}")).otherwise(0.0)).alias(f"s{i}_{j}")
            for i in range(0, p + 1) for j in range(i, p + 1)]
    last = F.max_by(F.struct("y", *[F.col(f"d{i}") for i in range(0, p)]), order).alias("last")
    per_key = d.groupBy(key).agg(F.count(F.lit(1)).alias("n_points"), F.max(order).alias("last_order"),
                                 F.count_if(full).alias("n_rows"), last, *sums)
    flat = per_key.select(key, "n_points", "last_order", "n_rows", F.col("last.y").alias("last_y"),
                          *[F.col(f"last.d{i}").alias(f"last_d{i}") for i in range(p)],
                          *[f"s{i}_{j}" for i in range(0, p + 1) for j in range(i, p + 1)])
    order_type = dict(series.dtypes)[order]

    def solve(batches):
        for pdf in batches:
            xtx = np.empty((len(pdf), p, p))
            for i in range(1, p + 1):
                for j in range(i, p + 1):
                    xtx[:, i - 1, j - 1] = xtx[:, j - 1, i - 1] = pdf[f"s{i}_{j}"]
            xty = pdf[[f"s0_{i}" for i in range(1, p + 1)]].to_numpy(float)
            recent = pdf[[f"last_d{i}" for i in range(p)]].to_numpy(float)
            enough = (pdf["n_points"] >= min_points).to_numpy()
            ok = enough & np.isfinite(recent).all(axis=1) & np.isfinite(xtx).all(axis=(1, 2))
            phi = np.zeros((len(pdf), p))
            phi[ok] = np.einsum("nij,nj->ni", np.linalg.pinv(xtx[ok], rcond=p * np.finfo(float).eps, hermitian=True), xty[ok])
            status = np.where(ok, "ok", np.where(enough, "failed", "short"))
            level = pdf["last_y"].to_numpy(float)
            for step in range(1, horizon + 1):
                change = (phi * recent).sum(axis=1)
                level, recent = level + change, np.column_stack([change, recent[:, :-1]])
                yield pd.DataFrame({key: pdf[key], "step": step, "forecast": np.where(ok, level, np.nan), "status": status,
                                    "last_order": pdf["last_order"]})[ok | (step == 1)]

    return flat.mapInPandas(solve, f"{key} string, step int, forecast double, status string, "
                                   f"last_order {order_type}")


# ---------------------------------------------------------------------------
# Seasonal ARIMA by two-stage regression
# ---------------------------------------------------------------------------


def _difference(x: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    for _ in range(D):
        x = x[s:] - x[:-s]
    for _ in range(d):
        x = x[1:] - x[:-1]
    return x


def _undifference(y: np.ndarray, future: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    ops = ["S"] * D + ["R"] * d
    levels = [y]
    for op in ops:
        levels.append(_difference(levels[-1], 1 if op == "R" else 0, 1 if op == "S" else 0, s))
    for op, base in zip(reversed(ops), reversed(levels[:-1])):
        ext = list(base)
        lag = 1 if op == "R" else s
        for f in future:
            ext.append(ext[-lag] + f)
        future = np.asarray(ext[len(base):])
    return np.asarray(future, float)


def _kpss_nonstationary(x: np.ndarray) -> bool:
    n = len(x)
    if n < 4:
        return False
    e = x - x.mean()
    lags = int(math.floor(4 * (n / 100.0) ** 0.25))
    lrv = e @ e / n
    for k in range(1, min(lags, n - 1) + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return False
    S = np.cumsum(e)
    return (S @ S) / (n * n * lrv) > 0.463


def _seasonal_strength(x: np.ndarray, s: int) -> float:
    if len(x) < 2 * s:
        return 0.0
    trend = pd.Series(x).rolling(s, center=True, min_periods=s).mean().to_numpy()
    detr = x - trend
    phase = np.arange(len(x)) % s
    ok = np.isfinite(detr)
    if ok.sum() < s:
        return 0.0
    seas = pd.Series(detr[ok]).groupby(phase[ok]).mean()
    rem = detr[ok] - seas.reindex(phase[ok]).to_numpy()
    v = np.var(detr[ok])
    return 0.0 if v <= 0 else max(0.0, 1 - np.var(rem) / v)


def choose_differencing(y: np.ndarray, s: int, max_d: int = 2) -> tuple[int, int]:
    """Seasonal differencing when seasonal strength exceeds 0.64, then KPSS for regular differencing."""
    D = 1 if _seasonal_strength(y, s) > 0.64 else 0
    x = _difference(y, 0, D, s)
    d = 0
    while d < max_d and len(x) > 4 and _kpss_nonstationary(x):
        x = x[1:] - x[:-1]
        d += 1
    return d, D


def _lagged(x: np.ndarray, lag: int, t: np.ndarray) -> np.ndarray:
    return x[t - lag]


def _settles(lags: list[int], weights: np.ndarray) -> bool:
    """Whether the effect of a shock fades: all roots of the lag polynomial lie inside the unit circle."""
    if not lags:
        return True
    polynomial = np.zeros(max(lags) + 1)
    polynomial[0] = 1.0
    np.subtract.at(polynomial, lags, weights)
    return bool(np.all(np.abs(np.roots(polynomial)) < 0.999))


def _aic(sigma2, points: int, weights):
    return points * np.log(np.maximum(sigma2, 1e-12)) + 2 * (weights + 1)


def _least_aic(w: np.ndarray, e: np.ndarray, t: np.ndarray, s: int, orders: list[tuple[int, int, int, int]]) -> np.ndarray:
    """A close lower bound of each order's AIC, so that only the few orders that may be best are estimated one by one.

    All lags are reduced to one small triangle, in which an order is a choice of columns. Orders that differ in ``p``
    alone share a factorisation, as the regular lags of the series come last in it.
    """
    p_max, q_max, P_max, Q_max = np.max(orders, axis=0)
    regular = [w[t - k] for k in range(1, p_max + 1)]
    groups = [[w[t - s * k] for k in range(1, P_max + 1)], [e[t - k] for k in range(1, q_max + 1)], [e[t - s * k] for k in range(1, Q_max + 1)]]
    triangle = np.linalg.qr(np.column_stack([*regular, *itertools.chain(*groups), w[t]]), mode="r")
    first = np.cumsum([p_max, P_max, q_max])
    # A column of zeros, which changes nothing, stands for each lag that an order lacks.
    triangle = np.column_stack([triangle, np.zeros(len(triangle))])
    target, none = triangle.shape[1] - 2, triangle.shape[1] - 1
    others = sorted({o[1:] for o in orders})
    chosen = np.full((len(others), target + 1), none)
    chosen[:, -1] = target
    for row, (q, P, Q) in zip(chosen, others):
        used = [a + k for a, size in zip(first, (P, q, Q)) for k in range(size)] + list(range(p_max))
        row[:len(used)] = used
    reduced = np.linalg.qr(triangle.T[chosen].transpose(0, 2, 1), mode="r")[:, :, -1]
    left = np.zeros((len(others), target + 2))  # what the first columns leave unexplained
    left[:, :reduced.shape[1]] = np.cumsum(reduced[:, ::-1] ** 2, axis=1)[:, ::-1]
    sizes = np.sum(orders, axis=1)
    rest = np.sqrt(left[[others.index(o[1:]) for o in orders], sizes])
    rest = np.maximum(0.0, rest - 1e-9 * np.linalg.norm(w[t]))  # more than rounding can make of it
    return _aic(rest * rest / len(t), len(t), sizes)


def fit_seasonal(y: np.ndarray, s: int, d: int, D: int, grid: list[tuple[int, int, int, int]], horizon: int):
    """Pick (p, q, P, Q) by AIC; return (order, aic, forecast, coefficients) or None.

    A series that is not differenced varies around its mean. Orders whose
    estimates are not stationary and invertible are passed over.
    """
    y = np.asarray(y, float)
    w = _difference(y, d, D, s)
    n = len(w)
    if n < 3 or not np.all(np.isfinite(w)):
        return None
    mean = w.mean() if d + D == 0 else 0.0
    w = w - mean
    m = max(1, min(2 * s, n // 4))
    e = np.full(n, np.nan)
    if n > 2 * m:
        t = np.arange(m, n)
        X = np.column_stack([w[t - k] for k in range(1, m + 1)])
        beta = np.linalg.lstsq(X, w[t], rcond=None)[0]
        e[t] = w[t] - X @ beta
    else:
        m = 0
    e0 = np.where(np.isfinite(e), e, 0.0)

    def lags_of(p, q, P, Q):
        return ([("w", k) for k in range(1, p + 1)] + [("w", s * k) for k in range(1, P + 1)]
                + [("e", k) for k in range(1, q + 1)] + [("e", s * k) for k in range(1, Q + 1)])

    feasible = [o for o in grid if m > 0 or not (o[1] or o[3])]
    reach = {(p, q, P, Q): max(p, q, s * P, s * Q) for p, q, P, Q in feasible}
    # Orders are compared on the same points. Where a series is short, those that look back furthest go first.
    while feasible and n - m - max(reach[o] for o in feasible) < max(map(sum, feasible)) + 3:
        longest = max(reach[o] for o in feasible)
        feasible = [o for o in feasible if reach[o] < longest]
    if not feasible:
        return None
    t0 = m + max(reach[o] for o in feasible)
    if n - t0 < 3:
        return None
    t = np.arange(t0, n)
    best = None
    least = _least_aic(w, e0, t, s, feasible)
    for i in np.argsort(least, kind="stable"):
        if best is not None and least[i] > best[0]:
            break
        lags = lags_of(*feasible[i])
        if lags:
            X = np.column_stack([(w if src == "w" else e0)[t - k] for src, k in lags])
            beta = np.linalg.lstsq(X, w[t], rcond=None)[0]
            resid = w[t] - X @ beta
        else:
            beta = np.zeros(0)
            resid = w[t]
        sigma2 = float(resid @ resid) / len(t)
        if not np.isfinite(sigma2):
            continue
        aic = _aic(sigma2, len(t), len(lags))
        if best is None or (aic, i) < best[:2]:  # of equally good orders the first one of the grid
            own, shocks = ([(k, b) for b, (src, k) in zip(beta, lags) if src == kind] for kind in "we")
            if (_settles([k for k, _ in own], np.array([b for _, b in own]))
                    and _settles([k for k, _ in shocks], np.array([-b for _, b in shocks]))):
                best = (aic, i, beta, lags)
    if best is None:
        return None
    aic, i, beta, lags = best
    order = feasible[i]
    wx, ex = list(w), list(e0)
    for _ in range(horizon):
        v = sum(b * (wx if src == "w" else ex)[len(wx) - k] for b, (src, k) in zip(beta, lags))
        wx.append(v)
        ex.append(0.0)
    forecast = _undifference(y, np.asarray(wx[n:]) + mean, d, D, s)
    if not np.all(np.isfinite(forecast)):
        return None
    return order, aic, forecast, beta


def order_grid(p_max: int, q_max: int, P_max: int, Q_max: int) -> list[tuple[int, int, int, int]]:
    return list(itertools.product(range(p_max + 1), range(q_max + 1), range(P_max + 1), range(Q_max + 1)))


TOGETHER = 50  # products that a task takes at a time
SEASONAL_SCHEMA = ("stock_code string, status string, n_points int, p int, d int, q int, sp int, sd int, sq int, "
                   "period int, aic double, coefficients array<double>, forecast array<double>, "
                   "actual array<double>")


def seasonal_search(series: DataFrame, period: int, horizon: int, grid: list[tuple[int, int, int, int]],
                    d: int | None = None, D: int | None = None, min_points: int = 1, holdout: int = 0,
                    order: str = "date", value: str = "quantity") -> DataFrame:
    """Fit one seasonal model per ``stock_code`` and forecast ``horizon`` steps.

    ``d``/``D`` of None are chosen by test. With ``holdout`` > 0 the last
    ``holdout`` points are left out of the fit and returned as ``actual``.
    """
    def fitted(pdf: pd.DataFrame) -> dict:
        code = pdf["stock_code"].iloc[0]
        y = pdf[value].to_numpy(float)[np.argsort(pdf[order].to_numpy(), kind="stable")]
        n = len(y)
        actual = None
        if holdout:
            y, actual = y[:-holdout], y[-holdout:].tolist()
        row = dict(stock_code=code, status="short", n_points=n, p=None, d=None, q=None, sp=None, sd=None, sq=None,
                   period=period, aic=None, coefficients=None, forecast=None, actual=actual)
        if n < min_points:
            return row
        dd, DD = (d, D) if d is not None and D is not None else choose_differencing(y, period)
        try:
            fit = fit_seasonal(y, period, dd, DD, grid, horizon)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            fit = None
        if fit is None:
            row["status"] = "failed"
            return row
        (p, q, P, Q), aic, forecast, beta = fit
        row.update(status="ok", p=p, d=dd, q=q, sp=P, sd=DD, sq=Q, aic=float(aic),
                   coefficients=[float(b) for b in beta], forecast=[float(f) for f in forecast])
        return row

    return fit_groups(series.select("stock_code", order, value), ["stock_code"],
                      lambda products: pd.DataFrame([fitted(p) for p in products]), SEASONAL_SCHEMA, TOGETHER)
