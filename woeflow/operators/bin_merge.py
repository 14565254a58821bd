"""Greedy adjacent-bin merging on small per-variable pre-bin tables.

Pure numpy/pandas: it runs inside ``applyInPandas`` on one variable's
pre-bins (at most a few hundred) or value histogram (at most a checked,
bounded number of distinct values), after Spark has reduced the raw rows to
counts.
The module is shipped to Python workers by value, so workers need no
installed copy of the package.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

INF = float("inf")


def _iv_terms(pb: np.ndarray, pg: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        woe = np.where((pb == 0) & (pg == 0), np.nan,
                       np.where(pg == 0, np.inf, np.where(pb == 0, -np.inf,
                                                          np.log(pb / np.where(pg == 0, 1, pg)))))
        return (pb - pg) * woe / 100.0


def merge_costs(total: np.ndarray, bad: np.ndarray):
    """Shares, IV and merge costs of ordered bins (shares in percent).

    Returns ``(pct_total, iv, f_standalone, f_combine, f_loss)``; the cost
    arrays hold NaN for the first bin.
    """
    total = np.asarray(total, dtype=float)
    bad = np.asarray(bad, dtype=float)
    good = total - bad
    with np.errstate(divide="ignore", invalid="ignore"):
        pt = 100.0 * total / total.sum()
        pb = 100.0 * bad / bad.sum() if bad.sum() > 0 else np.full_like(bad, np.nan)
        pg = 100.0 * good / good.sum() if good.sum() > 0 else np.full_like(good, np.nan)
        iv = _iv_terms(pb, pg)
        f_st = np.full_like(iv, np.nan)
        f_co = np.full_like(iv, np.nan)
        if len(iv) > 1:
            f_st[1:] = 1e4 * (iv[1:] + iv[:-1])
            f_co[1:] = 1e4 * _iv_terms(pb[1:] + pb[:-1], pg[1:] + pg[:-1])
        f_loss = f_st - f_co
    return pt, iv, f_st, f_co, f_loss


def fold_one_class_values(values, total, bad):
    """Distinct-value pre-bins: the lowest value starts bin 1, a value whose
    rows are all bad or all good joins the current bin, any other value
    starts a new bin. Returns ``(upper_edges, totals, bads)``."""
    uppers, tots, bads = [], [], []
    for i, (v, t, b) in enumerate(zip(values, total, bad)):
        if i == 0 or 0 < b < t:
            uppers.append(v)
            tots.append(t)
            bads.append(b)
        else:
            uppers[-1] = v
            tots[-1] += t
            bads[-1] += b
    return uppers, tots, bads


def greedy_merge(uppers, totals, bads, tol=100.0, min_pct=5.0, min_bins=2, max_bins=10):
    """Merge adjacent bins until the size or information-loss rules stop.

    While there are more than ``min_bins`` bins: merge into its left
    neighbour the first bin with infinite IV (a first bin merges right
    instead), else the first bin with the least merge loss. After each merge,
    stop if the smallest share reaches ``min_pct``, or the least loss reaches
    ``tol`` with at most ``max_bins`` bins. Neither rule is a guarantee.
    """
    uppers, totals, bads = list(uppers), list(map(float, totals)), list(map(float, bads))
    while len(totals) > min_bins:
        _, iv, _, _, f_loss = merge_costs(np.array(totals), np.array(bads))
        inf_idx = np.where(np.isinf(iv))[0]
        if len(inf_idx):
            j = int(inf_idx[0])
            if j == 0:
                j = 1
        else:
            losses = f_loss[1:]
            j = int(np.nanargmin(losses)) + 1 if not np.all(np.isnan(losses)) else 1
        totals[j - 1] += totals[j]
        bads[j - 1] += bads[j]
        uppers[j - 1] = uppers[j]
        del totals[j], bads[j], uppers[j]
        pt, _, _, _, f_loss = merge_costs(np.array(totals), np.array(bads))
        valid = f_loss[1:][~np.isnan(f_loss[1:])]
        least_loss = valid.min() if len(valid) else math.nan
        if pt.min() >= min_pct:
            break
        if not math.isnan(least_loss) and least_loss >= tol and len(totals) <= max_bins:
            break
        if len(totals) <= min_bins:
            break
    return uppers, totals, bads


def histogram_quantiles(values: np.ndarray, counts: np.ndarray, probs) -> np.ndarray:
    """Linearly interpolated quantiles at positions p * (n - 1) of the sorted
    values a histogram describes (numpy's linear method, exact formula)."""
    cum = np.cumsum(counts)
    n = int(cum[-1])
    pos = np.asarray(probs, dtype=float) * (n - 1)
    lo = np.floor(pos).astype(np.int64)
    hi = np.minimum(lo + 1, n - 1)
    a = values[np.searchsorted(cum, lo, side="right")]
    b = values[np.searchsorted(cum, hi, side="right")]
    t = pos - lo
    diff = b - a
    out = np.where(t < 0.5, a + diff * t, b - diff * (1 - t))
    return np.where(a == b, a, out)


def quantile_grid_prebins(values, totals, bads, init_bins: int = 50):
    """Equal-frequency pre-bins from a value histogram: the largest grid of
    at most ``init_bins`` bins whose interpolated edges are unique, right-
    closed with the lowest edge included, empty bins dropped. Returns
    ``(upper_edges, totals, bads)``."""
    values = np.asarray(values, dtype=float)
    totals = np.asarray(totals, dtype=float)
    bads = np.asarray(bads, dtype=float)
    order = np.argsort(values, kind="mergesort")
    values, totals, bads = values[order], totals[order], bads[order]
    edges = histogram_quantiles(values, totals, [0.0, 1.0])
    for b in range(init_bins, 0, -1):
        edges = histogram_quantiles(values, totals, [k / b for k in range(b + 1)])
        if len(np.unique(edges)) == len(edges):
            break
    idx = np.maximum(np.searchsorted(edges, values, side="left"), 1)
    uppers, tots, bs = [], [], []
    for i in range(1, len(edges)):
        sel = idx == i
        if sel.any():
            uppers.append(float(edges[i]))
            tots.append(float(totals[sel].sum()))
            bs.append(float(bads[sel].sum()))
    return uppers, tots, bs


def merge_group(params: dict):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("upper", kind="mergesort")
        var = pdf["var_name"].iloc[0]
        values = pdf["upper"].tolist()
        tots = pdf["total"].astype(float).tolist()
        bads = pdf["bad"].astype(float).tolist()
        kind = pdf["kind"].iloc[0]
        if kind == "distinct":
            values, tots, bads = fold_one_class_values(values, tots, bads)
        elif kind == "histogram":
            values, tots, bads = quantile_grid_prebins(values, tots, bads, params["init_bins"])
        ups, tots, bads = greedy_merge(values, tots, bads, params["tol"], params["min_pct"],
                                       params["min_bins"], params["max_bins"])
        k = len(ups)
        lb = [-INF] + [float(u) for u in ups[:-1]]
        ub = [float(u) for u in ups[:-1]] + [INF]
        return pd.DataFrame({"var_name": [var] * k, "clus_num": list(range(1, k + 1)),
                             "lbound": lb, "ubound": ub,
                             "total": [int(t) for t in tots], "bad": [int(b) for b in bads]})
    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
