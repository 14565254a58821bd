"""Trend of the bad rate over stored numeric bins."""

from __future__ import annotations

from fractions import Fraction

from tests.conftest import sf_dir
from woeflow.operators.binning import bad_rate_trends
from woeflow.plans.binning_jobs import apply_analyst_bins_job, bin_monotonic_check_job


def expected(bins):
    """(n_bins, trend, monotone, breaks) of (clus_num, total, bad) rows."""
    rates = [(k, Fraction(bad, total)) for k, total, bad in sorted(bins) if k > 0 and total > 0]
    latest, seen, breaks = 0, set(), []
    for (_, before), (k, rate) in zip(rates, rates[1:]):
        step = (rate > before) - (rate < before)
        if step:
            if step == -latest:
                breaks.append(k)
            latest = step
            seen.add(step)
    trend = "mixed" if len(seen) == 2 else {1: "rising", -1: "falling"}[seen.pop()] if seen else "flat"
    return len(rates), trend, trend != "mixed", breaks


def test_worked_trends(spark):
    cases = {
        "turns": [(0, 10, 9), (1, 100, 19), (2, 100, 10), (3, 100, 16), (4, 50, 8), (5, 100, 12)],
        "rises": [(1, 3, 1), (2, 0, 0), (3, 6, 2), (4, 6, 3)],
        "falls": [(1, 2, 1), (2, 3, 1)],
        "one": [(0, 5, 1), (1, 5, 1)],
        "missing": [(0, 5, 1), (1, 0, 0)],
    }
    rows = [(v, *b) for v, bins in cases.items() for b in bins]
    bins = spark.createDataFrame(rows, "var_name string, clus_num int, total long, bad long")
    got = {r[0]: tuple(r[1:]) for r in bad_rate_trends(bins).collect()}
    assert got == {v: expected(b) for v, b in cases.items()}
    assert got["turns"] == (5, "mixed", False, [3, 5])
    assert got["missing"] == (0, "flat", True, [])


def test_trends_of_accepted_bins(spark):
    folder = sf_dir("sf0.01")
    bins = {}
    for r in apply_analyst_bins_job(spark, folder).collect():
        bins.setdefault(r["var_name"], []).append((r["clus_num"], r["total"], r["bad"]))
    got = {r[0]: tuple(r[1:]) for r in bin_monotonic_check_job(spark, folder).collect()}
    assert got and got == {v: expected(bins[v]) for v in got}
