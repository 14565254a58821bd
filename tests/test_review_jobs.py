"""Review jobs beyond what reference SQL covers: sketches, ties, busy keys and plans."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from woeflow.operators import history, insight


def test_recent_sums_at_the_edges_of_the_period(spark):
    rng, start = np.random.default_rng(0), dt.datetime(2017, 1, 1)
    # One branch has most events; many fall on the same instant or exactly 30 days apart.
    at = [start + dt.timedelta(days=int(d), microseconds=int(m)) for d, m in zip(rng.integers(0, 120, 600), rng.integers(0, 2, 600), strict=True)]
    rows = [(i, t, "busy" if i % 5 else None if i % 10 else "calm", float(i)) for i, t in enumerate(at)]
    events = spark.createDataFrame([*rows, rows[1]], "id long, at timestamp_ntz, branch string, amount double")
    got = {r["id"]: (r["n_b"], r["amount_b"]) for r in history.recent_sums(events, "id", "at", {"b": "branch"}, "amount").collect()}
    for i, t, branch, _ in rows:
        recent = [a for _, u, b, a in rows if b == branch and t - dt.timedelta(days=30) <= u < t]
        assert got[i] == ((len(recent), sum(recent)) if branch else (None, None))


def test_edits_at_one_instant_and_rejections(spark):
    def edit(i, day, decision=1, cutoffs=(1.0,)):
        return {"edit_id": i, "var_name": "x", "var_type": "NUM", "cutoffs": list(cutoffs), "groups": None,
                "decision": decision, "edited_at": dt.datetime(2018, 1, day)}

    from woeflow.operators.encode import bin_number

    edits = [edit(1, 5), edit(2, 5, cutoffs=(1.0, 2.0)), edit(3, 8, 0), edit(4, 9, cutoffs=())]
    rows = spark.createDataFrame([(d, dt.datetime(2018, 1, d), 5.0) for d in (4, 5, 7, 8, 9)], "id long, at timestamp_ntz, x double")
    got = {r["id"]: (r["edit_id"], r["clus_num"], r["superseded"]) for r in history.bins_in_force(rows, "id", "at", edits, bin_number).collect()}
    assert got == {5: (2, 3, True), 7: (2, 3, True), 9: (4, 1, False)}
    assert history.bins_in_force(rows, "id", "at", [], bin_number).count() == 0


def test_no_rules_without_bads(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(1, 1, 0), (2, 1, None)], "a int, b int, target int")
    bins, stats = {"a": F.col("a"), "b": F.col("b")}, [{"var_name": v, "clus_num": 1, "total": 1, "bad": 0} for v in "ab"]
    assert insight.risk_rules(rows, bins, stats, "target", F.lit(True), F.lit(False)).count() == 0
