"""Model comparison, score migration and feature screening against pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from woeflow.operators.compare import compare_models
from woeflow.plans.assembly_jobs import build_feature_table_job, clean_by_dictionary_job
from woeflow.plans.scoring_jobs import Encoded


def buckets(rank, n):
    return np.maximum(1, -(-(rank - 1) * 20 // (n - 1))) if n > 1 else np.ones(n, int)


def test_undefined_scores_and_one_class(spark):
    nan = float("nan")
    rows = [("m", "train", i, i % 2, 0.0, i / 10) for i in range(8)] + [("m", "train", 9, 1, nan, nan), ("m", "test", 1, 0, 0.0, 0.3),
                                                                         ("m", "late", 1, None, nan, nan)]
    got = {r["sample_set"]: r for r in compare_models(spark.createDataFrame(
        rows, "model_id string, sample_set string, app_id long, target int, log_odds double, prob double")).collect()}
    assert (got["train"]["n_rows"], got["train"]["n_labelled"], got["train"]["psi"]) == (9, 8, 0.0)
    assert got["test"]["auc"] is None and got["test"]["ks"] is None and got["test"]["bad_rate"] == 0
    assert (got["late"]["n_rows"], got["late"]["n_labelled"], got["late"]["psi"]) == (1, 0, None)
