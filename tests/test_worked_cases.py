"""Small hand-built inputs with known answers, one per operator rule."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from woeflow.operators import binning as B
from woeflow.operators import clean as C
from woeflow.operators import evaluate as E
from woeflow.operators import model as M
from woeflow.operators.assemble import fill_when_observed
from woeflow.operators.encode import bin_number
from woeflow.operators.registry import BinSpec


def four_values(spark):
    """x = 1..4 with 100 rows each and 10, 12, 30, 48 bads."""
    rows = []
    for x, bads in zip([1, 2, 3, 4], [10, 12, 30, 48]):
        rows += [(float(x), 1)] * bads + [(float(x), 0)] * (100 - bads)
    return spark.createDataFrame(rows, "x double, target int")


def test_distinct_value_bins_statistics(spark):
    out = B.class_distinct_values(four_values(spark), "x", "target").collect()
    assert [round(r["woe"], 6) for r in out] == [-1.098612, -0.893818, 0.251314, 1.01857]
    assert round(sum(r["iv"] for r in out), 6) == 0.703767
    assert math.isclose(sum(r["pct_total"] for r in out), 100.0)


def test_pooling_scores_merge_costs(spark):
    bins = B.class_distinct_values(four_values(spark), "x", "target")
    out = B.pooling_scores(bins).orderBy("clus_num").collect()
    assert out[0]["f_loss"] is None
    assert [round(r["f_loss"], 4) for r in out[1:]] == [42.5613, 1475.4266, 859.6361]
    assert [r["cum_total"] for r in out] == [100, 200, 300, 400]


def test_auto_bin_single_merge(spark):
    out = B.auto_bin_many(four_values(spark), ["x"], "target").orderBy("clus_num").collect()
    assert [(r["lbound"], r["ubound"]) for r in out] == [
        (-math.inf, 2.0), (2.0, 3.0), (3.0, math.inf)]
    assert round(sum(r["iv"] for r in out), 6) == 0.69951
    assert [r["bucket"] for r in out][0] == "(-inf, 2.0]"


def test_one_class_values_fold_left(spark):
    rows = []
    for x, bads in zip([1, 2, 3, 4, 5], [0, 1, 2, 0, 1]):
        rows += [(float(x), 1)] * bads + [(float(x), 0)] * (2 - bads)
    out = B.class_distinct_values(spark.createDataFrame(rows, "x double, target int"), "x",
                                  "target").orderBy("clus_num").collect()
    assert [(r["min_value"], r["max_value"]) for r in out] == [(1, 1), (2, 4), (5, 5)]
    assert out[0]["woe"] == -math.inf and out[0]["iv"] == math.inf


def test_logit_on_woe_recovers_unit_slope(spark):
    df = four_values(spark)
    bins = B.class_distinct_values(df, "x", "target").select(
        F.col("min_value").alias("x"), F.col("woe").alias("w"))
    data = df.join(bins, "x")
    design = M.WeightedDesign(data, ["w"], "target")
    res = M.fit_logit(design, ["w"])
    assert math.isclose(res.params[1], 1.0, abs_tol=1e-6)
    assert math.isclose(res.params[0], -1.098612, abs_tol=1e-6)
    assert math.isclose(res.aic, 403.043847, abs_tol=1e-5)
    assert res.converged


def test_bucket_sizes_follow_rank_quantiles(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "id long, p double")
    out = E.score_buckets(df, "p", 4, [F.col("id").asc()])
    sizes = sorted(out.groupBy("bucket").count().collect())
    assert [r["count"] for r in sizes] == [3, 2, 2, 3]


def test_ks_lift_auc_small(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.8, 0), (3, 0.7, 1), (4, 0.6, 0)],
                               "id long, p double, y int")
    b = E.score_buckets(df, "p", 4, [F.col("id").asc()])
    gains = E.gains_table(b, "y").orderBy("bucket").collect()
    assert max(abs(r["ks"]) for r in gains) == 0.5
    assert gains[0]["lift"] == 2.0
    assert gains[-1]["cum_bad_pct"] == 1.0 and gains[-1]["cum_good_pct"] == 1.0
    auc = E.auc_gini(df, "p", "y").collect()[0]
    assert math.isclose(auc["auc"], 0.75) and math.isclose(auc["gini"], 0.5)


def test_points_scale_with_odds(spark):
    # log-odds of bad at good:bad odds 50, 100 and 25, a repeated row and a NULL
    rows = [("a", -math.log(50.0)), ("b", -math.log(100.0)), ("c", -math.log(25.0)),
            ("c", -math.log(25.0)), ("d", None)]
    df = spark.createDataFrame(rows, "app_id string, log_odds double")
    out = [(r["app_id"], r["points"])
           for r in E.score_points(df, "log_odds", 600.0, 50.0, 20.0).orderBy("app_id").collect()]
    assert [a for a, _ in out] == ["a", "b", "c", "c", "d"]
    assert out[0][1] == pytest.approx(600.0)
    assert out[1][1] == pytest.approx(620.0)
    assert out[2][1] == pytest.approx(580.0) and out[3][1] == pytest.approx(580.0)
    assert out[4][1] is None


def test_backward_vif_drops_one_of_a_collinear_pair(spark):
    rows = [(float(i % 7), -0.8 * float(i % 7), float((i * 3) % 5), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int")
    design = M.WeightedDesign(df, ["a", "b", "c"], "y")
    assert M.select_backward_vif(design, ["a", "b", "c"], 5.0) == ["a", "c"]


def test_vif_is_undefined_when_a_column_is_infinite():
    # column a carries an infinite WOE (a bin without bads) on one row
    X = np.array([[1.0, 2.0, 0.5], [np.inf, 1.0, 0.3], [0.5, 0.2, 1.0], [0.7, 0.9, 0.1]])
    with np.errstate(invalid="ignore"):
        G = X.T @ X
    out = M.vif_from_gram(G, ["a", "b", "c"])
    assert all(math.isnan(v) for v in out.values())
    finite = M.vif_from_gram(G[1:, 1:], ["b", "c"])
    assert all(math.isfinite(v) and v >= 1.0 for v in finite.values())


def test_failed_fit_reports_no_estimates():
    res = M.LogitResult(["x"], np.zeros(2), np.full(2, np.nan), float("nan"), False, ok=False,
                        names=["intercept", "x"])
    assert all(math.isnan(r[1]) for r in res.rows())


def test_fill_when_observed(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 5.0), (None, 5.0)], "ind double, x double")
    out = [r["x"] for r in df.select(*fill_when_observed(df, "ind", ["x"])).collect()]
    assert out == [0.0, 5.0, None]


def test_cap_and_scale(spark):
    rows = [(1.0,)] * 24 + [(101.0,), (None,)]
    df = spark.createDataFrame(rows, "v double")
    out = [r["v"] for r in C.cap_and_scale(df, ["v"], []).collect()]
    assert round(out[0], 6) == 0.011765
    assert out[24] == 1.0 and out[25] is None


def test_tag_weights_and_counts(spark):
    # Made-up packed tag lists for the test.
    df = spark.createDataFrame([("deals,0.5&mall,0",), (None,), ("mall,x&mall,2",)], "t string")
    keep = df.select(*C.tag_weights("t", ["deals", "mall"]), C.entry_count("t")).collect()
    assert tuple(keep[0]) == (0.5, 0.0, "2")
    assert tuple(keep[1]) == (None, None, None)
    assert tuple(keep[2]) == (None, None, "2")
    nonzero = df.select(*C.tag_weights("t", ["deals", "mall"], zero_as_missing=True)).collect()
    assert tuple(nonzero[0]) == (0.5, None)


def test_label_confidence_needs_two_parts(spark):
    df = spark.createDataFrame([("M&0.9",), ("M",), ("a&b&c",), (None,)], "s string")
    label, conf = C.label_confidence("s")
    out = [tuple(r) for r in df.select(label, conf).collect()]
    assert out == [("M", 0.9), (None, None), (None, None), (None, None)]


def test_pixels_and_units(spark):
    df = spark.createDataFrame([("1920*1080", "5.5英寸"), ("1080*", "5.5"), ("unknown", "")],
                               "r string, s string")
    out = [tuple(r) for r in df.select(C.pixels("r"), C.strip_unit("s", "英寸")).collect()]
    assert out == [(2073600.0, 5.5), (None, None), (None, None)]


def test_months_since_partial_dates(spark):
    obs = dt.date(2018, 4, 8)
    texts = ["2016年03月", "2016年", "2016", "2016年3月5日", "201603", "2016年13月", None]
    df = spark.createDataFrame([(t, obs) for t in texts], "t string, d date")
    out = [r[0] for r in df.select(C.months_since("t", "d")).collect()]
    assert out == [25, 27, None, 25, 25, None, None]


def test_shift_months_clamps_to_month_end(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2023, 2, 28),)], "d date")
    out = [r[0] for r in df.select(F.add_months("d", 1)).collect()]
    assert out == [dt.date(2024, 2, 29), dt.date(2023, 3, 28)]


def test_numeric_bin_lookup_with_null_bin(spark):
    spec = BinSpec("x", "NUM", 1, edges=[2.0, 3.0])
    df = spark.createDataFrame([(2.0,), (2.5,), (9.0,), (None,)], "x double")
    assert [r[0] for r in df.select(bin_number(spec, "x")).collect()] == [1, 2, 3, 0]


def test_categorical_lookup_exact_text(spark):
    spec = BinSpec("c", "CAT", 1, mapping={"app": 1, "h5": 2})
    # ' app' and 'APP' are deliberately not listed.
    df = spark.createDataFrame([("app",), (" app",), ("APP",), (None,)], "c string")
    assert [r[0] for r in df.select(bin_number(spec, "c")).collect()] == [1, None, None, 0]
    first = [r[0] for r in df.select(bin_number(spec, "c", unmatched="first")).collect()]
    assert first == [1, 1, 1, 0]


@pytest.mark.parametrize("text,expected", [
    ("3", 3.0), (" 3", 3.0), ("0.5 ", 0.5), ("1e2", 100.0), (".5", 0.5), ("-2", -2.0),
    ("", None), ("NULL", None), ("nan", None), ("\\N", None), ("-", None), ("N/A", None),
    ("inf", None), ("1e400", None), ("1.5d", None), ("0x10", None)])
def test_parse_number(spark, text, expected):
    from woeflow.functions.columns import parse_number
    got = spark.createDataFrame([(text,)], "v string").select(parse_number("v")).collect()[0][0]
    assert got == expected
