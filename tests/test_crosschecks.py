"""Distributed operators checked against straightforward single-machine
versions written here from the definitions (numpy / pandas)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from woeflow.functions.ordering import running_sums
from woeflow.functions.quantiles import exact_quantiles
from woeflow.operators import binning as B
from woeflow.operators import model as M
from woeflow.sources.tables import Workspace


def train_pdf(spark, scale, cols):
    ws = Workspace(spark, sf_dir(scale))
    df = ws.applications.where((F.col("sample_set") == "train") & F.col("target").isNotNull())
    return df.select(*cols, "target").toPandas()


def _iv(tot, bad):
    tot, bad = np.asarray(tot, float), np.asarray(bad, float)
    good = tot - bad
    pb, pg = 100 * bad / bad.sum(), 100 * good / good.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        woe = np.where(pg == 0, np.inf, np.where(pb == 0, -np.inf, np.log(pb / np.where(pg == 0, 1, pg))))
    return (pb - pg) * woe / 100, 100 * tot / tot.sum(), pb, pg


def reference_auto_bin(x: pd.Series, y: pd.Series, tol=100.0, min_pct=5.0, min_bins=2,
                       max_bins=10, init_bins=50):
    """Upper edges and (total, bad) per bin, straight from the rules."""
    d = pd.DataFrame({"x": x, "y": y}).dropna(subset=["x"])
    values = np.sort(d["x"].unique())
    if len(values) < 500:
        uppers, tots, bads = [], [], []
        for v in values:
            sel = d[d["x"] == v]
            t, b = len(sel), int(sel["y"].sum())
            if not uppers or 0 < b < t:
                uppers.append(v)
                tots.append(t)
                bads.append(b)
            else:
                uppers[-1], tots[-1], bads[-1] = v, tots[-1] + t, bads[-1] + b
    else:
        for nb in range(init_bins, 0, -1):
            edges = np.quantile(d["x"].to_numpy(), [k / nb for k in range(nb + 1)])
            if len(np.unique(edges)) == len(edges):
                break
        cut = pd.cut(d["x"], edges, right=True, include_lowest=True, labels=False)
        g = d.assign(c=cut).groupby("c")["y"].agg(["count", "sum"])
        uppers = [edges[int(i) + 1] for i in g.index]
        tots, bads = list(g["count"]), list(g["sum"])
    while len(tots) > min_bins:
        iv, _, pb, pg = _iv(tots, bads)
        loss = [math.nan] + [1e4 * (iv[i] + iv[i - 1]) - 1e4 * _merged_iv(pb, pg, i)
                             for i in range(1, len(tots))]
        infs = [i for i, v in enumerate(iv) if np.isinf(v)]
        if infs:
            j = max(infs[0], 1)
        else:
            j = int(np.nanargmin(loss[1:])) + 1
        tots[j - 1] += tots[j]
        bads[j - 1] += bads[j]
        uppers[j - 1] = uppers[j]
        del tots[j], bads[j], uppers[j]
        iv, pt, pb, pg = _iv(tots, bads)
        loss = [1e4 * (iv[i] + iv[i - 1]) - 1e4 * _merged_iv(pb, pg, i) for i in range(1, len(tots))]
        finite = [v for v in loss if not math.isnan(v)]
        if pt.min() >= min_pct or (finite and min(finite) >= tol and len(tots) <= max_bins) \
                or len(tots) <= min_bins:
            break
    return uppers[:-1], tots, bads


def _merged_iv(pb, pg, i):
    b, g = pb[i] + pb[i - 1], pg[i] + pg[i - 1]
    if g == 0:
        return math.inf
    if b == 0:
        return math.inf if g > 0 else math.nan
    return (b - g) * math.log(b / g) / 100


@pytest.mark.parametrize("local_limit", [B.LOCAL_HISTOGRAM_LIMIT, 0])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_auto_bin_matches_reference(spark, scale, local_limit, monkeypatch):
    monkeypatch.setattr(B, "LOCAL_HISTOGRAM_LIMIT", local_limit)
    variables = ["debt_income_pct", "inquiries_3m", "balance", "max_cpd", "util_ratio"]
    pdf = train_pdf(spark, scale, variables)
    ws = Workspace(spark, sf_dir(scale))
    rows = ws.applications.where((F.col("sample_set") == "train") & F.col("target").isNotNull())
    got = B.auto_bin_many(rows, variables, "target").collect()
    for v in variables:
        edges, tots, bads = reference_auto_bin(pdf[v], pdf["target"])
        mine = sorted([r for r in got if r["var_name"] == v and not r["is_missing"]],
                      key=lambda r: r["clus_num"])
        assert [r["ubound"] for r in mine[:-1]] == pytest.approx(edges, rel=1e-12), v
        assert [r["total"] for r in mine] == tots, v
        assert [r["bad"] for r in mine] == bads, v
        missing = [r for r in got if r["var_name"] == v and r["is_missing"]]
        assert sum(r["total"] for r in missing) == int(pdf[v].isna().sum())


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values with heavy ties to exercise multi-row order statistics.
    values = np.concatenate([rng.integers(0, 50, 3000), np.zeros(2000), rng.normal(size=1000)])
    groups = np.array(["a"] * 3000 + ["b"] * 3000)
    pdf = pd.DataFrame({"g": groups, "v": values})
    df = spark.createDataFrame(pdf)
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    probs = spark.createDataFrame([(i, i / 20) for i in range(21)], "qid int, p double")
    got = {(r["g"], r["qid"]): r["quantile"] for r in
           exact_quantiles(hist, ["g"], "v", "c", probs).collect()}
    for g in ["a", "b"]:
        expect = np.quantile(pdf[pdf.g == g].v.to_numpy(), [i / 20 for i in range(21)])
        for i, e in enumerate(expect):
            assert got[(g, i)] == pytest.approx(e, rel=1e-12, abs=1e-12)


def test_running_sums_match_cumsum_across_partitions(spark):
    pdf = pd.DataFrame({"g": ["x"] * 500 + ["y"] * 300, "o": list(range(500)) + list(range(300)),
                        "m": [i % 7 for i in range(800)]})
    df = spark.createDataFrame(pdf).repartition(5)
    out = running_sums(df, ["g"], [F.col("o").asc()], {"cum": F.col("m")},
                       num_partitions=6).toPandas()
    out = out.sort_values(["g", "o"]).reset_index(drop=True)
    ref = pdf.sort_values(["g", "o"]).groupby("g")["m"].cumsum().reset_index(drop=True)
    assert out["cum"].tolist() == ref.tolist()


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(3)
    # Made-up columns with ties and NULLs so pairwise-complete rows differ per pair.
    a = rng.integers(0, 5, 400).astype(float)
    b = a * 0.5 + rng.integers(0, 3, 400)
    c = rng.normal(size=400)
    a[::17] = np.nan
    c[::11] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in
           M.spearman_matrix(df, ["a", "b", "c"]).collect()}
    ref = pdf.corr(method="spearman")
    for x in "abc":
        for y in "abc":
            assert got[(x, y)] == pytest.approx(ref.loc[x, y], rel=1e-9)
    pear = {(r["var_a"], r["var_b"]): r["corr"] for r in
            M.pearson_matrix(df, ["a", "b", "c"]).collect()}
    refp = pdf.corr(method="pearson")
    for x in "abc":
        for y in "abc":
            assert pear[(x, y)] == pytest.approx(refp.loc[x, y], rel=1e-9)


def _numpy_logit(X, y):
    X = np.column_stack([np.ones(len(y)), X])
    beta = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        H = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, X.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-10:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    ll = np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    H = (X * (p * (1 - p))[:, None]).T @ X
    return beta, np.sqrt(np.diag(np.linalg.inv(H))), 2 * X.shape[1] - 2 * ll


@pytest.mark.parametrize("local_rows", [0, 10**9])
def test_logit_matches_numpy_both_paths(spark, local_rows):
    pdf = train_pdf(spark, "sf0.01", ["amount", "age", "inquiries_3m"]).dropna()
    pdf["amount"] = pdf["amount"] / 10000.0
    df = spark.createDataFrame(pdf)
    design = M.WeightedDesign(df, ["amount", "age", "inquiries_3m"], "target",
                              local_rows=local_rows)
    try:
        res = M.fit_logit(design, ["amount", "age", "inquiries_3m"])
    finally:
        design.release()
    beta, se, aic = _numpy_logit(pdf[["amount", "age", "inquiries_3m"]].to_numpy(float),
                                 pdf["target"].to_numpy(float))
    assert res.params == pytest.approx(beta, rel=1e-6)
    assert res.bse == pytest.approx(se, rel=1e-6)
    assert res.aic == pytest.approx(aic, rel=1e-9)


def test_selection_on_a_distributed_table_takes_few_passes(spark, monkeypatch):
    names = ["amount", "age", "income", "inquiries_3m"]
    pdf = train_pdf(spark, "sf0.01", names).dropna()
    pdf[names] = (pdf[names] - pdf[names].mean()) / pdf[names].std()
    passes, sums = [], M.WeightedDesign.logit_sums
    monkeypatch.setattr(M.WeightedDesign, "logit_sums", lambda self, *a: passes.append(self.local) or sums(self, *a))
    found = []
    for local_rows in (0, 10**9):
        design = M.WeightedDesign(spark.createDataFrame(pdf), names, "target", local_rows=local_rows)
        found.append(M.select_forward_aic(design, names))
        assert not design.has_infinite(names)
        design.release()
    (log, terms), (local_log, local_terms) = found
    assert terms == local_terms and [r[:3] for r in log] == [r[:3] for r in local_log]
    assert [r[3] for r in log] == pytest.approx([r[3] for r in local_log], rel=1e-9)
    assert passes.count(False) < 40


def test_vif_matches_least_squares(spark):
    pdf = train_pdf(spark, "sf0.01", ["amount", "age", "income"]).dropna()
    design = M.WeightedDesign(spark.createDataFrame(pdf), ["amount", "age", "income"], "target")
    vifs = M.vif_from_gram(design.gram(["amount", "age", "income"], False),
                           ["amount", "age", "income"])
    X = pdf[["amount", "age", "income"]].to_numpy(float)
    for j, name in enumerate(["amount", "age", "income"]):
        others = np.delete(X, j, axis=1)
        beta = np.linalg.lstsq(others, X[:, j], rcond=None)[0]
        rss = np.sum((X[:, j] - others @ beta) ** 2)
        r2 = 1 - rss / np.sum(X[:, j] ** 2)
        assert vifs[name] == pytest.approx(1 / (1 - r2), rel=1e-6)


@pytest.mark.parametrize("seed", range(6))
def test_grid_size_rule_matches_numpy_uniqueness(seed):
    rng = np.random.default_rng(seed)
    # Made-up values: a few very heavy ties among many distinct values.
    heavy_values = rng.choice([0.0, 1.0, 5.0, 9.0], size=rng.integers(200, 3000))
    values = np.sort(np.concatenate([heavy_values, rng.normal(size=rng.integers(600, 1500))]))
    n = len(values)
    uniq, counts = np.unique(values, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    heavy = [(int(s), int(s + c - 1)) for s, c in zip(starts, counts) if c - 1 >= (n - 1) // 50]
    expected = 1
    for b in range(50, 0, -1):
        edges = np.quantile(values, [k / b for k in range(b + 1)])
        if len(np.unique(edges)) == len(edges):
            expected = b
            break
    assert B.largest_unique_grid(n, heavy, 50) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scorecard_from_raw_discriminates_held_out_rows(spark, scale):
    """The end-to-end scorecard is judged on test rows it never saw: it must
    rank them better than chance, and its report must be self-consistent."""
    from woeflow.plans import model_jobs

    ws = Workspace(spark, sf_dir(scale))
    catalogued = {r["var_name"] for r in ws.var_catalog.select("var_name").collect()}
    rows = model_jobs.scorecard_from_raw_job(spark, sf_dir(scale)).collect()
    terms = [r["term"] for r in rows]
    assert "intercept" in terms and len(terms) == len(set(terms)) and len(terms) >= 2
    assert all(t == "intercept" or (t.startswith("WOE_") and t[4:] in catalogued) for t in terms)
    assert all(0.0 <= r["p_value"] <= 1.0 for r in rows)
    assert len({(r["test_ks"], r["test_auc"], r["test_gini"]) for r in rows}) == 1
    auc, gini, ks = rows[0]["test_auc"], rows[0]["test_gini"], rows[0]["test_ks"]
    assert auc > 0.6
    assert gini == pytest.approx(2 * auc - 1)
    assert 0.0 < ks <= 1.0


@pytest.mark.parametrize("zero_as_missing", [False, True])
def test_tag_weights_match_split_definition(spark, zero_as_missing):
    """The regular-expression tag lookup agrees with the definition written
    with split arrays: first '&' entry whose text before the first comma is
    the tag, weight between the first and second comma."""
    from woeflow.functions.columns import parse_number
    from woeflow.operators import clean as C

    rng = np.random.default_rng(7)
    pieces = ["deals", "mall", "deal", "dealsx", "xmall", ",", ",", "&", "&", "0", "5", "2.5",
              "-1", " ", "\n", "", "1e3", "nan", ".", "deals,", "mall,0"]
    texts = ["".join(rng.choice(pieces, size=int(rng.integers(0, 9)))) for _ in range(3000)]
    names = ["deals", "mall", "deal", "dealsx", " mall", ""]
    tails = ["", ",", ",5", ",0", ", 2.5", ",7,extra", ",x", ",1\n", ",,3"]
    for _ in range(3000):
        k = int(rng.integers(1, 5))
        texts.append("&".join(str(rng.choice(names)) + str(rng.choice(tails)) for _ in range(k)))
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None), (len(texts) + 1, "")]
    df = spark.createDataFrame(rows, "id long, s string")
    tags = ["deals", "mall"]
    entries = F.transform(F.split("s", "&", -1), lambda e: F.struct(
        F.try_element_at(F.split(e, ",", -1), F.lit(1)).alias("tag"),
        F.try_element_at(F.split(e, ",", -1), F.lit(2)).alias("w")))
    expected = []
    for t in tags:
        first = F.try_element_at(F.filter(entries, lambda e: e["tag"] == F.lit(t)), F.lit(1))
        w = parse_number(first["w"])
        if zero_as_missing:
            w = F.when(w != 0, w)
        expected.append(F.when(F.col("s").isNotNull(), w))
    new = C.tag_weights("s", tags, zero_as_missing)
    out = df.select("id", *[a.alias(f"a{i}") for i, a in enumerate(new)],
                    *[b.alias(f"b{i}") for i, b in enumerate(expected)]).collect()
    mismatched = [r for r in out if any(r[f"a{i}"] != r[f"b{i}"] for i in range(len(tags)))]
    assert not mismatched, mismatched[:5]
    assert sum(r["a0"] is not None for r in out) > 300
    assert sum(r["a1"] is not None for r in out) > 300
