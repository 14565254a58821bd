"""Variable selection and model fitting jobs on the training WOE matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.functions.columns import INF, STAT_COLUMNS
from woeflow.operators import binning as B
from woeflow.operators import evaluate as E
from woeflow.operators import model as M
from woeflow.operators.encode import bin_value
from woeflow.operators.registry import BinSpec
from woeflow.plans.common import TARGET, train_rows
from woeflow.plans.scoring_jobs import Encoded
from woeflow.session import work_path
from woeflow.sources.tables import Workspace

# The WOE columns screened by the correlation, VIF and selection jobs.
SCREENED = ["WOE_amount", "WOE_income", "WOE_max_cpd", "WOE_app_count", "WOE_ontime_pay",
            "WOE_cus_education"]

LOGIT_SCHEMA = ("term string, coef double, std_err double, z double, p_value double, "
                "aic double")


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training rows of the WOE matrix."""
    enc = Encoded(spark, folder)
    return enc.frame().where((F.col("sample_set") == "train") & F.col(TARGET).isNotNull())


def corr_pearson_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of the screened WOE columns and the target."""
    return M.pearson_matrix(training_matrix(spark, folder), SCREENED + [TARGET])


def corr_spearman_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman (average-rank) matrix of the screened WOE columns and the target."""
    return M.spearman_matrix(training_matrix(spark, folder), SCREENED + [TARGET])


def _logit_frame(spark: SparkSession, res: M.LogitResult, with_converged: bool) -> DataFrame:
    rows = res.rows()
    order = sorted(rows, key=lambda r: (r[0] != "intercept", r[0]))
    if with_converged:
        return spark.createDataFrame([(*r, bool(res.converged)) for r in order],
                                     LOGIT_SCHEMA + ", converged boolean")
    return spark.createDataFrame(order, LOGIT_SCHEMA)


def logit_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression of the target on the screened WOE columns."""
    design = M.WeightedDesign(training_matrix(spark, folder), SCREENED, TARGET)
    try:
        res = M.fit_logit(design, SCREENED)
    finally:
        design.release()
    return _logit_frame(spark, res, with_converged=True)


def select_forward_aic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step log of forward AIC selection over the screened WOE columns."""
    design = M.WeightedDesign(training_matrix(spark, folder), SCREENED, TARGET)
    try:
        log, _ = M.select_forward_aic(design, SCREENED, tol=0.05, max_n_feature=200)
    finally:
        design.release()
    return spark.createDataFrame(log, "step int, candidate string, accepted boolean, "
                                      "aic_after double, terms array<string>")


def vif_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred VIF of each screened WOE column."""
    design = M.WeightedDesign(training_matrix(spark, folder), SCREENED, TARGET)
    try:
        vifs = M.vif_from_gram(design.gram(SCREENED, intercept=False), SCREENED)
    finally:
        design.release()
    return spark.createDataFrame([(k, float(v)) for k, v in vifs.items()],
                                 "var_name string, vif double")


def backward_vif_fit(spark: SparkSession, matrix: DataFrame, columns: list[str],
                     threshold: float = 5.0) -> DataFrame:
    """Drop high-VIF columns, then fit a logit on the survivors; returns one
    row per term with coef, p_value and aic."""
    design = M.WeightedDesign(matrix, columns, TARGET)
    try:
        survivors = M.select_backward_vif(design, columns, threshold)
        res = M.fit_logit(design, survivors)
    finally:
        design.release()
    return _logit_frame(spark, res, with_converged=False).select("term", "coef", "p_value", "aic")


def select_stepwise_pvalue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stepwise selection (entry and stay 0.05) over the screened WOE columns."""
    design = M.WeightedDesign(training_matrix(spark, folder), SCREENED, TARGET)
    try:
        terms = M.select_stepwise_pvalue(design, SCREENED, 0.05, 0.05)
        res = M.fit_logit(design, terms)
    finally:
        design.release()
    return _logit_frame(spark, res, with_converged=False).select("term", "coef", "p_value")


OLS_RESPONSE = "debt_income_pct"
OLS_NUMERIC = ["amount", "income", "age", "balance", "term_months"]
OLS_TEXT = "cus_education"


def select_forward_ols_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forward selection of predictors of the debt-to-income percentage by
    adjusted R^2; education enters as one dummy-coded block."""
    rows = Workspace(spark, folder).applications.where(F.col("sample_set") == "train")
    rows = rows.select(*OLS_NUMERIC, OLS_TEXT, OLS_RESPONSE).dropna()
    levels = sorted(r[0] for r in rows.select(OLS_TEXT).distinct().collect())
    dummies = [f"{OLS_TEXT}[T.{lv}]" for lv in levels[1:]]
    xs = ([F.lit(1.0)] + [F.col(c).cast("double") for c in OLS_NUMERIC]
          + [(F.col(OLS_TEXT) == F.lit(lv)).cast("double") for lv in levels[1:]]
          + [F.col(OLS_RESPONSE).cast("double")])
    k = len(xs)
    row = rows.agg(*[F.sum(xs[i] * xs[j]) for i in range(k) for j in range(i, k)]).collect()[0]
    G, pos = np.zeros((k, k)), 0
    for i in range(k):
        for j in range(i, k):
            G[i, j] = G[j, i] = row[pos] or 0.0
            pos += 1
    n = G[0, 0]
    blocks = {c: [1 + i] for i, c in enumerate(OLS_NUMERIC)}
    blocks[OLS_TEXT] = [1 + len(OLS_NUMERIC) + i for i in range(len(dummies))]
    if not dummies:
        blocks.pop(OLS_TEXT)
    selected, beta, adj = M.select_forward_ols(G, n, blocks)
    terms = ["intercept"]
    for s in selected:
        terms += dummies if s == OLS_TEXT else [s]
    out = [(t, float(b), float(adj)) for t, b in zip(terms, beta)]
    return spark.createDataFrame(out, "term string, coef double, adj_r2 double")


def fit_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forward AIC selection over every WOE column (name order) on complete
    training rows, then the final logistic regression; the selection log and
    coefficient table are stored."""
    enc = Encoded(spark, folder)
    matrix = enc.frame().where((F.col("sample_set") == "train") & F.col(TARGET).isNotNull())
    candidates = sorted(enc.woe_columns)
    design = M.WeightedDesign(matrix, candidates, TARGET)
    try:
        log, terms = M.select_forward_aic(design, candidates, tol=0.05)
        bad = design.has_infinite(terms)
        if bad:
            raise ValueError(f"infinite WOE in selected variable(s): {', '.join(bad)}")
        res = M.fit_logit(design, terms)
    finally:
        design.release()
    path = work_path(spark, "scorecard")
    spark.createDataFrame(log, "step int, candidate string, accepted boolean, aic_after double, "
                               "terms array<string>").write.mode("overwrite").parquet(
        f"{path}/selection_log")
    coef = _logit_frame(spark, res, with_converged=False)
    coef.write.mode("overwrite").parquet(f"{path}/coefficients")
    return spark.read.parquet(f"{path}/coefficients")


def _auto_specs(bins_rows) -> tuple[dict[str, BinSpec], dict[str, dict[int, float]]]:
    specs: dict[str, BinSpec] = {}
    woe: dict[str, dict[int, float]] = {}
    for r in bins_rows:
        v = r["var_name"]
        if r["kind"] == "NUM":
            spec = specs.setdefault(v, BinSpec(v, "NUM", 0))
            if r["is_missing"]:
                woe.setdefault(v, {})[0] = r["woe"]
                continue
            if r["ubound"] != INF:
                spec.edges.append(float(r["ubound"]))
            woe.setdefault(v, {})[int(r["clus_num"])] = r["woe"]
        else:
            spec = specs.setdefault(v, BinSpec(v, "CAT", 0))
            if r["is_missing"]:
                woe.setdefault(v, {})[0] = r["woe"]
            else:
                spec.mapping[r["category"]] = int(r["clus_num"])
                woe.setdefault(v, {})[int(r["clus_num"])] = r["woe"]
    for s in specs.values():
        s.edges = sorted(s.edges)
    return specs, woe


def scorecard_from_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    """End to end from raw applications: auto-bin every catalogued variable
    on training rows, keep variables with finite IV of at least 0.02, encode
    train and test, select by forward AIC in descending IV order, fit, and
    report the test KS and AUC. One row per selected term."""
    ws = Workspace(spark, folder)
    cols = set(ws.applications.columns)
    cat = ws.var_catalog.where(F.col("var_type").isin("NUM", "CAT")).select(
        "var_name", "var_type").collect()
    nums = sorted(r["var_name"] for r in cat if r["var_type"] == "NUM" and r["var_name"] in cols)
    cats = sorted(r["var_name"] for r in cat if r["var_type"] == "CAT" and r["var_name"] in cols)
    train = train_rows(ws)
    num_bins = B.auto_bin_many(train, nums, TARGET, **B.AUTO_BIN_DEFAULTS).select(
        "var_name", F.lit("NUM").alias("kind"), "clus_num", "ubound", "is_missing",
        F.lit(None).cast("string").alias("category"), *STAT_COLUMNS)
    cat_bins = B.bin_all_categorical(train, cats, TARGET).select(
        "var_name", F.lit("CAT").alias("kind"), "clus_num", F.lit(None).cast("double").alias("ubound"),
        "is_missing", "category", *STAT_COLUMNS)
    bins = num_bins.unionByName(cat_bins).collect()
    specs, woe = _auto_specs(bins)
    iv: dict[str, float] = {}
    for r in bins:
        if r["iv"] is not None and abs(r["iv"]) != INF:
            iv[r["var_name"]] = iv.get(r["var_name"], 0.0) + r["iv"]
    infinite = {r["var_name"] for r in bins if r["woe"] is not None and abs(r["woe"]) == INF}
    keep = sorted((v for v in iv if iv[v] >= 0.02 and v not in infinite),
                  key=lambda v: (-iv[v], v))
    apps = ws.applications.where(F.col(TARGET).isNotNull() & F.col("sample_set").isin(
        "train", "test"))
    encoded = apps.select("app_id", "sample_set", TARGET, *[
        bin_value(specs[v], v, woe.get(v, {})).alias(f"WOE_{v}") for v in keep])
    columns = [f"WOE_{v}" for v in keep]
    design = M.WeightedDesign(encoded.where(F.col("sample_set") == "train"), columns, TARGET)
    try:
        _, terms = M.select_forward_aic(design, columns, tol=0.05)
        res = M.fit_logit(design, terms)
    finally:
        design.release()
    coefs = dict(zip(res.names, map(float, res.params)))
    test = E.score_rows(encoded.where(F.col("sample_set") == "test"), coefs,
                        keep=["app_id", TARGET])
    buckets = E.score_buckets(test, "prob", 10, [F.col("app_id").asc()])
    ks = E.overall_ks(E.gains_table(buckets, TARGET)).collect()[0]["ks"]
    auc = E.auc_gini(test, "prob", TARGET).collect()[0]
    rows = [(t, float(c), float(p), float(ks), float(auc["auc"]), float(auc["gini"]))
            for t, c, p in zip(res.names, res.params, [res.pvalues[n] for n in res.names])]
    return spark.createDataFrame(rows, "term string, coef double, p_value double, test_ks double, "
                                       "test_auc double, test_gini double")
