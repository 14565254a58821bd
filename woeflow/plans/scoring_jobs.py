"""Encoding, scoring, evaluation and drift jobs over a folder of input tables.

The analysts' accepted bins (the replayed bin registry) define WOE values on
training applications; applications are encoded with them in one projection
and scored with a deployed model's coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from woeflow.functions.columns import safe_ratio
from woeflow.operators import drift as D
from woeflow.operators import evaluate as E
from woeflow.operators.encode import bin_number, bin_value
from woeflow.operators.registry import BinSpec, compile_registry, final_registry
from woeflow.plans.common import TARGET, StoredBins, latest_accepted_grouping
from woeflow.session import work_path
from woeflow.sources.model_store import load_model, save_model, stored_bins_table
from woeflow.sources.tables import Workspace

DEPLOYED_MODEL = "cash_v1"
CHALLENGER_MODEL = "cash_v2"
REQUIRED_FIELDS = ["cus_sex", "other_person_type"]


def encoded_variables(ws: Workspace, specs: dict[str, BinSpec]) -> list[str]:
    """Variables with stored bins that the dictionary flags for modelling:
    numeric ones in table order, then categorical ones in the order their
    stored grouping was made."""
    cat = ws.var_catalog.where((F.col("model") == 1) & F.col("var_type").isin("NUM", "CAT"))
    flagged = {r["var_name"] for r in cat.select("var_name").collect()}
    columns = ws.applications.columns
    chosen = [v for v in specs if v in flagged and v in columns]
    nums = sorted((v for v in chosen if specs[v].var_type == "NUM"), key=columns.index)
    cats = sorted((v for v in chosen if specs[v].var_type == "CAT"),
                  key=lambda v: (specs[v].edit_id, v))
    return nums + cats


def encode_rows(rows: DataFrame, stored: StoredBins, variables: list[str],
                keep: list[str]) -> DataFrame:
    woe = stored.woe()
    return rows.select(*keep, *[bin_value(stored.specs[v], v, woe.get(v, {})).alias(f"WOE_{v}")
                                for v in variables])


def complete_rows(apps: DataFrame) -> DataFrame:
    """Applications with every required field present."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return apps.where(cond)


class Encoded:
    """Applications encoded as WOE columns with the stored analyst bins."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ws = Workspace(spark, folder)
        self.stored = StoredBins(spark, self.ws)
        self.variables = encoded_variables(self.ws, self.stored.specs)
        self.woe_columns = [f"WOE_{v}" for v in self.variables]

    def frame(self) -> DataFrame:
        rows = complete_rows(self.ws.applications)
        return encode_rows(rows, self.stored, self.variables, ["app_id", "sample_set", TARGET])

    def scored(self, model_id: str = DEPLOYED_MODEL) -> DataFrame:
        coefs = E.model_coefficients(self.ws.model_terms, model_id)
        return E.score_rows(self.frame(), coefs, keep=["app_id", "sample_set", TARGET])


def encode_woe_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every complete application with the accepted bins and store
    the WOE matrix partitioned by sample set."""
    enc = Encoded(spark, folder)
    path = work_path(spark, "woe-matrix")
    enc.frame().write.mode("overwrite").partitionBy("sample_set").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("app_id", "sample_set", TARGET, *enc.woe_columns)


def woe_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amount and days past due as the WOE of their stored interval."""
    ws = Workspace(spark, folder)
    stored = StoredBins(spark, ws)
    return encode_rows(ws.applications, stored, ["amount", "max_cpd"], ["app_id"])


def woe_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel and education as the WOE of their stored cluster."""
    ws = Workspace(spark, folder)
    stored = StoredBins(spark, ws)
    return encode_rows(ws.applications, stored, ["channel", "cus_education"], ["app_id"])


def woe_by_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary-flagged variable with stored bins as WOE, all rows."""
    enc = Encoded(spark, folder)
    return encode_rows(enc.ws.applications, enc.stored, enc.variables, ["app_id", TARGET])


def assign_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bin numbers of income and housing (0 for NULL)."""
    ws = Workspace(spark, folder)
    specs = compile_registry(final_registry(ws.bin_edits))
    return ws.applications.select(
        "app_id", bin_number(specs["income"], "income").alias("clus_income"),
        bin_number(specs["housing"], "housing").alias("clus_housing"))


def score_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-odds and probability of every encoded application under cash_v1."""
    return Encoded(spark, folder).scored()


def score_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard points of every encoded application under cash_v1: 600
    points at good:bad odds of 50, 20 more points per doubling of the odds."""
    return E.score_points(Encoded(spark, folder).scored(), "log_odds", 600.0, 50.0, 20.0)


def _labelled_set(scored: DataFrame, sample_set: str) -> DataFrame:
    return scored.where((F.col("sample_set") == sample_set) & F.col(TARGET).isNotNull())


def score_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks and 20 quantile buckets of labelled test applications."""
    test = _labelled_set(Encoded(spark, folder).scored(), "test")
    b = E.score_buckets(test, "prob", 20, [F.col("app_id").asc()])
    return b.select("app_id", "prob", TARGET, "rank", "bucket")


def ks_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gains table (KS and lift) of the test buckets."""
    test = _labelled_set(Encoded(spark, folder).scored(), "test")
    b = E.score_buckets(test, "prob", 20, [F.col("app_id").asc()])
    return E.gains_table(b, TARGET).orderBy("bucket")


def roc_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of labelled validation applications."""
    val = _labelled_set(Encoded(spark, folder).scored(), "validate")
    return E.roc_curve(val, "prob", TARGET)


def auc_gini_job(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and Gini of labelled validation applications."""
    val = _labelled_set(Encoded(spark, folder).scored(), "validate")
    return E.auc_gini(val, "prob", TARGET)


def _train_validate(scored: DataFrame):
    return (scored.where(F.col("sample_set") == "train"),
            scored.where(F.col("sample_set") == "validate"))


def psi_equal_width_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score PSI, train vs validation, on 10 equal-width bins."""
    train, val = _train_validate(Encoded(spark, folder).scored())
    return D.psi_equal_width(train, val, "prob", 10).orderBy("bin")


def psi_quantile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score PSI, train vs validation, on train deciles."""
    train, val = _train_validate(Encoded(spark, folder).scored())
    return D.psi_quantile(train, val, "prob", 10).orderBy("bin")


def _model_variables(ws: Workspace, model_id: str) -> list[str]:
    coefs = E.model_coefficients(ws.model_terms, model_id)
    return sorted(t[len("WOE_"):] for t in coefs if t.startswith("WOE_"))


def variable_ssi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-variable stability of validation bin shares against the stored
    training shares, with the count of validation rows that match no bin."""
    ws = Workspace(spark, folder)
    stored = StoredBins(spark, ws)
    variables = [v for v in _model_variables(ws, DEPLOYED_MODEL) if v in stored.specs]
    expected = stored.stats_frame().where(F.col("var_name").isin(variables)).select(
        "var_name", "clus_num", (F.col("pct_total") / 100.0).alias("expected_pct"))
    val = ws.applications.where(F.col("sample_set") == "validate")
    long = val.select(*[bin_number(stored.specs[v], v).alias(v) for v in variables]).unpivot(
        [], variables, "var_name", "clus_num")
    counts = long.groupBy("var_name", "clus_num").agg(F.count(F.lit(1)).alias("cnt"))
    matched = counts.where(F.col("clus_num").isNotNull())
    unmatched = (counts.where(F.col("clus_num").isNull())
                 .select("var_name", F.col("cnt").alias("_u")))
    terms = D.ssi_terms(expected, matched)
    return (terms.join(unmatched, "var_name", "left")
            .select("var_name", F.col("clus_num").cast("int"), "expected_pct", "actual_pct", "term",
                    "ssi", F.coalesce("_u", F.lit(0)).cast("long").alias("unmatched"))
            .orderBy("var_name", "clus_num"))


def evaluate_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """20-bucket gains table of labelled validation applications under
    cash_v1; the scored rows with rank and bucket, and the overall signed KS,
    are stored alongside."""
    enc = Encoded(spark, folder)
    val = _labelled_set(enc.scored(), "validate")
    b = E.score_buckets(val, "prob", 20, [F.col("app_id").asc(), F.col("log_odds").asc()])
    path = work_path(spark, "evaluate")
    b.select("app_id", "sample_set", TARGET, "log_odds", "prob", "rank", "bucket").write.mode(
        "overwrite").parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    gains = E.gains_table(scored, TARGET)
    E.overall_ks(gains).write.mode("overwrite").parquet(f"{path}/ks")
    return gains.select("bucket", "total", "bad", "good", "bad_rate", "cum_bad_pct",
                        "cum_good_pct", "ks", "lift").orderBy("bucket")


def monitor_population_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score PSI (10 equal-width bins) and per-variable PSI on stored bins,
    training vs validation applications, for cash_v1."""
    enc = Encoded(spark, folder)
    ws = enc.ws
    rows = complete_rows(ws.applications).where(F.col("sample_set").isin("train", "validate"))
    coefs = E.model_coefficients(ws.model_terms, DEPLOYED_MODEL)
    variables = [v for v in _model_variables(ws, DEPLOYED_MODEL) if v in enc.stored.specs]
    woe = enc.stored.woe()
    features = rows.select(
        "sample_set",
        *[bin_value(enc.stored.specs[v], v, woe.get(v, {})).alias(f"WOE_{v}") for v in variables],
        *[bin_number(enc.stored.specs[v], v).alias(f"clus_{v}") for v in variables])
    scored = E.score_rows(features, coefs, keep=["sample_set", *[f"clus_{v}" for v in variables]])
    train, val = _train_validate(scored)
    score_psi = D.psi_equal_width(train, val, "prob", 10).select(
        F.lit("score").alias("name"), "psi").limit(1)
    long = scored.select(F.when(F.col("sample_set") == "train", 1).otherwise(0).alias("_e"),
                         *[F.col(f"clus_{v}").alias(v) for v in variables]).unpivot(
        ["_e"], variables, "var_name", "clus_num").where(F.col("clus_num").isNotNull())
    counts = long.groupBy("var_name", "clus_num").agg(
        F.count_if(F.col("_e") == 1).alias("e"), F.count_if(F.col("_e") == 0).alias("a"))
    w = Window.partitionBy("var_name")
    shares = counts.select("var_name", safe_ratio("e", F.sum("e").over(w)).alias("ep"),
                           safe_ratio("a", F.sum("a").over(w)).alias("ap"))
    var_psi = shares.groupBy("var_name").agg(
        F.sum(D.psi_term("ap", "ep")).alias("psi")).withColumnRenamed("var_name", "name")
    return score_psi.unionByName(var_psi).orderBy("name")


def model_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save cash_v2 with its stored bins and dictionary, reload everything,
    and score validation applications with the reloaded objects."""
    ws = Workspace(spark, folder)
    registry = final_registry(ws.bin_edits)
    stored = StoredBins(spark, ws, registry)
    bins = stored_bins_table(registry, stored.stats_frame())
    terms = ws.model_terms.where(F.col("model_id") == CHALLENGER_MODEL)
    path = work_path(spark, "model")
    save_model(bins, ws.var_catalog, terms, path)

    r_bins, r_dict, r_coefs = load_model(spark, path)
    specs = compile_registry(r_bins.where(F.col("clus_num") > 0).select(
        "var_name", "edit_id", "clus_num", "lbound", "ubound", "category", "var_type"))
    woe: dict[str, dict[int, float | None]] = {}
    for r in r_bins.select("var_name", "clus_num", "woe").distinct().collect():
        woe.setdefault(r["var_name"], {})[int(r["clus_num"])] = r["woe"]
    coefs = {r["term"]: float(r["coef"]) for r in r_coefs.collect()}
    columns = ws.applications.columns
    flagged = {r["var_name"] for r in r_dict.where(
        (F.col("model") == 1) & F.col("var_type").isin("NUM", "CAT")).collect()}
    used = [t[len("WOE_"):] for t in coefs if t.startswith("WOE_")]
    used = [v for v in used if v in specs and v in flagged and v in columns]
    rows = complete_rows(ws.applications).where(F.col("sample_set") == "validate")
    enc = rows.select("app_id", *[bin_value(specs[v], v, woe.get(v, {})).alias(f"WOE_{v}")
                                  for v in used])
    coefs = {t: c for t, c in coefs.items() if t == "intercept" or t[len("WOE_"):] in used}
    return E.score_rows(enc, coefs, keep=["app_id"])


# --------------------------------------------------------------------------
# Stability over time
# --------------------------------------------------------------------------

def _ordered_periods(rows: DataFrame, period: str) -> DataFrame:
    w = Window.orderBy(period)
    return rows.select(period).distinct().withColumn("_pidx", F.row_number().over(w))


def stability_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel groups per application batch, with PSI against the second batch."""
    ws = Workspace(spark, folder)
    rows = ws.applications.where(F.col(TARGET).isNotNull())
    mapping = latest_accepted_grouping(ws.bin_edits, "channel")
    spec = BinSpec("channel", "CAT", 0, mapping={r["category"]: r["cluster"]
                                                 for r in mapping.collect()})
    data = rows.select(F.col("batch_no").alias("period"), bin_number(spec, "channel").alias("clus"),
                       TARGET)
    clusters = spark.createDataFrame([(c,) for c in spec.clusters], "clus_num int")
    has_null = data.where(F.col("clus") == 0).select(F.lit(0).alias("clus_num")).limit(1)
    clusters = clusters.unionByName(has_null)
    out = D.stability_by_period(data, "period", "clus", TARGET, clusters,
                                _ordered_periods(data, "period"), 2)
    return out.select("period", "clus_num", "cnt", "bad", "share", "bad_rate", "period_bad_rate",
                      "psi").orderBy("period", "clus_num")


def _numeric_stability(spark: SparkSession, folder: str, variable: str, monthly: bool,
                       baseline: int) -> DataFrame:
    ws = Workspace(spark, folder)
    specs = compile_registry(final_registry(ws.bin_edits))
    spec = specs[variable]
    rows = ws.applications.where(F.col(TARGET).isNotNull())
    if monthly:
        as_text = F.date_format("app_date", "yyyyMMdd")
        day = F.to_date(as_text, "yyyyMMdd")
        data = rows.select(F.trunc(day, "month").alias("_m"),
                           bin_number(spec, variable).alias("clus"), TARGET)
        months = D.month_range(data, "_m")
        periods = months.select(F.date_format("month", "yyyy-MM").alias("period"), "_pidx")
        data = data.withColumn("period", F.date_format("_m", "yyyy-MM"))
    else:
        data = rows.select(F.col("batch_no").alias("period"),
                           bin_number(spec, variable).alias("clus"), TARGET)
        periods = _ordered_periods(data, "period")
    clusters = spark.createDataFrame([(0,)] + [(c,) for c in spec.clusters], "clus_num int")
    out = D.stability_by_period(data, "period", "clus", TARGET, clusters, periods, baseline)
    return out.select("period", "clus_num", "cnt", "bad", "share", "bad_rate", "period_bad_rate",
                      "psi").orderBy("period", "clus_num")


def stability_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Application-count bins per batch, with PSI against the second batch."""
    return _numeric_stability(spark, folder, "app_count", monthly=False, baseline=2)


def stability_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days-past-due bins per calendar month (empty months included), with
    PSI against the third month."""
    return _numeric_stability(spark, folder, "max_cpd", monthly=True, baseline=3)


def monthly_stability_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted numeric variable's bin shares and bad rates per month
    over all applications, with PSI against the third month."""
    ws = Workspace(spark, folder)
    specs = compile_registry(final_registry(ws.bin_edits))
    nums = sorted(v for v, s in specs.items() if s.var_type == "NUM"
                  and v in ws.applications.columns)
    apps = ws.applications
    wide = apps.select(F.trunc("app_date", "month").alias("month"), TARGET,
                       *[bin_number(specs[v], v).alias(v) for v in nums])
    long = wide.unpivot(["month", TARGET], nums, "var_name", "clus")
    months = D.month_range(apps, "app_date")
    clusters = spark.createDataFrame([(v, c) for v in nums for c in [0, *specs[v].clusters]],
                                     "var_name string, clus_num int")
    out = D.stability_by_period(long, "month", "clus", TARGET, clusters, months, 3,
                                bad_over_labelled=True, by=["var_name"])
    return out.select("var_name", "month", "clus_num", "cnt", "bad", "share", "bad_rate",
                      F.col("period_bad_rate").alias("month_bad_rate"), "psi").orderBy(
        "var_name", "month", "clus_num")



def ks_from_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decile gains table of any prediction column against outcomes: here
    the cash-loan app interest score of cleaned profiles against the sample
    label."""
    from woeflow.plans.assembly_jobs import clean_profiles
    prediction = "ONL_app_hoby_cash_loan_N"
    rows = clean_profiles(Workspace(spark, folder)).where(
        F.col("label").isNotNull() & F.col(prediction).isNotNull())
    b = E.score_buckets(rows, prediction, 10,
                        [F.col("input_key").asc(), F.col("recall_date").asc()])
    return E.gains_table(b, "label").orderBy("bucket")
