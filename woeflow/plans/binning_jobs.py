"""Binning jobs over a folder of input tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame. They fit bins on training applications with a known outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.functions.columns import INF, STAT_COLUMNS
from woeflow.operators import binning as B
from woeflow.operators.encode import stored_bin_statistics
from woeflow.operators.registry import (REGISTRY_COLUMNS, compile_registry,
                                        replay_bin_edits)
from woeflow.plans.common import (TARGET, latest_accepted_cutoffs, latest_accepted_grouping,
                                  train_rows)
from woeflow.session import work_path
from woeflow.sources.tables import Workspace

# Categorical variables binned together, and numeric variables auto-binned.
CATEGORICAL_VARIABLES = ["channel", "cus_sex", "cus_education", "other_person_type",
                         "marriage", "housing", "occupation", "province"]
NUMERIC_VARIABLES = ["amount", "income", "age", "balance", "max_cpd", "nocall_day",
                     "ontime_pay", "app_count", "inquiries_3m", "util_ratio", "debt_income_pct"]


def class_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per education category, ranked by bad rate."""
    return B.class_categorical(train_rows(Workspace(spark, folder)), "cus_education", TARGET)


def class_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Income on edges 3000 and 8000 with a separate bin for missing income."""
    return B.class_missing(train_rows(Workspace(spark, folder)), "income", TARGET, [3000.0, 8000.0])


def class_distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fine bins of recent inquiries: one per distinct value, one-class values folded."""
    return B.class_distinct_values(train_rows(Workspace(spark, folder)), "inquiries_3m", TARGET)


def class_quantile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balance deciles on interpolated quantile edges."""
    return B.class_quantile(train_rows(Workspace(spark, folder)), "balance", TARGET, 10)


def class_cutoffs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age bands 18-25, 25-35, 35-45, 45-65; other ages left out."""
    return B.class_cutoffs(train_rows(Workspace(spark, folder)), "age", TARGET,
                           [18.0, 25.0, 35.0, 45.0, 65.0])


def pooling_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge costs of the fine inquiry bins."""
    bins = B.class_distinct_values(train_rows(Workspace(spark, folder)), "inquiries_3m", TARGET)
    return B.pooling_scores(bins).orderBy("clus_num")


def auto_bin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic bins of the debt-to-income percentage with the default rules."""
    bins = B.auto_bin_many(train_rows(Workspace(spark, folder)), ["debt_income_pct"], TARGET,
                           **B.AUTO_BIN_DEFAULTS)
    return bins.select("clus_num", "lbound", "ubound", "is_missing", *STAT_COLUMNS).orderBy(
        "clus_num")


def bin_all_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category bins of every applicant categorical variable."""
    return B.bin_all_categorical(train_rows(Workspace(spark, folder)), CATEGORICAL_VARIABLES,
                                 TARGET)


def bin_all_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic bins of every applicant numeric variable, in one pass."""
    bins = B.auto_bin_many(train_rows(Workspace(spark, folder)), NUMERIC_VARIABLES, TARGET,
                           **B.AUTO_BIN_DEFAULTS)
    return bins.orderBy("var_name", "clus_num")


def iv_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical variables ranked by information value."""
    bins = B.bin_all_categorical(train_rows(Workspace(spark, folder)), CATEGORICAL_VARIABLES,
                                 TARGET)
    return B.iv_ranking(bins).orderBy("rank")


def coarse_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days-past-due bins from edges 0, 7 and 30, with a missing bin."""
    return B.coarse_numeric(train_rows(Workspace(spark, folder)), "max_cpd", TARGET,
                            [0.0, 7.0, 30.0])


def coarse_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contact-person type binned by the analysts' latest accepted grouping."""
    ws = Workspace(spark, folder)
    mapping = latest_accepted_grouping(ws.bin_edits, "other_person_type")
    return B.coarse_categorical(train_rows(ws), "other_person_type", TARGET, mapping)


def expand_category_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed education category with its cluster's statistics."""
    ws = Workspace(spark, folder)
    mapping = latest_accepted_grouping(ws.bin_edits, "cus_education")
    stats = B.coarse_categorical(train_rows(ws), "cus_education", TARGET, mapping)
    return B.expand_category_bins(stats, mapping).orderBy("category")


def update_bin_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every analyst decision into the stored registry, writing each
    version; returns the final registry."""
    ws = Workspace(spark, folder)
    registry = replay_bin_edits(spark, ws.bin_edits, work_path(spark, "bin-registry"))
    return registry.select(*REGISTRY_COLUMNS)


def apply_analyst_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay analyst decisions (writing the registry after each) and compute
    every surviving variable's bin table on training rows."""
    ws = Workspace(spark, folder)
    registry = replay_bin_edits(spark, ws.bin_edits, work_path(spark, "bin-registry"))
    specs = compile_registry(registry)
    stats = stored_bin_statistics(train_rows(ws), specs, TARGET)
    return stats.select("var_name", "clus_num", "edit_id", "total", "bad", "good", "pct_total",
                        "woe", "iv").orderBy("var_name", "clus_num")


def bin_monotonic_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tell analysts which accepted numeric bins break the trend of the bad rate,
    so that they can revisit them before encoding."""
    ws = Workspace(spark, folder)
    specs = compile_registry(replay_bin_edits(spark, ws.bin_edits, work_path(spark, "bin-registry")))
    numeric = [name for name, spec in specs.items() if spec.var_type == "NUM"]
    stats = stored_bin_statistics(train_rows(ws), specs, TARGET)
    return B.bad_rate_trends(stats.where(F.col("var_name").isin(numeric)))


def _catalog_variables(ws: Workspace, model_only: bool) -> list[tuple[str, str]]:
    cols = set(ws.applications.columns)
    cat = ws.var_catalog.where(F.col("var_type").isin("NUM", "CAT"))
    if model_only:
        cat = cat.where(F.col("model") == 1)
    rows = cat.select("var_name", "var_type").collect()
    return sorted((r["var_name"], r["var_type"]) for r in rows if r["var_name"] in cols)


def autobin_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bin every catalogued NUM and CAT variable on training rows, store the
    categorical and numeric bin tables and the IV tables, and summarise each
    variable's bin count and information value."""
    ws = Workspace(spark, folder)
    variables = _catalog_variables(ws, model_only=False)
    cats = [v for v, t in variables if t == "CAT"]
    nums = [v for v, t in variables if t == "NUM"]
    rows = train_rows(ws)
    out_dir = work_path(spark, "autobin")
    summaries = []
    if cats:
        cat_bins = B.bin_all_categorical(rows, cats, TARGET)
        cat_bins.write.mode("overwrite").parquet(f"{out_dir}/categorical_bins")
        cat_bins = spark.read.parquet(f"{out_dir}/categorical_bins")
        summaries.append(_bin_summary(cat_bins, "CAT"))
    if nums:
        num_bins = B.auto_bin_many(rows, nums, TARGET, **B.AUTO_BIN_DEFAULTS)
        num_bins.write.mode("overwrite").parquet(f"{out_dir}/numeric_bins")
        num_bins = spark.read.parquet(f"{out_dir}/numeric_bins")
        summaries.append(_bin_summary(num_bins, "NUM"))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary.write.mode("overwrite").parquet(f"{out_dir}/iv")
    return spark.read.parquet(f"{out_dir}/iv")


def _bin_summary(bins: DataFrame, var_type: str) -> DataFrame:
    finite_iv = F.when(~F.isnan("iv") & (F.abs("iv") != F.lit(INF)), F.col("iv"))
    return bins.where(F.col("total") > 0).groupBy("var_name").agg(
        F.lit(var_type).alias("var_type"), F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.sum(finite_iv).alias("info_val"))


def iv_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Information value of each categorical variable per application month
    (batch), over all labelled applications."""
    ws = Workspace(spark, folder)
    rows = ws.applications.where(F.col(TARGET).isNotNull()).withColumnRenamed("batch_no", "period")
    bins = B.bin_all_categorical(rows, CATEGORICAL_VARIABLES, TARGET, extra_keys=["period"])
    finite_iv = F.when(~F.isnan("iv") & (F.abs("iv") != F.lit(INF)), F.col("iv"))
    return bins.groupBy("period", "var_name").agg(
        F.sum(finite_iv).alias("info_val"), F.sum("total").cast("long").alias("n_rows")
    ).orderBy("period", "var_name")


def approx_quantile_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balance deciles on approximate quantile edges (for very large inputs):
    edges from ``percentile_approx`` within 0.1% rank error, then exact counts."""
    rows = train_rows(Workspace(spark, folder)).where(F.col("balance").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    edges_row = rows.agg(F.percentile_approx("balance", probs, 1000).alias("q")).collect()[0]
    edges = sorted(set(edges_row["q"] or []))
    idx = B.interval_index("balance", edges)
    counts = rows.select(idx.alias("clus_num"), F.col(TARGET).cast("long").alias("_y")).groupBy(
        "clus_num").agg(F.count(F.lit(1)).alias("total"), F.sum("_y").cast("long").alias("bad"))
    bounds = [-INF, *edges, INF]
    frame = spark.createDataFrame([(i, bounds[i - 1], bounds[i]) for i in range(1, len(bounds))],
                                  "clus_num int, lbound double, ubound double")
    return (F.broadcast(frame).join(counts, "clus_num", "left")
            .select("clus_num", "lbound", "ubound",
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("bad", F.lit(0)).cast("long").alias("bad"))
            .orderBy("clus_num"))
