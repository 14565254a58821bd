"""Input/output jobs: scans, partitioned writes, exports, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.session import work_path
from woeflow.sources import files
from woeflow.sources.tables import (APPLICATION_CATEGORICAL_FEATURES,
                                    APPLICATION_NUMERIC_FEATURES, Workspace)

CLIENT = "lark_credit"


def scan_sample_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """One client's sample rows (the filter is pushed into the scan)."""
    return Workspace(spark, folder).samples.where(F.col("customer_name") == F.lit(CLIENT))


def write_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long feature rows written partitioned by recall month (yyyyMM),
    replacing only the months written, and read back."""
    rows = Workspace(spark, folder).factor_values
    out = rows.withColumn("recall_month", F.date_format("recall_date", "yyyyMM"))
    path = work_path(spark, "factor-values-by-month")
    files.write_partitioned(out, path, "recall_month")
    schema = T.StructType(out.schema.fields)
    return spark.read.schema(schema).parquet(path).select(*out.columns)


def client_summary(samples: DataFrame) -> DataFrame:
    """Per client: rows, distinct samples, bad rows and unlabelled rows."""
    keyed = F.struct("input_key", "recall_date")
    return samples.groupBy("customer_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct(keyed).cast("long").alias("n_keys"),
        F.count_if(F.col("label") == 1).cast("long").alias("n_bad"),
        F.count_if(F.col("label").isNull()).cast("long").alias("n_unlabelled"))


def export_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client sample summary exported as tab-separated text, read back."""
    summary = client_summary(Workspace(spark, folder).samples)
    path = work_path(spark, "client-summary")
    files.export_delimited(summary, path, "\t")
    return files.read_export(spark, path, "customer_name string, n_rows bigint, n_keys bigint, "
                                          "n_bad bigint, n_unlabelled bigint", "\t")


STAGED_COLUMNS = ["sample_set", *APPLICATION_NUMERIC_FEATURES, *APPLICATION_CATEGORICAL_FEATURES,
                  "target"]


def stage_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the modelling sets without id columns, one table per set, and
    reload them with the same schema."""
    apps = Workspace(spark, folder).applications.select(*STAGED_COLUMNS)
    root = work_path(spark, "staged-sets")
    files.stage_sets(apps, "sample_set", root)
    sets = [r[0] for r in apps.select("sample_set").distinct().collect()]
    return files.reload_sets(spark, root, "sample_set", sets, apps.schema)


def select_model_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling table without id columns and the excluded candidate."""
    apps = Workspace(spark, folder).applications
    ids = ["app_id", "contract_no", "cust_id", "app_date", "app_ts", "product", "channel",
           "branch_code", "province", "sales_id", "batch_no", "sample_set"]
    return apps.drop(*ids, "app_count_30d")


def select_by_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key, dictionary-flagged NUM/CAT variables present in the table, and
    target."""
    ws = Workspace(spark, folder)
    apps = ws.applications
    rows = ws.var_catalog.where((F.col("model") == 1) & F.col("var_type").isin("NUM", "CAT")) \
        .select("var_name", "var_type").collect()
    kind = {r["var_name"]: r["var_type"] for r in rows}
    nums = [c for c in apps.columns if kind.get(c) == "NUM"]
    cats = [c for c in apps.columns if kind.get(c) == "CAT"]
    return apps.select("app_id", *nums, *cats, "target")


def drop_null_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with gender and contact-person type present."""
    return Workspace(spark, folder).applications.dropna(subset=["cus_sex", "other_person_type"])


def split_samples(df: DataFrame, key: str, seed: int = 100, holdout: float = 0.3) -> DataFrame:
    """Repeatable split by a seeded 64-bit hash of the key: the same key
    always lands on the same side, whatever the partitioning or order."""
    bits = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = bits.cast("double") / F.lit(float(2 ** 63))
    return df.select(key, F.when(u < holdout, "holdout").otherwise("fit").alias("part"))


def split_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training applications split 70/30 into fit and holdout by app id."""
    apps = Workspace(spark, folder).applications.where(F.col("sample_set") == "train")
    return split_samples(apps, "app_id", 100, 0.3)
