"""Readers for the input tables of a modelling workspace.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "factor_values", "samples", "device_profiles", "applications", "factor_names",
    "clean_rules", "var_catalog", "bin_edits", "model_terms",
)

# Column groups of the applications (modelling) table, in table order.
APPLICATION_ID_COLUMNS = [
    "app_id", "contract_no", "cust_id", "app_date", "app_ts", "product", "channel",
    "branch_code", "province", "sales_id", "batch_no", "sample_set",
]
APPLICATION_NUMERIC_FEATURES = [
    "amount", "term_months", "income", "age", "balance", "max_cpd", "nocall_day",
    "ontime_pay", "app_count", "app_count_30d", "inquiries_3m", "util_ratio",
    "debt_income_pct",
]
APPLICATION_CATEGORICAL_FEATURES = [
    "cus_sex", "cus_education", "other_person_type", "marriage", "housing", "occupation",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file name filter that make a table's files a stream source: a
    table in one file is told from its neighbours by name, a table that is a
    folder is its own source."""
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    alone = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return (folder, f"{name}.parquet") if alone else (path, None)


class Workspace:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
