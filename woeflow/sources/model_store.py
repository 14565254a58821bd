"""Saving and reloading a scorecard: stored bins, dictionary, coefficients.

Bins are stored with exact double edges and WOE values (never display
labels), so a reloaded model scores bit for bit like the saved one. Each part
is a small fixed-schema Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS_SCHEMA = ("var_name string, var_type string, edit_id bigint, clus_num int, "
               "lbound double, ubound double, category string, woe double")


def save_model(bins: DataFrame, dictionary: DataFrame, coefficients: DataFrame, path: str) -> None:
    """Write the three parts under ``path`` (overwriting a previous save)."""
    bins.select(*[c.split()[0] for c in BINS_SCHEMA.split(", ")]).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/bins")
    dictionary.coalesce(1).write.mode("overwrite").parquet(f"{path}/dictionary")
    coefficients.select("model_id", "term", "coef").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/coefficients")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    bins = spark.read.schema(BINS_SCHEMA).parquet(f"{path}/bins")
    dictionary = spark.read.parquet(f"{path}/dictionary")
    coefficients = spark.read.parquet(f"{path}/coefficients")
    return bins, dictionary, coefficients


def stored_bins_table(registry: DataFrame, stats: DataFrame) -> DataFrame:
    """Registry rows with each bin's WOE, plus the NULL bin (clus_num 0) of
    each variable that has one."""
    woe = stats.select("var_name", "clus_num", "woe")
    main = registry.select("var_name", "var_type", "edit_id", "clus_num", "lbound", "ubound",
                           "category").join(woe, ["var_name", "clus_num"], "left")
    zero = stats.where(F.col("clus_num") == 0).select(
        "var_name", "var_type", "edit_id", "clus_num", F.lit(None).cast("double").alias("lbound"),
        F.lit(None).cast("double").alias("ubound"), F.lit(None).cast("string").alias("category"),
        "woe")
    return main.unionByName(zero)
