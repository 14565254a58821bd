"""Shared inputs of the jobs: training rows, analyst groupings, stored bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.operators.encode import stored_bin_statistics
from woeflow.operators.registry import BinSpec, compile_registry, final_registry
from woeflow.sources.tables import Workspace

TARGET = "target"


def train_rows(ws: Workspace) -> DataFrame:
    """Training applications with a known outcome; repeated rows count."""
    apps = ws.applications
    return apps.where((F.col("sample_set") == "train") & F.col(TARGET).isNotNull())


def latest_accepted_grouping(bin_edits: DataFrame, var_name: str) -> DataFrame:
    """Category-to-cluster rows of the latest accepted edit of a categorical
    variable (by edit time, ties by edit id)."""
    accepted = bin_edits.where((F.col("var_name") == var_name) & (F.col("decision") == 1))
    latest = accepted.orderBy(F.col("edited_at").desc(), F.col("edit_id").desc()).limit(1)
    return latest.select(F.explode("groups").alias("g")).select(
        F.col("g.category").alias("category"), F.col("g.cluster").cast("int").alias("cluster"))


def latest_accepted_cutoffs(bin_edits: DataFrame, var_name: str) -> list[float]:
    accepted = bin_edits.where((F.col("var_name") == var_name) & (F.col("decision") == 1))
    row = accepted.orderBy(F.col("edited_at").desc(), F.col("edit_id").desc()).limit(1).collect()
    return sorted(set(row[0]["cutoffs"] or [])) if row else []


class StoredBins:
    """The analysts' accepted bins and their statistics on training rows.

    ``specs`` compiles the registry into lookups; ``stats`` is the per-bin
    table (collected: it has a handful of rows per variable).
    """

    def __init__(self, spark: SparkSession, ws: Workspace, registry: DataFrame | None = None):
        self.spark = spark
        reg = registry if registry is not None else final_registry(ws.bin_edits)
        self.specs: dict[str, BinSpec] = compile_registry(reg)
        self.stats_df = stored_bin_statistics(train_rows(ws), self.specs, TARGET)
        self._rows = None

    @property
    def rows(self):
        if self._rows is None:
            self._rows = self.stats_df.collect()
        return self._rows

    def woe(self) -> dict[str, dict[int, float | None]]:
        out: dict[str, dict[int, float | None]] = {}
        for r in self.rows:
            out.setdefault(r["var_name"], {})[int(r["clus_num"])] = r["woe"]
        return out

    def pct_total(self) -> dict[str, dict[int, float | None]]:
        out: dict[str, dict[int, float | None]] = {}
        for r in self.rows:
            out.setdefault(r["var_name"], {})[int(r["clus_num"])] = r["pct_total"]
        return out

    def stats_frame(self) -> DataFrame:
        """The collected statistics as a small DataFrame (no recomputation)."""
        return self.spark.createDataFrame(self.rows, self.stats_df.schema)
