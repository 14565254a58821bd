"""The bin registry: analysts' coarse-classing decisions as stored bins.

Each analyst edit names a variable and either interior edges (numeric) or a
category-to-cluster grouping (categorical), and a decision. Replaying the
edits in time order, an edit removes the variable's stored bins and, when
accepted, stores its own. The registry is small (it is written by people),
so it is collected once to compile bin lookups into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from woeflow.functions.columns import INF

REGISTRY_COLUMNS = ["var_name", "edit_id", "clus_num", "lbound", "ubound", "category"]
REGISTRY_SCHEMA = ("var_name string, edit_id bigint, clus_num int, lbound double, "
                   "ubound double, category string, var_type string")


def edit_order(bin_edits: DataFrame) -> list:
    return [F.col("edited_at").asc(), F.col("edit_id").asc()]


def edit_bins(bin_edits: DataFrame) -> DataFrame:
    """The bins each edit would store: NUM edits give (-inf, e1], ...,
    (ek, +inf) from their distinct sorted cutoffs, numbered 1..k+1; CAT edits
    give one row per listed category with its cluster."""
    num = bin_edits.where(F.col("var_type") == "NUM").select(
        "edit_id", "var_name", "var_type",
        F.array_sort(F.array_distinct(F.coalesce(F.col("cutoffs"),
                                                 F.array().cast("array<double>")))).alias("_e"))
    num = num.select("edit_id", "var_name", "var_type", "_e",
                     F.explode(F.sequence(F.lit(0), F.size("_e"))).alias("_i"))
    num = num.select(
        "var_name", "edit_id", (F.col("_i") + 1).cast("int").alias("clus_num"),
        F.when(F.col("_i") == 0, F.lit(-INF)).otherwise(
            F.element_at("_e", F.col("_i"))).alias("lbound"),
        F.when(F.col("_i") == F.size("_e"), F.lit(INF)).otherwise(
            F.element_at("_e", F.col("_i") + 1)).alias("ubound"),
        F.lit(None).cast("string").alias("category"), "var_type")
    cat = bin_edits.where(F.col("var_type") == "CAT").select(
        "var_name", "edit_id", "var_type", F.explode("groups").alias("_g"))
    cat = cat.select("var_name", "edit_id", F.col("_g.cluster").cast("int").alias("clus_num"),
                     F.lit(None).cast("double").alias("lbound"),
                     F.lit(None).cast("double").alias("ubound"),
                     F.col("_g.category").alias("category"), "var_type")
    return num.unionByName(cat)


def latest_edits(bin_edits: DataFrame) -> DataFrame:
    """Each variable's last edit in time order (ties by edit_id), kept only
    when accepted: the net effect of replaying every decision."""
    w = Window.partitionBy("var_name").orderBy(F.col("edited_at").desc(), F.col("edit_id").desc())
    last = bin_edits.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return last.where(F.col("decision") == 1).drop("_r")


def final_registry(bin_edits: DataFrame) -> DataFrame:
    """The registry after all decisions, without staging each version."""
    kept = latest_edits(bin_edits).select("edit_id")
    return edit_bins(bin_edits).join(F.broadcast(kept), "edit_id", "inner").select(
        *REGISTRY_COLUMNS, "var_type")


def update_bin_registry(registry: DataFrame, new_bins: DataFrame, var_name: str,
                        decision: int) -> DataFrame:
    """Remove every stored row of ``var_name``; add ``new_bins`` if accepted."""
    kept = registry.where(F.col("var_name") != F.lit(var_name))
    if decision == 1:
        return kept.unionByName(new_bins.select(*REGISTRY_COLUMNS, "var_type"))
    return kept


def registry_versions(bin_edits: DataFrame) -> DataFrame:
    """Every version of the registry, one per decision, as rows tagged
    ``version`` (1 = after the first decision in time order).

    An accepted edit's bins are live from its own version up to (not
    including) the next edit of the same variable; a rejected edit only ends
    the previous one. Each edit's bins are expanded over that version range,
    so the rows are exactly the union of all stored versions.
    """
    order = Window.orderBy(F.col("edited_at").asc(), F.col("edit_id").asc())
    ranked = bin_edits.select("edit_id", "var_name", "decision", "edited_at").withColumn(
        "_v", F.row_number().over(order))
    ranked = ranked.withColumn("_last", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    nxt = Window.partitionBy("var_name").orderBy("_v")
    spans = (ranked.withColumn("_until", F.lead("_v").over(nxt) - 1)
             .withColumn("_until", F.coalesce("_until", "_last"))
             .where(F.col("decision") == 1)
             .select("edit_id", "_v", "_until"))
    bins = edit_bins(bin_edits).join(spans, "edit_id")
    return bins.select(*REGISTRY_COLUMNS, "var_type",
                       F.explode(F.sequence("_v", "_until")).alias("version"))


def replay_bin_edits(spark: SparkSession, bin_edits: DataFrame, out_dir: str) -> DataFrame:
    """Replay decisions in time order and store the registry after each one.

    All versions are written in one job, partitioned by ``version``; the
    last version is read back (partition pruning reads only it).
    """
    versions = registry_versions(bin_edits)
    versions.write.mode("overwrite").partitionBy("version").parquet(out_dir)
    last = bin_edits.count()
    stored = spark.read.schema(REGISTRY_SCHEMA + ", version int").parquet(out_dir)
    return stored.where(F.col("version") == F.lit(last)).drop("version")


@dataclass
class BinSpec:
    """Compiled bins of one variable."""
    var_name: str
    var_type: str
    edit_id: int
    edges: list[float] = field(default_factory=list)            # NUM interior edges
    mapping: dict[str, int] = field(default_factory=dict)        # CAT category -> cluster

    @property
    def clusters(self) -> list[int]:
        if self.var_type == "NUM":
            return list(range(1, len(self.edges) + 2))
        return sorted(set(self.mapping.values()))


def compile_registry(registry: DataFrame) -> dict[str, BinSpec]:
    """Collect the (small) registry into per-variable bin specs."""
    specs: dict[str, BinSpec] = {}
    rows = registry.select(*REGISTRY_COLUMNS, "var_type").collect()
    for r in sorted(rows, key=lambda r: (r["var_name"], r["clus_num"] or 0)):
        spec = specs.setdefault(r["var_name"], BinSpec(r["var_name"], r["var_type"], r["edit_id"]))
        if r["var_type"] == "NUM":
            if r["ubound"] is not None and r["ubound"] != INF:
                spec.edges.append(float(r["ubound"]))
        elif r["category"] is not None and r["category"] not in spec.mapping:
            spec.mapping[r["category"]] = int(r["clus_num"])
    for spec in specs.values():
        spec.edges = sorted(set(spec.edges))
    return specs
