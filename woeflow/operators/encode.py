"""Applying stored bins: bin numbers and weight-of-evidence encoding.

Bin lookups compile to column expressions (a ``CASE`` chain over interval
edges for numeric variables, a literal map for categorical ones), so encoding
many variables is a single projection over the rows: no join, no shuffle.
Stored bin tables are small; a categorical grouping larger than
``MAX_LITERAL_CATEGORIES`` is looked up with a join instead.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woeflow.functions.columns import STAT_COLUMNS, with_bin_statistics
from woeflow.operators.binning import interval_index, labelled
from woeflow.operators.registry import BinSpec

MAX_LITERAL_CATEGORIES = 50_000


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def bin_number(spec: BinSpec, c: str | Column, unmatched: str = "null") -> Column:
    """Stored bin number of a value: interval (numeric) or cluster
    (categorical) by exact text; 0 for NULL. Unlisted categories give NULL,
    or the first bin with ``unmatched="first"``."""
    x = F.col(c) if isinstance(c, str) else c
    if spec.var_type == "NUM":
        found = interval_index(x.cast("double"), spec.edges)
    else:
        pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in spec.mapping.items()))
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
        found = F.try_element_at(lookup, x.cast("string"))
    if unmatched == "first" and spec.clusters:
        found = F.coalesce(found, F.lit(min(spec.clusters)))
    return F.when(x.isNull(), F.lit(0)).otherwise(found).cast("int")


def bin_value(spec: BinSpec, c: str | Column, values: dict[int, float | None],
              unmatched: str = "null") -> Column:
    """Replace a value by a per-bin number (such as WOE) of its stored bin.

    ``values`` maps bin number (0 = NULL bin) to the number; bins absent from
    it give NULL.
    """
    x = F.col(c) if isinstance(c, str) else c
    null_value = _lit(values.get(0))
    if spec.var_type == "NUM":
        bounds = [-float("inf"), *spec.edges, float("inf")]
        expr = None
        for i in range(1, len(bounds)):
            cond = x.cast("double") <= F.lit(bounds[i]) if i < len(bounds) - 1 else F.lit(True)
            v = _lit(values.get(i))
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        found = expr
    else:
        pairs = []
        for cat, clus in spec.mapping.items():
            pairs += [F.lit(cat), _lit(values.get(clus))]
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        found = F.try_element_at(lookup, x.cast("string"))
        if unmatched == "first" and spec.clusters:
            first = _lit(values.get(min(spec.clusters)))
            found = F.when(F.map_contains_key(lookup, x.cast("string")), found).otherwise(first)
    return F.when(x.isNull(), null_value).otherwise(found)


def stored_bin_statistics(rows: DataFrame, specs: dict[str, BinSpec], target: str) -> DataFrame:
    """Bin tables of stored bins over labelled rows (one aggregate for all
    variables).

    NUM: bins 1..k+1 from the edges plus bin 0 for NULL, always listed. CAT:
    every listed cluster plus bin 0 (NULL category) when it has rows;
    unlisted categories are left out. Empty bins have zero counts and NULL
    WOE and IV.
    """
    spark = rows.sparkSession
    names = sorted(specs)
    data = labelled(rows, target).select(
        F.col(target).cast("long").alias("_y"),
        *[bin_number(specs[v], v).alias(v) for v in names])
    long = data.unpivot(["_y"], names, "var_name", "clus_num")
    counts = (long.where(F.col("clus_num").isNotNull())
              .groupBy("var_name", "clus_num")
              .agg(F.count(F.lit(1)).alias("total"), F.sum("_y").cast("long").alias("bad")))
    layout = []
    for v in names:
        s = specs[v]
        bounds = [-float("inf"), *s.edges, float("inf")]
        if s.var_type == "NUM":
            layout.append((v, 0, s.edit_id, s.var_type, None, None, True))
            for i in range(1, len(bounds)):
                layout.append((v, i, s.edit_id, s.var_type, bounds[i - 1], bounds[i], False))
        else:
            for c in s.clusters:
                layout.append((v, c, s.edit_id, s.var_type, None, None, False))
    frame = spark.createDataFrame(
        layout, "var_name string, clus_num int, edit_id bigint, var_type string, "
                "lbound double, ubound double, always boolean")
    full = (frame.join(counts, ["var_name", "clus_num"], "full")
            .where(F.col("edit_id").isNotNull() | (F.col("clus_num") == 0))
            .withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
            .withColumn("bad", F.coalesce("bad", F.lit(0)).cast("long")))
    full = full.withColumn("edit_id", F.coalesce(
        "edit_id", F.lit(None).cast("bigint")))
    ids = spark.createDataFrame([(v, specs[v].edit_id, specs[v].var_type) for v in names],
                                "var_name string, _edit bigint, _type string")
    full = (full.join(F.broadcast(ids), "var_name")
            .withColumn("edit_id", F.col("_edit")).withColumn("var_type", F.col("_type"))
            .drop("_edit", "_type", "always"))
    stats = with_bin_statistics(full, ["var_name"])
    return stats.select("var_name", "clus_num", "edit_id", "var_type", "lbound", "ubound",
                        *STAT_COLUMNS)


def woe_values(stats_rows) -> dict[str, dict[int, float | None]]:
    """Per-variable ``{bin: woe}`` from collected bin statistics rows."""
    out: dict[str, dict[int, float | None]] = {}
    for r in stats_rows:
        out.setdefault(r["var_name"], {})[int(r["clus_num"])] = r["woe"]
    return out


def woe_columns(specs: dict[str, BinSpec], woe: dict[str, dict[int, float | None]],
                variables: list[str], prefix: str = "WOE_") -> list[Column]:
    return [bin_value(specs[v], v, woe.get(v, {})).alias(f"{prefix}{v}") for v in variables]


def bin_columns(specs: dict[str, BinSpec], variables: list[str], prefix: str = "clus_",
                unmatched: str = "null") -> list[Column]:
    return [bin_number(specs[v], v, unmatched).alias(f"{prefix}{v}") for v in variables]
