"""Supervised binning of variables against a 0/1 target.

Every operator here reduces raw rows to per-bin counts with one map-side
combined aggregate, then derives shares, WOE and IV on the (small) bin rows.
Many variables are binned in one pass by unpivoting them into
``(var_name, value)`` rows, so the number of scans does not grow with the
number of variables.

Conventions: numeric bins are right-closed ``(lbound, ubound]``; shares are in
percent; a bin holding only one class has WOE +-infinity and IV +infinity.
Rows with a NULL target never count when fitting bins.
"""

from __future__ import annotations

from functools import reduce

import math


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.functions.columns import INF, STAT_COLUMNS, safe_ratio, with_bin_statistics
from woeflow.functions.ordering import running_sums
from woeflow.functions.quantiles import (LOCAL_HISTOGRAM_LIMIT, exact_quantiles,
                                         interpolated_quantiles)
from woeflow.operators.bin_merge import merge_group
from woeflow.session import checkpoint_root

# Defaults of the automatic binning (auto_bin).
AUTO_BIN_DEFAULTS = dict(tol=100.0, min_pct=5.0, min_bins=2, max_bins=10, init_bins=50)
# From this many distinct values, automatic binning starts from quantile bins.
DISTINCT_PREBIN_LIMIT = 500
# Up to LOCAL_HISTOGRAM_LIMIT distinct values, a variable's value histogram
# (a few MB) is pre-binned inside its merge task; beyond it, quantile edges
# come from the distributed order-statistic lookup.


def labelled(df: DataFrame, target: str) -> DataFrame:
    return df.where(F.col(target).isNotNull())


def _counts(grouped) -> list:
    return [F.count(F.lit(1)).alias("total"), F.sum("_y").cast("long").alias("bad")]


# --------------------------------------------------------------------------
# Categorical variables
# --------------------------------------------------------------------------

def long_categories(df: DataFrame, variables: list[str], target: str) -> DataFrame:
    """Unpivot categorical variables into ``(var_name, category, _y)``."""
    cast = df.select(F.col(target).cast("long").alias("_y"),
                     *[F.col(v).cast("string").alias(v) for v in variables])
    return cast.unpivot(["_y"], variables, "var_name", "category")


def bin_all_categorical(df: DataFrame, variables: list[str], target: str,
                        extra_keys: list[str] | None = None) -> DataFrame:
    """One bin per category (exact text) for each variable; NULL is its own bin.

    Bins are numbered from 1 by ascending bad rate, ties by category text,
    the missing bin last. Nothing is merged. ``extra_keys`` (such as a
    period column) bin each key value separately.
    """
    keys = list(extra_keys or [])
    rows = labelled(df, target)
    cast = rows.select(*keys, F.col(target).cast("long").alias("_y"),
                       *[F.col(v).cast("string").alias(v) for v in variables])
    long = cast.unpivot([*keys, "_y"], variables, "var_name", "category")
    counts = long.groupBy(*keys, "var_name", "category").agg(*_counts(None))
    counts = counts.withColumn("is_missing", F.col("category").isNull())
    stats = with_bin_statistics(counts, [*keys, "var_name"])
    order = Window.partitionBy(*keys, "var_name").orderBy(
        F.col("is_missing").asc(), F.col("bad_rate").asc_nulls_last(), F.col("category").asc())
    stats = stats.withColumn("clus_num", F.row_number().over(order).cast("int"))
    return stats.select(*keys, "var_name", "category", "is_missing", "clus_num", *STAT_COLUMNS)


def class_categorical(df: DataFrame, variable: str, target: str) -> DataFrame:
    """Statistics per category of one variable, ranked by ascending bad rate."""
    out = bin_all_categorical(df, [variable], target)
    return out.select("category", "is_missing", F.col("clus_num").alias("rank"), *STAT_COLUMNS)


def iv_ranking(bins: DataFrame) -> DataFrame:
    """Total information value per variable over its finite bin IVs, ranked
    descending (ties by name). NULL when no bin has a finite IV."""
    finite_iv = F.when(~F.isnan("iv") & (F.abs("iv") != F.lit(INF)), F.col("iv"))
    totals = bins.groupBy("var_name").agg(F.sum(finite_iv).alias("info_val"))
    order = Window.orderBy(F.col("info_val").desc_nulls_last(), F.col("var_name").asc())
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


# --------------------------------------------------------------------------
# Numeric variables on given edges
# --------------------------------------------------------------------------

def interval_index(x, edges: list[float], lowest_inclusive: bool = False,
                   open_ends: bool = True):
    """Column giving the 1-based interval of ``x`` among sorted ``edges``.

    With ``open_ends`` the intervals are (-inf, e1], (e1, e2], ..., (ek, +inf)
    (k + 1 bins). Otherwise they are (e0, e1], ..., (ek-1, ek] (k bins), the
    lowest edge included when ``lowest_inclusive``; values outside give NULL.
    NULL gives NULL.
    """
    x = F.col(x) if isinstance(x, str) else x
    expr = None
    if open_ends:
        for i, e in enumerate(edges):
            cond = x <= F.lit(float(e))
            expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
        last = F.lit(len(edges) + 1)
        expr = last if expr is None else expr.otherwise(last)
        return F.when(x.isNotNull(), expr).cast("int")
    lo = float(edges[0])
    first_cond = (x >= F.lit(lo)) if lowest_inclusive else (x > F.lit(lo))
    expr = F.when(~first_cond, F.lit(None))
    for i, e in enumerate(edges[1:]):
        expr = expr.when(x <= F.lit(float(e)), F.lit(i + 1))
    return expr.cast("int")


def _edge_rows(edges: list[float], open_ends: bool):
    if open_ends:
        bounds = [-INF, *edges, INF]
    else:
        bounds = list(edges)
    return [(i + 1, float(bounds[i]), float(bounds[i + 1])) for i in range(len(bounds) - 1)]


def class_cutoffs(df: DataFrame, variable: str, target: str, edges: list[float]) -> DataFrame:
    """Bins on given edges [e0, e1], (e1, e2], ...; missing and out-of-range
    rows are left out; only bins with rows are listed."""
    rows = labelled(df, target)
    idx = interval_index(variable, sorted(edges), lowest_inclusive=True, open_ends=False)
    counts = (rows.select(idx.alias("clus_num"), F.col(target).cast("long").alias("_y"))
              .where(F.col("clus_num").isNotNull())
              .groupBy("clus_num").agg(*_counts(None)))
    spark = df.sparkSession
    bounds = spark.createDataFrame(_edge_rows(sorted(edges), False),
                                   "clus_num int, lbound double, ubound double")
    stats = with_bin_statistics(counts.join(F.broadcast(bounds), "clus_num"), [])
    return stats.select("clus_num", "lbound", "ubound", *STAT_COLUMNS).orderBy("clus_num")


def class_missing(df: DataFrame, variable: str, target: str, edges: list[float]) -> DataFrame:
    """Bins (-inf, e1], ..., (ek, +inf) plus a final bin for NULL values when
    it has rows; shares over all rows, missing included."""
    rows = labelled(df, target)
    k = len(edges)
    idx = F.coalesce(interval_index(variable, sorted(edges)), F.lit(k + 2))
    counts = (rows.select(idx.alias("clus_num"), F.col(target).cast("long").alias("_y"))
              .groupBy("clus_num").agg(*_counts(None))
              .withColumn("is_missing", F.col("clus_num") == k + 2)
              .withColumn("clus_num", F.when(F.col("is_missing"), F.lit(k + 2))
                          .otherwise(F.col("clus_num")).cast("int")))
    stats = with_bin_statistics(counts, [])
    return stats.select("clus_num", "is_missing", *STAT_COLUMNS).orderBy("clus_num")


def coarse_numeric(df: DataFrame, variable: str, target: str, cutoffs: list[float]) -> DataFrame:
    """Bin table from analyst edges: (-inf, e1], ..., (ek, +inf) numbered
    1..k+1 and bin k+2 for NULL, every bin listed even when empty (zero
    counts, NULL WOE and IV). ``info_val`` sums every IV, infinite included."""
    edges = sorted(set(float(c) for c in cutoffs))
    k = len(edges)
    rows = labelled(df, target)
    idx = F.coalesce(interval_index(variable, edges), F.lit(k + 2))
    counts = (rows.select(idx.alias("clus_num"), F.col(target).cast("long").alias("_y"))
              .groupBy("clus_num").agg(*_counts(None)))
    spark = df.sparkSession
    layout = [(i, lb, ub, False) for i, lb, ub in _edge_rows(edges, True)]
    layout.append((k + 2, None, None, True))
    frame = spark.createDataFrame(layout, "clus_num int, lbound double, ubound double, "
                                          "is_missing boolean")
    full = (F.broadcast(frame).join(counts, "clus_num", "left")
            .withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
            .withColumn("bad", F.coalesce("bad", F.lit(0)).cast("long")))
    stats = with_bin_statistics(full, [])
    stats = stats.withColumn("info_val", F.sum("iv").over(Window.partitionBy(F.lit(1))))
    return stats.select("clus_num", "lbound", "ubound", "is_missing", *STAT_COLUMNS,
                        "info_val").orderBy("clus_num")


def coarse_categorical(df: DataFrame, variable: str, target: str,
                       mapping: DataFrame) -> DataFrame:
    """Bin table from an analyst grouping ``mapping(category, cluster)``.

    Rows with a NULL category form cluster 0; categories not listed are left
    out. One row per cluster with rows, ascending. ``info_val`` sums every IV.
    """
    rows = labelled(df, target).select(F.col(variable).cast("string").alias("category"),
                                       F.col(target).cast("long").alias("_y"))
    # The grouping lists raw categories, which have no size bound: the planner
    # broadcasts it from its estimated size, or shuffles both sides beyond it.
    mapped = rows.join(mapping.select("category", F.col("cluster").cast("int")),
                       "category", "left")
    clus = F.when(F.col("category").isNull(), F.lit(0)).otherwise(F.col("cluster"))
    counts = (mapped.select(clus.alias("clus_num"), "_y").where(F.col("clus_num").isNotNull())
              .groupBy("clus_num").agg(*_counts(None)))
    stats = with_bin_statistics(counts, [])
    stats = stats.withColumn("info_val", F.sum("iv").over(Window.partitionBy(F.lit(1))))
    return stats.select("clus_num", *STAT_COLUMNS, "info_val").orderBy("clus_num")


def expand_category_bins(cluster_stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per listed raw category with its cluster's statistics."""
    m = mapping.select("category", F.col("cluster").cast("int").alias("clus_num"))
    return (m.join(F.broadcast(cluster_stats.select("clus_num", *STAT_COLUMNS)), "clus_num", "left")
             .select("category", "clus_num", *STAT_COLUMNS))


# --------------------------------------------------------------------------
# Numeric variables: distinct values, quantiles, merge costs
# --------------------------------------------------------------------------

def value_histogram(df: DataFrame, variables: list[str], target: str) -> DataFrame:
    """``(var_name, value, total, bad)`` over labelled, non-NULL values."""
    rows = labelled(df, target).select(F.col(target).cast("long").alias("_y"),
                                       *[F.col(v).cast("double").alias(v) for v in variables])
    long = rows.unpivot(["_y"], variables, "var_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("var_name", "value").agg(*_counts(None))


def class_distinct_values(df: DataFrame, variable: str, target: str) -> DataFrame:
    """One bin per distinct value (NULLs left out), each one-class value
    folded into the bin on its left; the lowest value always starts bin 1.

    The bin number is a running count of "starts a bin" flags in value
    order, computed without a single-task window.
    """
    hist = value_histogram(df, [variable], target)
    lowest = hist.groupBy("var_name").agg(F.min("value").alias("_min"))
    flagged = hist.join(F.broadcast(lowest), "var_name").withColumn(
        "_start", ((F.col("value") == F.col("_min"))
                   | ((F.col("bad") > 0) & (F.col("bad") < F.col("total")))).cast("long"))
    numbered = running_sums(flagged, ["var_name"], [F.col("value").asc()],
                            {"clus_num": F.col("_start")})
    bins = numbered.groupBy("var_name", "clus_num").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("total").cast("long").alias("total"), F.sum("bad").cast("long").alias("bad"))
    stats = with_bin_statistics(bins, ["var_name"])
    return stats.select(F.col("clus_num").cast("int"), "min_value", "max_value",
                        *STAT_COLUMNS).orderBy("clus_num")


def class_quantile(df: DataFrame, variable: str, target: str, bins: int = 10) -> DataFrame:
    """Equal-frequency bins on interpolated quantile edges at 0, 1/b, ..., 1.

    The lowest edge is inclusive. Duplicate edges raise ``ValueError``.
    """
    spark = df.sparkSession
    hist = value_histogram(df, [variable], target)
    q = interpolated_quantiles(hist.drop("var_name"), [], "value", "total",
                               [k / bins for k in range(bins + 1)])
    edges = [r["quantile"] for r in sorted(q.collect(), key=lambda r: r["qid"])]
    if len(edges) != bins + 1:
        raise ValueError(f"{variable}: no non-missing values to bin")
    if len(set(edges)) != len(edges):
        raise ValueError(f"{variable}: duplicate quantile edges {edges}")
    rows = labelled(df, target)
    idx = interval_index(variable, edges, lowest_inclusive=True, open_ends=False)
    counts = (rows.select(idx.alias("clus_num"), F.col(target).cast("long").alias("_y"))
              .where(F.col("clus_num").isNotNull()).groupBy("clus_num").agg(*_counts(None)))
    bounds = spark.createDataFrame(_edge_rows(edges, False),
                                   "clus_num int, lbound double, ubound double")
    full = (F.broadcast(bounds).join(counts, "clus_num", "left")
            .withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
            .withColumn("bad", F.coalesce("bad", F.lit(0)).cast("long")))
    stats = with_bin_statistics(full, [])
    return stats.select("clus_num", "lbound", "ubound", *STAT_COLUMNS).orderBy("clus_num")


_MERGED_SCHEMA = T.StructType([
    T.StructField("var_name", T.StringType()), T.StructField("clus_num", T.IntegerType()),
    T.StructField("lbound", T.DoubleType()), T.StructField("ubound", T.DoubleType()),
    T.StructField("total", T.LongType()), T.StructField("bad", T.LongType()),
])


def auto_bin_many(df: DataFrame, variables: list[str], target: str, tol: float = 100.0,
                  min_pct: float = 5.0, min_bins: int = 2, max_bins: int = 10,
                  init_bins: int = 50) -> DataFrame:
    """Supervised binning of many numeric variables in one pass.

    Per variable, over labelled non-NULL rows: start from distinct-value bins
    (one-class values folded left), or, from 500 distinct values up, from
    ``init_bins`` equal-frequency bins (fewer until the interpolated edges
    are unique; empty bins dropped). Then merge greedily (see
    ``greedy_merge``). Edges become (-inf, e1], ..., (ek, +inf); a NULL bin
    is appended when it has rows, and statistics are computed over all rows.

    Raw rows are reduced to a value histogram by one aggregate; quantile
    edges come from distributed order statistics; only the pre-bins (at most
    500 per variable) reach a Python worker, grouped by variable.

    Returns ``var_name, clus_num, lbound, ubound, is_missing, bucket`` and
    the bin statistics, materialised with ``checkpoint`` (the bin table is
    small; the cached histogram is released before returning).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = labelled(df, target).select(F.col(target).cast("long").alias("_y"),
                                       *[F.col(v).cast("double").alias(v) for v in variables])
    long = rows.unpivot(["_y"], variables, "var_name", "value")
    # One aggregate for everything: NULL values form their own histogram row.
    hist_all = long.groupBy("var_name", "value").agg(*_counts(None)).persist()
    try:
        hist = hist_all.where(F.col("value").isNotNull())
        missing = hist_all.where(F.col("value").isNull()).select("var_name", "total", "bad")
        distinct_counts = {r["var_name"]: r["_d"] for r in
                           hist.groupBy("var_name").agg(F.count(F.lit(1)).alias("_d")).collect()}
        few = [v for v, d in distinct_counts.items() if d < DISTINCT_PREBIN_LIMIT]
        many = [v for v, d in distinct_counts.items() if d >= DISTINCT_PREBIN_LIMIT]

        prebins = []
        if few:
            prebins.append(hist.where(F.col("var_name").isin(few)).select(
                "var_name", F.lit("distinct").alias("kind"), F.col("value").alias("upper"),
                "total", "bad"))
        local = [v for v in many if distinct_counts[v] <= LOCAL_HISTOGRAM_LIMIT]
        wide = [v for v in many if distinct_counts[v] > LOCAL_HISTOGRAM_LIMIT]
        if local:
            prebins.append(hist.where(F.col("var_name").isin(local)).select(
                "var_name", F.lit("histogram").alias("kind"), F.col("value").alias("upper"),
                "total", "bad"))
        if wide:
            prebins.append(quantile_prebins(hist.where(F.col("var_name").isin(wide)), init_bins))
        pre = reduce(DataFrame.unionByName, prebins) if prebins else None

        params = dict(tol=tol, min_pct=min_pct, min_bins=min_bins, max_bins=max_bins,
                      init_bins=init_bins)
        merged = (pre.groupBy("var_name").applyInPandas(merge_group(params), _MERGED_SCHEMA)
                  if pre else spark.createDataFrame([], _MERGED_SCHEMA))
        # A variable without any value has its NULL bin alone.
        null_bins = (missing.join(merged.groupBy("var_name").agg(F.max("clus_num").alias("_k")),
                                  "var_name", "left")
                     .select("var_name", (F.coalesce("_k", F.lit(0)) + 1).cast("int").alias("clus_num"),
                             F.lit(None).cast("double").alias("lbound"),
                             F.lit(None).cast("double").alias("ubound"), "total", "bad"))
        all_bins = (merged.withColumn("is_missing", F.lit(False))
                    .unionByName(null_bins.withColumn("is_missing", F.lit(True))))
        stats = with_bin_statistics(all_bins, ["var_name"])
        bucket = F.when(F.col("is_missing"), F.lit("NA")).otherwise(F.concat(
            F.lit("("), edge_text("lbound"), F.lit(", "), edge_text("ubound"), F.lit("]")))
        out = stats.select("var_name", "clus_num", "lbound", "ubound", "is_missing",
                           bucket.alias("bucket"), *STAT_COLUMNS)
        return out.checkpoint(eager=True)
    finally:
        hist_all.unpersist()


def largest_unique_grid(n: int, heavy: list[tuple[int, int]], init_bins: int) -> int:
    """Largest b <= init_bins whose interpolated quantile edges at k/b,
    k = 0..b, are all distinct, for n values.

    The interpolated quantile at position p * (n - 1) is constant exactly
    where both neighbouring order statistics fall in one block of equal
    values, so two consecutive edges coincide only when one block
    ``(first, last)`` of order statistics holds both positions. Only blocks
    spanning at least (n - 1) / init_bins positions can, so ``heavy`` lists
    just those. b = 1 (minimum to maximum) is unique whenever the values are
    not all equal.
    """
    for b in range(init_bins, 1, -1):
        positions = [(k / b) * (n - 1) for k in range(b + 1)]
        block = []
        for pos in positions:
            lo, hi = math.floor(pos), math.ceil(pos)
            block.append(next((i for i, (f, last) in enumerate(heavy) if f <= lo and hi <= last),
                              None))
        if all(a is None or a != c for a, c in zip(block, block[1:])):
            return b
    return 1


def quantile_prebins(hist: DataFrame, init_bins: int) -> DataFrame:
    """Equal-frequency pre-bins of each variable's value histogram on the
    largest grid of at most ``init_bins`` bins with unique interpolated
    edges, lowest edge included, empty bins dropped.

    The grid size comes from the few heavy values (see
    ``largest_unique_grid``), found with one filter and a bounded join;
    only the chosen grid's quantiles are computed. Returns
    ``(var_name, kind, upper, total, bad)`` per non-empty pre-bin.
    """
    spark = hist.sparkSession
    sizes = hist.groupBy("var_name").agg(F.sum("total").cast("long").alias("_n"))
    heavy = (hist.join(F.broadcast(sizes), "var_name")
             .where(F.col("total") - 1 >= F.floor((F.col("_n") - 1) / F.lit(init_bins)))
             .select(F.col("var_name").alias("_hv"), F.col("value").alias("_hval"),
                     F.col("total").alias("_htotal")))
    others = hist.select("var_name", "value", F.col("total").alias("_t"))
    below = (F.broadcast(heavy).join(others, (F.col("var_name") == F.col("_hv"))
                                     & (F.col("value") < F.col("_hval")), "left")
             .groupBy("_hv", "_hval", "_htotal")
             .agg(F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("_before")))
    blocks: dict[str, list[tuple[int, int]]] = {}
    sizes_by_var: dict[str, int] = {}
    for r in below.collect():
        blocks.setdefault(r["_hv"], []).append(
            (int(r["_before"]), int(r["_before"]) + int(r["_htotal"]) - 1))
    for r in sizes.collect():
        sizes_by_var[r["var_name"]] = int(r["_n"])
    grid_rows = []
    for v, n in sizes_by_var.items():
        b = largest_unique_grid(n, sorted(blocks.get(v, [])), init_bins)
        grid_rows += [(v, k, k / b) for k in range(b + 1)]
    probs = spark.createDataFrame(grid_rows, "var_name string, qid int, p double")
    quant = exact_quantiles(hist, ["var_name"], "value", "total", probs)
    edges = quant.select("var_name", F.col("qid").alias("k"), F.col("quantile").alias("edge"))
    w = Window.partitionBy("var_name").orderBy("k")
    intervals = (edges.withColumn("lo", F.lag("edge").over(w)).where(F.col("k") > 0)
                 .withColumn("lo", F.when(F.col("k") == 1, F.lit(-INF)).otherwise(F.col("lo"))))
    intervals = intervals.select(F.col("var_name").alias("_ivar"), "lo", "edge")
    cond = ((F.col("var_name") == F.col("_ivar"))
            & (F.col("value") > F.col("lo")) & (F.col("value") <= F.col("edge")))
    return (hist.join(F.broadcast(intervals), cond, "inner")
            .groupBy("var_name", "edge")
            .agg(F.sum("total").cast("long").alias("total"), F.sum("bad").cast("long").alias("bad"))
            .select("var_name", F.lit("quantile").alias("kind"), F.col("edge").alias("upper"),
                    "total", "bad"))


def edge_text(c):
    """An edge as display text: -inf, inf, or the number."""
    x = F.col(c)
    return (F.when(x == F.lit(-INF), F.lit("-inf")).when(x == F.lit(INF), F.lit("inf"))
            .otherwise(x.cast("string")))


def pooling_scores(bins: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Merge cost of each bin with the previous one, plus running counts.

    ``bins`` needs clus_num, total, bad, pct_bad, pct_good and iv.
    f_standalone = 1e4 * (iv + previous iv); f_combine = 1e4 * IV of the two
    merged (shares over the same totals); f_loss = f_standalone - f_combine;
    all NULL for the first bin.
    """
    by = list(by or [])
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy("clus_num")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pb = F.col("pct_bad") + F.lag("pct_bad").over(w)
    pg = F.col("pct_good") + F.lag("pct_good").over(w)
    from woeflow.functions.columns import iv_expr, woe_expr
    merged_iv = iv_expr(pb, pg, woe_expr(pb, pg))
    out = bins.select(
        *by, "clus_num",
        (F.lit(1e4) * (F.col("iv") + F.lag("iv").over(w))).alias("f_standalone"),
        (F.lit(1e4) * merged_iv).alias("f_combine"),
        F.sum("bad").over(run).cast("long").alias("cum_bad"),
        F.sum("total").over(run).cast("long").alias("cum_total"),
    )
    out = out.withColumn("f_loss", F.col("f_standalone") - F.col("f_combine"))
    out = out.withColumn("cum_bad_rate", safe_ratio("cum_bad", "cum_total"))
    return out.select(*by, "clus_num", "f_standalone", "f_combine", "f_loss", "cum_bad",
                      "cum_total", "cum_bad_rate")


# --------------------------------------------------------------------------
# Review of stored bins

def bad_rate_trends(bins: DataFrame) -> DataFrame:
    """Whether the bad rate of each variable's numeric bins only rises or only falls.

    ``bins`` has var_name, clus_num, total and bad. The NULL bin (0) and empty
    bins are skipped, and rates are compared as exact fractions. ``trend`` is
    rising, falling, flat or mixed; ``breaks`` lists the bins where the rate turns
    against its latest change. A variable without filled bins is flat.
    """
    filled = (F.col("clus_num") > 0) & (F.col("total") > 0)
    in_order = Window.partitionBy("var_name").orderBy("clus_num")
    bad, total = (F.col(c).cast("decimal(18,0)") for c in ("bad", "total"))
    step = F.signum(bad * F.lag(total).over(in_order) - F.lag(bad).over(in_order) * total).cast("int")
    latest = F.last(F.when(F.col("step") != 0, F.col("step")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = bins.where(filled).withColumn("step", step).withColumn("latest", latest)
    found = steps.groupBy("var_name").agg(
        F.count("*").cast("int").alias("n_bins"),
        F.coalesce(F.max(F.col("step") > 0), F.lit(False)).alias("rises"),
        F.coalesce(F.max(F.col("step") < 0), F.lit(False)).alias("falls"),
        F.array_sort(F.collect_list(F.when(F.col("step") == -F.col("latest"), F.col("clus_num").cast("int")))).alias("breaks"))
    trend = (F.when(F.col("rises") & F.col("falls"), "mixed").when(F.col("rises"), "rising")
             .when(F.col("falls"), "falling").otherwise("flat"))
    return (bins.select("var_name").distinct().join(found, "var_name", "left")
            .select("var_name", F.coalesce("n_bins", F.lit(0)).alias("n_bins"), trend.alias("trend"),
                    (trend != "mixed").alias("monotone"),
                    F.coalesce("breaks", F.array().cast("array<int>")).alias("breaks")))
