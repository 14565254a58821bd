"""Exact interpolated quantiles from a distributed value histogram.

``percentile`` keeps every distinct value of a group in one aggregation
buffer. Here the work stays distributed instead:

1. the caller supplies a histogram ``(group..., value, count)`` (a map-side
   combined ``groupBy``);
2. a distributed running sum gives each distinct value the range of order
   statistics it covers;
3. the wanted order statistics (a small table) are matched to the covering
   histogram rows by an equi-join on a coarse index bucket plus a range
   filter, so each lookup touches a bounded number of rows.

Interpolation follows the linear rule at position p * (n - 1) between order
statistics, computed as numpy does (``a + (b - a) * t`` below t = 0.5,
``b - (b - a) * (1 - t)`` from there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.functions.ordering import running_sums

# Index buckets per group: bounds how many rows one lookup scans (n / this)
# and how far one heavy value is exploded (at most this many copies).
INDEX_BUCKETS = 4096


def _null_safe_cond(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def order_statistic_ranges(hist: DataFrame, by: list[str], value: str, count: str) -> DataFrame:
    """Histogram rows with ``_first``/``_last``: the 0-based order statistics
    each distinct value covers within its group."""
    cum = running_sums(hist, by, [F.col(value).asc()], {"_cum": F.col(count).cast("long")})
    return (cum.withColumn("_first", F.col("_cum") - F.col(count))
               .withColumn("_last", F.col("_cum") - 1)
               .drop("_cum"))


def exact_quantiles(hist: DataFrame, by: list[str], value: str, count: str,
                    probs: DataFrame) -> DataFrame:
    """Interpolated quantiles for many probabilities per group.

    ``probs`` has an id column ``qid`` and a probability ``p``, and either the
    ``by`` columns (probabilities per group) or none of them (the same
    probabilities for every group). Returns ``by + [qid, p, quantile]``.
    Groups with no rows produce no quantiles.
    """
    single = not by
    if single:
        hist = hist.withColumn("_grp", F.lit(0))
        by = ["_grp"]
    if not all(b in probs.columns for b in by):
        probs = probs.withColumn("_all", F.lit(0))
        groups_key = "_all"
    else:
        groups_key = None

    sizes = hist.groupBy(*by).agg(F.sum(count).cast("long").alias("_n"))
    if groups_key:
        sizes_k = sizes.withColumn("_all", F.lit(0))
        wanted = sizes_k.join(F.broadcast(probs), "_all", "inner").drop("_all")
    else:
        wanted = sizes.join(probs, _null_safe_cond(sizes, probs, by), "inner").drop(
            *[probs[b] for b in by])
    pos = F.col("p") * (F.col("_n") - 1)
    wanted = (wanted.withColumn("_lo", F.floor(pos).cast("long"))
                    .withColumn("_t", pos - F.floor(pos))
                    .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
                    .withColumn("_width", F.greatest(
                        F.lit(1), F.ceil(F.col("_n") / F.lit(INDEX_BUCKETS))).cast("long")))

    needed = (wanted.select(*[F.col(b).alias(f"_n_{b}") for b in by], "_width",
                            F.col("_lo").alias("_idx"))
              .unionByName(wanted.select(*[F.col(b).alias(f"_n_{b}") for b in by], "_width",
                                         F.col("_hi").alias("_idx")))
              .distinct()
              .withColumn("_nbucket", F.floor(F.col("_idx") / F.col("_width")).cast("long"))
              .drop("_width"))

    widths = sizes.select(*[F.col(b).alias(f"_w_{b}") for b in by], F.greatest(
        F.lit(1), F.ceil(F.col("_n") / F.lit(INDEX_BUCKETS))).cast("long").alias("_w"))
    ranges = order_statistic_ranges(hist.select(*by, value, count), by, value, count)
    ranges = ranges.join(F.broadcast(widths),
                         [F.col(b).eqNullSafe(F.col(f"_w_{b}")) for b in by], "inner")
    ranges = ranges.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("_first") / F.col("_w")).cast("long"),
        F.floor(F.col("_last") / F.col("_w")).cast("long"))))

    cond = [F.col(b).eqNullSafe(F.col(f"_n_{b}")) for b in by] + [
        F.col("_bucket") == F.col("_nbucket"),
        F.col("_first") <= F.col("_idx"), F.col("_last") >= F.col("_idx")]
    stats = ranges.join(F.broadcast(needed), cond, "inner").select(
        *[F.col(f"_n_{b}").alias(b) for b in by], "_idx", F.col(value).alias("_v"))

    lo = stats.select(*[F.col(b).alias(f"_l_{b}") for b in by],
                      F.col("_idx").alias("_lo_idx"), F.col("_v").alias("_a"))
    hi = stats.select(*[F.col(b).alias(f"_h_{b}") for b in by],
                      F.col("_idx").alias("_hi_idx"), F.col("_v").alias("_b"))
    out = wanted.join(lo, [F.col(b).eqNullSafe(F.col(f"_l_{b}")) for b in by]
                      + [F.col("_lo") == F.col("_lo_idx")], "inner")
    out = out.join(hi, [F.col(b).eqNullSafe(F.col(f"_h_{b}")) for b in by]
                   + [F.col("_hi") == F.col("_hi_idx")], "inner")
    a, b, t = F.col("_a"), F.col("_b"), F.col("_t")
    q = F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t))
    q = F.when(a == b, a).otherwise(q)
    keep = [] if single else by
    return out.select(*keep, "qid", "p", q.alias("quantile"))



# Up to this many distinct values, a group's histogram is small enough (a few
# MB) to compute its quantiles inside one grouped task.
LOCAL_HISTOGRAM_LIMIT = 200_000


def interpolated_quantiles(hist: DataFrame, by: list[str], value: str, count: str,
                           probs: list[float]) -> DataFrame:
    """The same probabilities' interpolated quantiles for every group of a
    histogram. Groups whose distinct-value count (checked first) is at most
    ``LOCAL_HISTOGRAM_LIMIT`` are computed in one grouped pandas task each;
    larger groups use the distributed order-statistic lookup. Returns
    ``by + [qid, p, quantile]``."""
    from woeflow.operators.bin_merge import histogram_quantiles

    spark = hist.sparkSession
    single = not by
    if single:
        hist = hist.withColumn("_grp", F.lit(0))
        by = ["_grp"]
    sizes = hist.groupBy(*by).agg(F.count(F.lit(1)).alias("_d")).collect()
    small = [tuple(r[b] for b in by) for r in sizes if r["_d"] <= LOCAL_HISTOGRAM_LIMIT]
    large = [tuple(r[b] for b in by) for r in sizes if r["_d"] > LOCAL_HISTOGRAM_LIMIT]
    probs = [float(p) for p in probs]
    parts = []
    if small:
        schema = (hist.select(*by).schema.add("qid", T.IntegerType())
                  .add("p", T.DoubleType()).add("quantile", T.DoubleType()))

        def run(pdf):
            import pandas as pd
            pdf = pdf.sort_values(value, kind="mergesort")
            q = histogram_quantiles(pdf[value].to_numpy(dtype=float),
                                    pdf[count].to_numpy(dtype=float), probs)
            out = pd.DataFrame({b: [pdf[b].iloc[0]] * len(probs) for b in by})
            out["qid"] = range(len(probs))
            out["p"] = probs
            out["quantile"] = q
            return out

        keys = spark.createDataFrame(small, hist.select(*by).schema)
        rows = hist.join(F.broadcast(keys), by, "left_semi") if not single else hist
        parts.append(rows.select(*by, value, count).groupBy(*by).applyInPandas(run, schema))
    if large:
        keys = spark.createDataFrame(large, hist.select(*by).schema)
        table = spark.createDataFrame(list(enumerate(probs)), "qid int, p double")
        parts.append(exact_quantiles(hist.join(F.broadcast(keys), by, "left_semi"), by, value,
                                     count, table))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out.drop("_grp") if single else out
