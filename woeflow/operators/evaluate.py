"""Scoring and discrimination: log-odds, score buckets, gains (KS, lift),
ROC points and AUC/Gini.

Global orderings (ranks, ROC running sums) use the range-partitioned running
sums of ``functions.ordering``; per-bucket tables are tiny and use plain
windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woeflow.functions.columns import INF, bucket_from_rank, safe_ratio, sigmoid
from woeflow.functions.ordering import row_numbers, running_sums


def score_rows(df: DataFrame, coefficients: dict[str, float], intercept_term: str = "intercept",
               keep: list[str] | None = None) -> DataFrame:
    """log_odds = intercept + sum(coef * feature), a NULL feature adding 0;
    prob = 1 / (1 + exp(-log_odds)). Terms other than the intercept name
    columns of ``df``. Terms are added in name order, so the same
    coefficients give bit-identical scores however they were loaded."""
    terms = sorted(t for t in coefficients if t != intercept_term)
    log_odds = F.lit(float(coefficients.get(intercept_term, 0.0)))
    for t in terms:
        log_odds = log_odds + F.coalesce(F.col(t) * F.lit(float(coefficients[t])), F.lit(0.0))
    out = df.select(*(keep or []), log_odds.alias("log_odds"))
    return out.withColumn("prob", sigmoid("log_odds"))


def score_points(df: DataFrame, log_odds: str = "log_odds", base_points: float = 600.0,
                 base_odds: float = 50.0, pdo: float = 20.0) -> DataFrame:
    """Add ``points``, the published scorecard score, to scored rows.

    ``points = offset - factor * log_odds`` with ``factor = pdo / ln 2`` and
    ``offset = base_points - factor * ln(base_odds)``: an application whose
    good:bad odds are ``base_odds`` scores ``base_points``, and every doubling
    of the good:bad odds adds ``pdo`` points. A NULL log-odds gives NULL
    points. One projection, no shuffle.
    """
    factor = pdo / math.log(2.0)
    offset = base_points - factor * math.log(base_odds)
    return df.withColumn("points", F.lit(offset) - F.lit(factor) * F.col(log_odds))


def model_coefficients(model_terms: DataFrame, model_id: str) -> dict[str, float]:
    """Coefficients of one deployed model (a handful of rows)."""
    rows = model_terms.where(F.col("model_id") == model_id).select("term", "coef").distinct()
    return {r["term"]: float(r["coef"]) for r in rows.collect()}


def score_buckets(df: DataFrame, score: str, bins: int, tie_break: list[Column]) -> DataFrame:
    """Rank rows 1..n by descending score (then ``tie_break``) and cut ranks
    into quantile buckets: max(1, ceil((rank - 1) * bins / (n - 1)))."""
    ranked = row_numbers(df, [F.col(score).desc(), *tie_break], "rank", with_totals=True)
    return ranked.withColumn("bucket", bucket_from_rank("rank", "total_rank", bins)).drop(
        "total_rank")


def gains_table(bucketed: DataFrame, target: str, bucket: str = "bucket") -> DataFrame:
    """Per bucket: counts, bad rate, cumulative shares (0..1), KS and lift."""
    per = bucketed.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col(target).cast("long")).cast("long").alias("bad"))
    per = per.withColumn("good", F.col("total") - F.col("bad"))
    all_w = Window.partitionBy(F.lit(1))
    run = Window.partitionBy(F.lit(1)).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = per.select(
        F.col(bucket).cast("int").alias("bucket"), "total", "bad", "good",
        safe_ratio("bad", "total").alias("bad_rate"),
        safe_ratio(F.sum("bad").over(run), F.sum("bad").over(all_w)).alias("cum_bad_pct"),
        safe_ratio(F.sum("good").over(run), F.sum("good").over(all_w)).alias("cum_good_pct"),
        safe_ratio(F.sum("total").over(run), F.sum("total").over(all_w)).alias("cum_total_pct"),
    )
    out = out.withColumn("ks", F.col("cum_bad_pct") - F.col("cum_good_pct"))
    return out.withColumn("lift", safe_ratio("cum_bad_pct", "cum_total_pct"))


def overall_ks(gains: DataFrame) -> DataFrame:
    """The signed KS of largest magnitude (first bucket on ties)."""
    return gains.select(F.max_by("ks", F.struct(F.abs("ks"), -F.col("bucket"))).alias("ks"))


def score_histogram(df: DataFrame, score: str, target: str) -> DataFrame:
    """Bads and goods per distinct score, with running counts from the top
    score down (distributed) and the overall counts ``total_cum_pos`` and
    ``total_cum_neg``."""
    hist = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(target).cast("long")).cast("long").alias("pos"),
        F.sum(1 - F.col(target).cast("long")).cast("long").alias("neg"))
    return running_sums(hist, [], [F.col("threshold").desc()],
                        {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, with_totals=True)


def roc_curve(df: DataFrame, score: str, target: str) -> DataFrame:
    """False- and true-positive rates at every distinct score threshold
    (score >= threshold counts as positive), plus the point at +infinity."""
    cum = score_histogram(df, score, target)
    points = cum.select("threshold", safe_ratio("cum_neg", "total_cum_neg").alias("fpr"),
                        safe_ratio("cum_pos", "total_cum_pos").alias("tpr"))
    start = df.sparkSession.createDataFrame([(INF, 0.0, 0.0)],
                                            "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def auc_gini(df: DataFrame, score: str, target: str) -> DataFrame:
    """Trapezoid area under the ROC curve, as the chance that a random bad
    outscores a random good (ties count half); Gini = 2 * AUC - 1.

    Each distinct score adds neg * (bads above it + pos / 2), so only running
    counts are needed, not a sorted walk over the curve.
    """
    cum = score_histogram(df, score, target)
    area = cum.agg(
        F.sum(F.col("neg").cast("double")
              * ((F.col("cum_pos") - F.col("pos")).cast("double") + F.col("pos") / 2.0)).alias("_a"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_q"))
    auc = F.try_divide(F.col("_a"), F.col("_p").cast("double") * F.col("_q").cast("double"))
    return area.select(auc.alias("auc")).withColumn("gini", F.lit(2.0) * F.col("auc") - 1.0)
