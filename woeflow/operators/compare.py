"""Models side by side: discrimination, calibration and drift of each on every sample set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woeflow.functions.columns import bucket_from_rank, psi_term, safe_ratio
from woeflow.functions.ordering import row_numbers, running_sums
from woeflow.operators.binning import interval_index
from woeflow.operators.drift import equal_width_edges

BY = ["model_id", "sample_set"]


def areas(known: DataFrame) -> DataFrame:
    """``auc`` of each model and set: the chance that a bad outscores a good, ties counting half."""
    scores = known.groupBy(*BY, "prob").agg(F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg"))
    above = running_sums(scores, BY, [F.col("prob").desc()], {"cum": F.col("pos")})
    area = F.sum(F.col("neg").cast("double") * (F.col("cum") - F.col("pos") / 2))
    return above.groupBy(*BY).agg((area / F.nullif(F.sum("pos").cast("double") * F.sum("neg"), F.lit(0.0))).alias("auc"))


def greatest_ks(known: DataFrame, buckets: int) -> DataFrame:
    """``ks`` of each model and set: the greatest lead of the bads' cumulative share over the goods',
    over buckets of falling scores."""
    ranked = row_numbers(known, [F.col("prob").desc(), F.col("app_id").asc(), F.col("log_odds").asc()], "rank", by=BY, with_totals=True)
    counts = ranked.groupBy(*BY, bucket_from_rank("rank", "total_rank", buckets).alias("bucket")).agg(
        F.count_if(F.col("target") == 1).alias("bad"), F.count_if(F.col("target") == 0).alias("good"))
    whole = Window.partitionBy(*BY)
    lead = [safe_ratio(F.sum(c).over(whole.orderBy("bucket")), F.sum(c).over(whole)) for c in ("bad", "good")]
    return counts.select(*BY, (lead[0] - lead[1]).alias("ks")).groupBy(*BY).agg(F.max("ks").alias("ks"))


def drift_from(scored: DataFrame, baseline: str, bins: int) -> DataFrame:
    """``psi`` of each model's scores on every set against its own on the ``baseline`` set, over equal
    steps between the lowest and highest score there."""
    ranges = scored.where(F.col("sample_set") == baseline).groupBy("model_id").agg(
        F.min("prob").alias("lo"), F.max("prob").alias("hi")).collect()  # one row a model
    number = F.lit(None).cast("int")
    for r in ranges:
        edges = equal_width_edges(r["lo"], r["hi"], bins)
        number = F.when(F.col("model_id") == r["model_id"], interval_index("prob", edges, True, False)).otherwise(number)
    counts = scored.groupBy(*BY, number.alias("bin")).count()
    own = counts.select(*BY).distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    base = counts.where(F.col("sample_set") == baseline).select("model_id", "bin", F.col("count").alias("expected"))
    shares = own.join(counts, [*BY, "bin"], "left").join(base, ["model_id", "bin"], "left")
    whole = Window.partitionBy(*BY)
    terms = shares.select(*BY, psi_term(*[safe_ratio(c, F.sum(c).over(whole)) for c in ("count", "expected")]).alias("term"))
    return terms.groupBy(*BY).agg(F.sum("term").alias("psi"))


def compare_models(scored: DataFrame, baseline: str = "train", buckets: int = 20, bins: int = 10) -> DataFrame:
    """One row per model_id and sample_set of ``scored`` (also: app_id, target, log_odds, prob).

    A score that is no number counts in n_rows alone. Labelled rows give bad_rate, mean_prob, auc, gini
    and ks, the last three only where both classes occur; all scored rows give psi.
    """
    usable = scored.where(F.col("prob").isNotNull() & ~F.isnan("prob"))
    known = usable.where("target is not null")
    label = F.when(F.col("prob").isNotNull() & ~F.isnan("prob"), F.col("target"))
    out = scored.groupBy(*BY).agg(
        F.count("*").alias("n_rows"), F.count(label).alias("n_labelled"), F.avg(label).alias("bad_rate"),
        F.avg(F.when(label.isNotNull(), F.col("prob"))).alias("mean_prob"))
    for part in (areas(known), greatest_ks(known, buckets), drift_from(usable, baseline, bins)):
        out = out.join(part, BY, "left")
    both = (F.col("bad_rate") > 0) & (F.col("bad_rate") < 1)
    return out.select(*BY, "n_rows", "n_labelled", "bad_rate", "mean_prob", "auc", (2 * F.col("auc") - 1).alias("gini"),
                      F.when(both, F.col("ks")).alias("ks"), "psi")
