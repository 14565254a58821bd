"""Rules and reasons from stored bins: which pairs of bins are risky, and which bins drove a score.

Bins are column expressions, so rows are read once whatever the number of variables.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woeflow.functions.columns import safe_ratio

#: Bin numbers stay below this, so that two of them fit one number.
_BINS = 1 << 20


def frequent_bins(stats: list, rows: int, bads: int, min_share: float, min_lift: float) -> dict[str, list[int]]:
    """Bins that can be part of a rule. A pair has at most the rows and bads of either bin; one
    that holds ``min_share`` of all rows at ``min_lift`` times the usual bad rate has at least
    the product of both as its share of the bads."""
    found: dict[str, list[int]] = {}
    for r in stats:
        if r["total"] >= min_share * rows and r["bad"] >= 0.999 * min_share * min_lift * bads:
            found.setdefault(r["var_name"], []).append(int(r["clus_num"]))
    return found


def pair_counts(rows: DataFrame, bins: dict[str, Column], frequent: dict[str, list[int]],
                counts: dict[str, Column]) -> DataFrame:
    """Sums of ``counts`` for every pair of frequent bins of two variables that rows fall in:
    var_a, clus_a, var_b, clus_b (var_a before var_b by name).

    Each row meets one bin of a variable, so it adds to one pair for each two variables. Rows
    are summed before the shuffle, which carries one row a pair and task.
    """
    names = sorted(frequent)
    held = rows.select(*[F.when(bins[v].isin(frequent[v]), bins[v]).cast("long").alias(f"_{i}")
                         for i, v in enumerate(names)], *[c.cast("long").alias(n) for n, c in counts.items()])
    pairs = list(combinations(range(len(names)), 2))
    if not pairs:
        return rows.sparkSession.createDataFrame(
            [], "var_a string, clus_a int, var_b string, clus_b int, " + ", ".join(f"{n} long" for n in counts))
    met = held.select(*counts, F.posexplode(F.array(*[
        F.col(f"_{a}") * F.lit(_BINS) + F.col(f"_{b}") for a, b in pairs])).alias("pair", "code"))
    summed = met.where("code is not null").groupBy("pair", "code").agg(*[F.sum(n).alias(n) for n in counts])
    var_a, var_b = (F.array(*[F.lit(names[p[side]]) for p in pairs])[F.col("pair")] for side in (0, 1))
    return summed.select(var_a.alias("var_a"), F.floor(F.col("code") / _BINS).cast("int").alias("clus_a"),
                         var_b.alias("var_b"), (F.col("code") % _BINS).cast("int").alias("clus_b"), *counts)


def risk_rules(rows: DataFrame, bins: dict[str, Column], stats: list, target: str, fit: Column, check: Column,
               min_percent: int = 1, min_lift: int = 2) -> DataFrame:
    """Pairs of bins that hold at least ``min_percent`` of the ``fit`` rows and are bad at least
    ``min_lift`` times as often as all of them, with the same figures over the ``check`` rows.

    ``stats`` has total and bad of each bin over the fit rows. Rows without a ``target`` don't
    count. Without bads there are no rules; the lift over the check rows is NULL where they have no bads or
    none of them meets the rule.
    """
    known, bad = F.col(target).isNotNull(), F.col(target) == 1
    counts = {"total": (fit & known), "bad": (fit & bad), "test_total": (check & known), "test_bad": (check & bad)}
    counts = {n: F.coalesce(c, F.lit(False)).cast("int") for n, c in counts.items()}
    whole = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in counts.items()]).first()
    frequent = frequent_bins(stats, whole["total"], whole["bad"], min_percent / 100, min_lift) if whole["bad"] else {}
    pairs = pair_counts(rows, bins, frequent, counts)
    share, test_share = whole["bad"] / max(whole["total"], 1), whole["test_bad"] / max(whole["test_total"], 1)
    kept = pairs.where((100 * F.col("total") >= min_percent * whole["total"])
                       & (F.col("bad") * F.lit(whole["total"]) >= F.lit(min_lift * whole["bad"]) * F.col("total")))
    return kept.select("var_a", "clus_a", "var_b", "clus_b", "total", "bad",
                       (safe_ratio("bad", "total") / F.lit(share)).alias("lift"), "test_total", "test_bad",
                       F.try_divide(safe_ratio("test_bad", "test_total"), F.lit(test_share)).alias("test_lift"))


def top_reasons(rows: DataFrame, key: str, parts: dict[str, tuple[Column, Column]], most: int = 4) -> DataFrame:
    """The ``most`` largest positive contributions to each row's score: ``key``, reason_rank,
    var_name, clus_num, contribution; ties by name.

    ``parts`` maps a variable to its bin number and its contribution. Rows that share a key are
    copies and count once, which takes the only shuffle. Rows without positive contributions
    give none.
    """
    reasons = F.array_compact(F.array(*[
        F.when((worth > 0) & ~F.isnan(worth), F.struct(
            (-worth).alias("less"), F.lit(name).alias("var_name"), number.cast("int").alias("clus_num")))
        for name, (number, worth) in sorted(parts.items())]))
    best = rows.select(key, F.slice(F.array_sort(reasons), 1, most).alias("reasons")).dropDuplicates([key])
    return best.select(key, F.posexplode("reasons").alias("at", "reason")).select(
        key, (F.col("at") + 1).alias("reason_rank"), "reason.var_name", "reason.clus_num",
        (-F.col("reason.less")).alias("contribution"))
