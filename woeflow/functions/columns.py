"""Column expressions shared by the cleaning, binning and scoring jobs.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")

# A decimal or exponent number, optionally signed: "3", "-0.5", ".5", "1e2".
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text trimmed of spaces read as a finite double; anything else is NULL.

    NULL, empty text, markers such as ``NULL``/``nan``/``N/A``, infinity and
    values that overflow to infinity all give NULL.
    """
    text = F.trim(col_of(c).cast("string"))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(INF)), value)


def finite(c) -> Column:
    """NULL for NaN and +-infinity, else the value."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def safe_ratio(num, den) -> Column:
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def woe_expr(pct_bad, pct_good) -> Column:
    """ln(pct_bad / pct_good) with +-infinity when one side is 0 and NULL when
    both are 0 (an empty bin)."""
    b, g = col_of(pct_bad), col_of(pct_good)
    return (
        F.when(b.isNull() | g.isNull(), F.lit(None).cast("double"))
        .when((b == 0) & (g == 0), F.lit(None).cast("double"))
        .when(g == 0, F.lit(INF))
        .when(b == 0, F.lit(-INF))
        .otherwise(F.ln(b / g))
    )


def iv_expr(pct_bad, pct_good, woe) -> Column:
    """(pct_bad - pct_good) * woe / 100, with shares in percent."""
    return (col_of(pct_bad) - col_of(pct_good)) * col_of(woe) / F.lit(100.0)


def with_bin_statistics(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add good, shares, bad rate, WOE and IV to a table of bin counts.

    ``counts`` holds one row per bin with long ``total`` and ``bad``; ``by``
    names the columns that identify one variable (empty for a single one).
    Shares are 100 * count / the variable's sum of that count. The window runs
    over bin rows only, never over raw rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    t = counts.withColumn("good", F.col("total") - F.col("bad"))
    t = t.select(
        "*",
        (F.lit(100.0) * safe_ratio("total", F.sum("total").over(w))).alias("pct_total"),
        (F.lit(100.0) * safe_ratio("bad", F.sum("bad").over(w))).alias("pct_bad"),
        (F.lit(100.0) * safe_ratio("good", F.sum("good").over(w))).alias("pct_good"),
        safe_ratio("bad", "total").alias("bad_rate"),
    )
    woe = F.when(F.col("total") > 0, woe_expr("pct_bad", "pct_good"))
    t = t.withColumn("woe", woe)
    return t.withColumn("iv", iv_expr("pct_bad", "pct_good", "woe"))


STAT_COLUMNS = ["total", "bad", "good", "pct_total", "pct_bad", "pct_good",
                "bad_rate", "woe", "iv"]


def psi_term(actual, expected) -> Column:
    """One stability term (a - e) * ln(a / e) on shares in 0..1.

    A bin empty on both sides gives NULL (it is skipped by sums); a bin empty
    on exactly one side gives +infinity.
    """
    a, e = col_of(actual), col_of(expected)
    a0 = F.coalesce(a, F.lit(0.0))
    e0 = F.coalesce(e, F.lit(0.0))
    return (
        F.when((a0 == 0) & (e0 == 0), F.lit(None).cast("double"))
        .when((a0 == 0) | (e0 == 0), F.lit(INF))
        .otherwise((a0 - e0) * F.ln(a0 / e0))
    )


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(c)))


def bucket_from_rank(rank, n, bins: int) -> Column:
    """Quantile bucket of a 1-based rank among n rows:
    max(1, ceil((rank - 1) * bins / (n - 1))), and 1 when n = 1.

    Integer arithmetic, so edges do not depend on floating point: 10 rows in
    4 buckets give sizes 3, 2, 2, 3.
    """
    r, m = col_of(rank).cast("long"), col_of(n).cast("long")
    num = (r - 1) * F.lit(bins)
    den = m - 1
    ceil_div = F.when(den > 0, F.floor((num + den - 1) / den))
    return F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")
