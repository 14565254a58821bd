"""Running sums and row numbers in a global order without a one-task window.

A window with ``orderBy`` but no (or a coarse) ``partitionBy`` sends every row
of a group to one task. Instead the rows are range-partitioned on the order,
each range partition computes its own running sums, and each partition adds
the totals of the partitions before it (a table of at most
partitions + groups rows, broadcast back).

Range bounds come from a sample of the rows, and the order in which shuffled
rows arrive is not fixed, so two evaluations can disagree on partition
boundaries. The rows tagged with their range partition are therefore written
once as a table in the shared work folder (the input is cached so the
sampling pass and the write read it once) before the per-partition sums and
the partition totals are derived from that table; a lost executor then
re-reads the same partitions instead of recomputing different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woeflow.session import work_path


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(F.broadcast(right), cond, "inner")
    return joined.drop(*[right[k] for k in keys])


def running_sums(df: DataFrame, by: list[str], order: list[Column],
                 measures: dict[str, Column], num_partitions: int | None = None,
                 with_totals: bool = False) -> DataFrame:
    """Add inclusive running sums of ``measures`` within each ``by`` group,
    ordered by ``order`` (which should be unique within a group for per-row
    results; ties get an arbitrary but consistent sequence).

    ``measures`` maps an output name to the Column summed. With
    ``with_totals`` each row also gets ``total_<name>``, the group's sum.
    """
    spark = df.sparkSession
    base = df.select("*", *[m.alias(f"_m_{name}") for name, m in measures.items()]).persist()
    keys = [*[F.col(b) for b in by], *order]
    try:
        # Without an explicit count, adaptive execution may coalesce adjacent
        # ranges; partition ids are read after the exchange, so they stay
        # in range order either way.
        ranged = (base.repartitionByRange(num_partitions, *keys) if num_partitions
                  else base.repartitionByRange(*keys))
        tagged = ranged.withColumn("_part", F.spark_partition_id())
        path = work_path(spark, "ordered")
        tagged.write.mode("overwrite").parquet(path)
    finally:
        base.unpersist()
    ranged = spark.read.schema(tagged.schema).parquet(path)

    within_w = (Window.partitionBy("_part", *by).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranged.select(
        "*", *[F.sum(f"_m_{name}").over(within_w).alias(f"_in_{name}") for name in measures])

    totals = ranged.groupBy("_part", *by).agg(
        *[F.sum(f"_m_{name}").alias(f"_tot_{name}") for name in measures])
    group_w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    before_w = group_w.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *by,
        *[F.coalesce(F.sum(f"_tot_{name}").over(before_w), F.lit(0)).alias(f"_off_{name}")
          for name in measures],
        *([F.sum(f"_tot_{name}").over(group_w).alias(f"total_{name}") for name in measures]
          if with_totals else []))

    out = _null_safe_join(within, offsets, ["_part", *by])
    out = out.select(
        "*", *[(F.col(f"_in_{name}") + F.col(f"_off_{name}")).alias(name) for name in measures])
    drop = ["_part"] + [f"_{p}_{name}" for name in measures for p in ("m", "in", "off")]
    return out.drop(*drop)


def row_numbers(df: DataFrame, order: list[Column], name: str = "rank",
                by: list[str] | None = None, with_totals: bool = False) -> DataFrame:
    """1-based row number of each row in ``order`` (within ``by`` groups);
    with ``with_totals`` also ``total_<name>``, the group's row count."""
    return running_sums(df, by or [], order, {name: F.lit(1).cast("long")},
                        with_totals=with_totals)
