"""Assembling the feature table from long feature rows and device profiles.

Long rows (one per sample, feature and load) are renamed through a versioned
name mapping, pivoted to one row per sample, and fully outer-joined with
device-profile cells looked up by device id. Every step is a join or a
grouped aggregate keyed by the sample. The name mapping is an edited
dictionary with no size bound of its own, so it carries no broadcast hint:
the planner broadcasts it from its file size when it is small and falls back
to a shuffled join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woeflow.functions.columns import parse_number

SAMPLE_KEY = ["input_key", "recall_date"]
#: Long feature rows of one partition while they are pivoted into wide ones.
ROWS_AT_ONCE = 250_000
LONG_COLUMNS = ["input_key", "feature", "value", "recall_date", "source", "type"]


def map_feature_names(long_rows: DataFrame, names: DataFrame, version: str = "V2") -> DataFrame:
    """Rename features to the outside names of one mapping version (exact
    match on name and version); unmapped features are dropped, one output
    per matching mapping row, then exact duplicates removed."""
    mapping = names.where(F.col("version") == F.lit(version)).select(
        F.col("internal_name").alias("_internal"), F.col("outside_name").alias("_outside"))
    joined = long_rows.join(mapping, F.col("feature") == F.col("_internal"), "inner")
    return joined.select("input_key", F.col("_outside").alias("feature"), "value", "recall_date",
                         "source", "type").distinct()


def count_samples(long_rows: DataFrame) -> DataFrame:
    """Exact number of distinct (input_key, recall_date) pairs."""
    return long_rows.select(*SAMPLE_KEY).distinct().agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"))


def approx_count_samples(long_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (input_key, recall_date) pairs."""
    key = F.struct(*SAMPLE_KEY)
    return long_rows.agg(F.approx_count_distinct(key, rsd).cast("long").alias("n_samples"))


def feature_dictionary(long_rows: DataFrame) -> DataFrame:
    """Distinct (feature, type) pairs."""
    return long_rows.select("feature", "type").distinct()


def pivot_first(long_rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per (input_key, recall_date); each listed feature takes the
    value of its earliest-loaded row (ties: smallest value text, NULL last),
    read as a number. Samples without any listed feature still get a row.

    A single grouped aggregate with one ``min_by`` per feature: partial
    aggregation runs before the shuffle.
    """
    aggs = []
    for f in features:
        order = F.when(F.col("feature") == F.lit(f),
                       F.struct(F.col("load_ts"), F.col("value").isNull().alias("_null"),
                                F.col("value")))
        aggs.append(parse_number(F.min_by(F.col("value"), order)).alias(f))
    return long_rows.groupBy(*SAMPLE_KEY).agg(*aggs)


def first_cells(long_rows: DataFrame, names: DataFrame, version: str = "V2") -> DataFrame:
    """One row per sample and mapped feature, under the feature's outside name:
    the value loaded first (ties: smallest value text, NULL last) as a number,
    and the feature's group. All cells of a sample lie in one partition, so that
    ``pivot_cells`` makes each wide row once; the partitions grow in number, not in size."""
    parts = max(long_rows.sparkSession.sparkContext.defaultParallelism, -(-long_rows.count() // ROWS_AT_ONCE))
    mapping = names.where(F.col("version") == F.lit(version)).select(
        F.col("internal_name").alias("_internal"), F.col("outside_name").alias("_outside")).distinct()
    order = F.struct("load_ts", F.col("value").isNull().alias("_null"), "value")
    return (long_rows.join(mapping, F.col("feature") == F.col("_internal"))
            .select(*SAMPLE_KEY, "_outside", "value", "load_ts", "type").repartition(parts, *SAMPLE_KEY)
            .groupBy(*SAMPLE_KEY, F.col("_outside").alias("feature"))
            .agg(parse_number(F.min_by("value", order)).alias("value"), F.min("type").alias("type")))


def pivot_cells(cells: DataFrame, features: list[str]) -> DataFrame:
    """One row per sample, one numeric column per listed feature, from rows that
    are unique per sample and feature."""
    return cells.groupBy(*SAMPLE_KEY).pivot("feature", features).agg(F.first("value"))


def pivot_unique(long_rows: DataFrame, features: list[str]) -> DataFrame:
    """Pivot after discarding every (input_key, recall_date, feature) cell
    that occurs in more than one row (exact copies included)."""
    cells = long_rows.groupBy(*SAMPLE_KEY, "feature").agg(
        F.count(F.lit(1)).alias("_n"), F.first("value").alias("value"))
    single = cells.where(F.col("_n") == 1)
    aggs = [F.max(F.when(F.col("feature") == F.lit(f), parse_number("value"))).alias(f)
            for f in features]
    return single.groupBy(*SAMPLE_KEY).agg(*aggs)


def drop_invalid_keys(samples: DataFrame, min_len: int = 10, max_len: int = 16) -> DataFrame:
    """Drop every sample of an entity whose device id is NULL or whose length
    (characters, spaces counted) is outside [min_len, max_len]."""
    length = F.length("imei")
    invalid = samples.where(F.col("imei").isNull() | (length < min_len) | (length > max_len))
    bad_keys = invalid.select("input_key").distinct()
    return samples.join(bad_keys, "input_key", "left_anti").select(*samples.columns)


def lookup_profiles(samples: DataFrame, profiles: DataFrame, prefix: str = "a_",
                    keep: list[str] | None = None) -> DataFrame:
    """Attach each sample's profile cells by exact device id (left join:
    samples without a profile keep NULL cells) and strip the column-family
    prefix from the profile column names.

    Packed profiles compress so well that a small file can hold more than a task
    can keep. Both sides are therefore sorted by device id, whatever the file's size."""
    keep = keep or ["input_key", "imei", "recall_date", "label"]
    cells = [c for c in profiles.columns if c != "imei"]
    renamed = profiles.select(F.col("imei").alias("_imei"),
                              *[F.col(c).alias(c[len(prefix):] if c.startswith(prefix) else c)
                                for c in cells])
    joined = samples.join(renamed.hint("merge"), F.col("imei") == F.col("_imei"), "left")
    return joined.select(*keep, *[c[len(prefix):] if c.startswith(prefix) else c for c in cells])


def merge_feature_sources(profile_side: DataFrame, long_side: DataFrame) -> DataFrame:
    """Full outer join on (input_key, recall_date) with a 1-or-NULL mark per
    side; NULL keys never match; the keys take whichever side is present."""
    left = profile_side.drop("imei").withColumn("bt_mark", F.lit(1))
    right = long_side.withColumn("v2_mark", F.lit(1))
    lcols = [c for c in left.columns if c not in SAMPLE_KEY]
    rcols = [c for c in right.columns if c not in SAMPLE_KEY]
    l_ = left.select(*[F.col(k).alias(f"_l_{k}") for k in SAMPLE_KEY], *lcols)
    r_ = right.select(*[F.col(k).alias(f"_r_{k}") for k in SAMPLE_KEY], *rcols)
    cond = [F.col(f"_l_{k}") == F.col(f"_r_{k}") for k in SAMPLE_KEY]
    joined = l_.join(r_, cond, "full")
    return joined.select(*[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k)
                           for k in SAMPLE_KEY], *lcols, *rcols)


def fill_when_observed(df: DataFrame, indicator: str, features: list[str]) -> list[Column]:
    """Columns for ``features``: where the indicator is present, a missing
    feature becomes 0; where it is absent, the feature becomes NULL even if
    it had a value."""
    return [F.when(F.col(indicator).isNotNull(), F.coalesce(F.col(f), F.lit(0.0))).alias(f)
            for f in features]


def fill_by_feature_group(df: DataFrame, groups: dict[str, str], feature_group: dict[str, str]
                          ) -> DataFrame:
    """Apply ``fill_when_observed`` per group. ``groups`` maps a group to its
    indicator column; ``feature_group`` maps a feature column to its group.
    Indicators and features of other groups are unchanged."""
    indicators = set(groups.values())
    cols = []
    for c in df.columns:
        g = feature_group.get(c)
        if c in indicators or g not in groups:
            cols.append(F.col(c))
        else:
            cols += fill_when_observed(df, groups[g], [c])
    return df.select(*cols)
