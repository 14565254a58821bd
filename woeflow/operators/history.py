"""Questions about time: what was known when, what happened lately, and what changed.

Long tables are first brought to one row per cell, which also folds the many rows of a
placeholder key together before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woeflow.functions.columns import parse_number
from woeflow.operators.registry import BinSpec

DAY = 24 * 3600 * 1_000_000


# --------------------------------------------------------------------------
# Features as known at a date

def features_as_known(samples: DataFrame, long_rows: DataFrame, names: DataFrame, version: str = "V2",
                      days: int = 3) -> DataFrame:
    """Features of each distinct sample as they were known ``days`` days after its recall date.

    A sample knows the rows of its key whose recall date isn't later than its own and that were loaded
    before the start of that day. Of a feature's known rows the latest recall date counts, and of
    these the row loaded first (ties: smallest text, NULL last). Text that is no number gives NULL.
    """
    mapping = names.where(F.col("version") == version).select(
        F.col("internal_name").alias("_internal"), F.col("outside_name").alias("_outside")).distinct()
    # Later loads of a cell never count, so one row a cell is enough. A key then has at most one
    # row for each feature and date, however many rows it began with.
    cells = (long_rows.join(mapping, F.col("feature") == F.col("_internal"))
             .groupBy("input_key", F.col("recall_date").alias("value_date"), F.col("_outside").alias("feature"))
             .agg(F.min(F.struct("load_ts", F.col("value").isNull().alias("none"), "value")).alias("cell")))
    limit = F.date_add("recall_date", days).cast("timestamp_ntz")
    asked = samples.select("input_key", "recall_date").distinct()
    known = asked.join(cells, "input_key").where(
        (F.col("value_date") <= F.col("recall_date")) & (F.col("cell.load_ts") < limit))
    latest = known.groupBy("input_key", "recall_date", "feature").agg(
        F.max(F.struct("value_date", "cell")).alias("last"))
    return latest.select("input_key", "recall_date", "feature", parse_number("last.cell.value").alias("value"),
                         F.col("last.value_date").alias("value_date"), F.col("last.cell.load_ts").alias("loaded_at"))


# --------------------------------------------------------------------------
# Bins in force when a row arrived

def bins_in_force(rows: DataFrame, key: str, at: str, edits: list, bin_of) -> DataFrame:
    """The edit in force for each variable when a row arrived, and the bin its value fell in: ``key``,
    var_name, edit_id, clus_num, superseded.

    An edit is in force from its time until the variable's next edit; a rejection leaves the variable
    without bins. ``edits`` is the analysts' short list of decisions; ``bin_of(spec, column)`` gives
    the bin. Periods become conditions on ``at``, so the rows are only projected. Rows that share a
    key are copies and count once.
    """
    found = []
    for name in sorted({e["var_name"] for e in edits} & set(rows.columns)):
        own = sorted((e for e in edits if e["var_name"] == name), key=lambda e: (e["edited_at"], e["edit_id"]))
        in_force = None
        for edit, after in zip(own, [*own[1:], None], strict=True):
            if edit["decision"] != 1 or (after and after["edited_at"] == edit["edited_at"]):
                continue
            period = F.col(at) >= F.lit(edit["edited_at"]).cast("timestamp_ntz")
            if after:
                period &= F.col(at) < F.lit(after["edited_at"]).cast("timestamp_ntz")
            bins = F.struct(F.lit(name).alias("var_name"), F.lit(edit["edit_id"]).cast("long").alias("edit_id"),
                            bin_of(edit_spec(edit), name).alias("clus_num"), F.lit(after is not None).alias("superseded"))
            in_force = F.when(period, bins) if in_force is None else in_force.when(period, bins)
        if in_force is not None:
            found.append(in_force)
    if not found:
        return rows.select(key, F.lit("").alias("var_name"), F.lit(0).cast("long").alias("edit_id"),
                           F.lit(0).alias("clus_num"), F.lit(False).alias("superseded")).limit(0)
    held = rows.select(key, F.array_compact(F.array(*found)).alias("bins")).dropDuplicates([key])
    return held.select(key, F.explode("bins").alias("bin")).select(key, "bin.*")


def edit_spec(edit) -> BinSpec:
    """The bins that one analyst edit describes."""
    mapping: dict[str, int] = {}
    for group in sorted(edit["groups"] or [], key=lambda g: g["cluster"]):
        mapping.setdefault(group["category"], int(group["cluster"]))
    return BinSpec(edit["var_name"], edit["var_type"], edit["edit_id"], sorted(set(edit["cutoffs"] or [])), mapping)


# --------------------------------------------------------------------------
# Recent events

def microseconds(at: str) -> Column:
    """Microseconds since 1970 of a time without zone."""
    return (F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * DAY + F.hour(at).cast("long") * (DAY // 24)
            + F.minute(at).cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long"))


def recent_sums(events: DataFrame, key: str, at: str, keys: dict[str, str], amount: str, days: int = 30) -> DataFrame:
    """Number and ``amount`` of the events of the ``days`` days before each event that agree with it in
    a column: ``key``, then n_<name> and amount_<name> for each name: column of ``keys``.

    The period begins ``days`` times 24 hours earlier (inclusive) and ends before the event's own
    instant. Events without a value in the column get NULL. Rows that share a key are copies and count once.

    Time is cut into periods of ``days`` days, so that a busy value is spread over tasks. What an event
    looks back on is the part of its own period before it, and the part of the period before from the same
    place on. An event therefore stands in its own period and, without weight, in the one before; both parts
    come from running sums.
    """
    length = days * DAY
    once = events.select(key, amount, microseconds(at).alias("at"), *set(keys.values())).dropDuplicates([key])
    names = list(keys)
    placed = once.select(key, "at", F.col(amount).cast("double").alias("amount"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("name"), F.col(keys[n]).cast("string").alias("value")) for i, n in enumerate(names)])).alias("by"))
    placed = placed.where("by.value is not null").select(key, "at", "amount", "by.*", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    placed = placed.select(key, "name", "value", "back", (F.col("at") - F.col("back") * length).alias("at"),
                           (1 - F.col("back")).alias("n"), F.when(F.col("back") == 0, F.col("amount")).otherwise(0.0).alias("amount"))
    placed = placed.withColumn("period", F.floor(F.col("at") / length))
    whole = Window.partitionBy("name", "value", "period")
    before = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    parts = placed.select(key, "name", *[
        F.when(F.col("back") == 0, F.coalesce(F.sum(c).over(before), F.lit(0)))
        .otherwise(F.sum(c).over(whole) - F.coalesce(F.sum(c).over(before), F.lit(0))).alias(c) for c in ("n", "amount")])
    found = parts.groupBy(key).agg(*[
        F.sum(F.when(F.col("name") == i, F.col(c))).alias(f"{c}_{n}") for i, n in enumerate(names) for c in ("n", "amount")])
    # An event without any of the values still has its row.
    return once.select(key).join(found, key, "left")


# --------------------------------------------------------------------------
# Differences between two extracts

def latest_loads(long_rows: DataFrame, cell: list[str], kept: list[str], extracts: dict[str, Column]) -> DataFrame:
    """How often each row of ``kept`` columns stands in each extract: an extract holds the rows that
    meet its condition and have the latest load_ts of their cell among these."""
    copies = long_rows.groupBy(*kept, "load_ts").agg(F.count("*").alias("copies"))
    own = Window.partitionBy(*cell)
    tagged = copies.select("*", *[F.max(F.when(c, F.col("load_ts"))).over(own).alias(f"_{n}") for n, c in extracts.items()])
    return tagged.groupBy(*kept).agg(*[
        F.sum(F.when(c & (F.col("load_ts") == F.col(f"_{n}")), F.col("copies")).otherwise(0)).alias(n) for n, c in extracts.items()])


def extract_changes(counts: DataFrame, old: str, new: str) -> DataFrame:
    """Rows that one extract holds more often than the other, whether they were added or removed, and
    how many copies."""
    more = F.col(new) - F.col(old)
    return counts.where(more != 0).select(
        *[c for c in counts.columns if c not in (old, new)],
        F.when(more > 0, "added").otherwise("removed").alias("change"), F.abs(more).alias("n"))
