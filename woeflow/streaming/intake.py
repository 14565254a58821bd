"""Daily intake figures that never change once published (Structured Streaming).

Applications stream in as files. A day is published when applications at least
``wait_days`` past its end have arrived. Those that arrive for a published day go unchanged
to a table of late rows, so the published figures stay.

Each micro-batch writes its parts under a name of its own and then notes itself in the
progress table. Readers follow that table. A batch that is repeated after a failure finds
itself noted and does nothing, or writes again under a new name and leaves the unfinished
parts unread; so no row is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIGURES = "day date, channel string, n long, amount double"
PROGRESS = "batch long, part string, published_until date"


class IntakeTables:
    """The tables under one folder: open and published figures, late rows, progress."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        for name, fields in (("progress", PROGRESS), ("open", FIGURES), ("published", FIGURES)):
            # An empty first part lets readers start before the first batch.
            spark.createDataFrame([], fields).write.mode("ignore").parquet(self._path(name, "first"))
        spark.createDataFrame([], schema).write.mode("ignore").parquet(self._path("late", "first"))

    def _path(self, table: str, part: str) -> str:
        return f"{self.folder}/{table}/part={part}"

    def write(self, table: str, part: str, rows: DataFrame) -> None:
        rows.write.parquet(self._path(table, part))

    def progress(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS).parquet(f"{self.folder}/progress")

    def read(self, table: str) -> DataFrame:
        """Rows of all finished parts."""
        fields = self.schema if table == "late" else T.StructType.fromDDL(FIGURES)
        schema = T.StructType([*fields.fields, T.StructField("part", T.StringType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        return stored.join(self.progress().select("part"), "part", "left_semi").drop("part")


def daily_figures(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("app_ts").alias("day"), "channel").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))


def _summed(figures: DataFrame) -> DataFrame:
    return figures.groupBy("day", "channel").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))


def take_in(tables: IntakeTables, batch: DataFrame, number: int, wait_days: int = 7) -> None:
    """Add one micro-batch: late rows, figures of open days, and the days that it completes."""
    state = tables.progress().agg(F.max("batch").alias("batch"), F.max("published_until").alias("until")).first()
    if state["batch"] is not None and state["batch"] >= number:
        return
    part = uuid.uuid4().hex
    batch = batch.persist()
    try:
        day, until = F.to_date("app_ts"), F.lit(state["until"]).cast("date")
        is_late = F.coalesce(day <= until, F.lit(False))
        tables.write("late", part, batch.where(is_late))
        own = daily_figures(batch.where(~is_late)).persist()
        tables.write("open", part, own)
        # A day ends at midnight, so it is complete once a row of ``wait_days`` later is there.
        newest = batch.agg(F.date_sub(F.max(day), wait_days + 1).alias("day")).first()["day"]
        complete = max(filter(None, [newest, state["until"]]), default=None)
        now = F.coalesce((F.col("day") <= F.lit(complete).cast("date")) & F.coalesce(F.col("day") > until, F.lit(True)), F.lit(False))
        tables.write("published", part, _summed(tables.read("open").unionByName(own).where(now)))
        tables.write("progress", part, tables.spark.createDataFrame([(number, part, complete)], PROGRESS).coalesce(1))
        own.unpersist()
    finally:
        batch.unpersist()


def intake_result(tables: IntakeTables) -> DataFrame:
    """Published figures and those of days still open, with the late rows of each day beside them:
    day, channel, n_published, n_late, n_rows, amount."""
    until = tables.progress().agg(F.max("published_until").alias("until"))
    still_open = tables.read("open").crossJoin(F.broadcast(until)).where("until is null or day > until").drop("until")
    parts = tables.read("published").unionByName(still_open).select("*", F.lit(0).cast("long").alias("late")).unionByName(
        daily_figures(tables.read("late")).select("day", "channel", F.lit(0).cast("long").alias("n"), "amount", F.col("n").alias("late")))
    found = parts.groupBy("day", "channel").agg(
        F.sum("n").alias("n_published"), F.sum("late").alias("n_late"), F.sum("amount").alias("amount"))
    return found.select("day", "channel", "n_published", "n_late", (F.col("n_published") + F.col("n_late")).alias("n_rows"), "amount")


def run_daily_intake(spark: SparkSession, source_dir: str, schema: T.StructType, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None, wait_days: int = 7) -> DataFrame:
    """Take in the files available now, going on where an earlier run with the same ``folder`` stopped,
    and return the figures so far."""
    tables = IntakeTables(spark, f"{folder}/tables", schema)
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(lambda batch, number: take_in(tables, batch, number, wait_days))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return intake_result(tables)
