"""Feature arrival monitoring as a Structured Streaming job.

Long feature rows stream in as files. Per (recall_date, type) the job keeps
row counts, late-row counts (loaded more than ``late_days`` after the start
of the recall date), distinct sample keys and the latest load time. Late
rows update their date's figures; nothing is dropped, so there is no
watermark. State lives in the checkpoint, so a restart resumes without loss
or double counting.

The streaming aggregate is keyed by (recall_date, type, input_key), which
makes the distinct-key count exact; each micro-batch rolls the keyed state up
to one row per (recall_date, type) and replaces the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = ("recall_date date, type string, n_rows bigint, n_late bigint, n_keys bigint, "
                 "last_load_ts timestamp_ntz")


def arrival_counts(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Keyed streaming aggregate of arriving rows."""
    start = F.col("recall_date").cast("timestamp_ntz")
    late = F.col("load_ts") > start + F.make_dt_interval(F.lit(late_days))
    return stream.groupBy("recall_date", "type", "input_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(late).alias("_late"),
        F.max("load_ts").alias("_last"))


def roll_up(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("recall_date", "type").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.sum("_late").cast("long").alias("n_late"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.max("_last").alias("last_load_ts"))


def run_feature_arrival(spark: SparkSession, source_dir: str, schema: T.StructType,
                        output_path: str, checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, max_batches: int | None = None,
                        late_days: int = 7) -> DataFrame:
    """Run the arrival stream over the files available now, then return the
    result table. ``max_batches`` stops early (to exercise restarts)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        roll_up(batch).write.mode("overwrite").parquet(output_path)

    query = (arrival_counts(stream, late_days).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if max_batches is None:
        handle = query.trigger(availableNow=True).start()
        handle.awaitTermination()
    else:
        handle = query.trigger(processingTime="0 seconds").start()
        try:
            while True:
                progress = handle.recentProgress
                done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
                if done >= max_batches or not handle.isActive:
                    break
                handle.awaitTermination(0.2)
        finally:
            handle.stop()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)
