"""Scoring applications as they arrive (Structured Streaming).

Bins, WOE values and coefficients are fixed before the stream starts and
compiled into column expressions, so scoring is a stateless projection. Each
application id is scored once: a streaming de-duplication on ``app_id``
(repeated ids carry identical rows) keeps the ids seen so far in the
checkpointed state, and the file sink's commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_SCHEMA = "app_id bigint, app_ts timestamp_ntz, log_odds double, prob double"


def run_application_scoring(spark: SparkSession, source_dir: str, schema: T.StructType,
                            scores: Callable[[DataFrame], DataFrame], output_path: str, checkpoint: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None,
                            max_batches: int | None = None) -> DataFrame:
    """Score the files available now into ``output_path`` (append), then
    return the output table. ``scores(df)`` maps a batch of applications to
    ``(app_id, app_ts, log_odds, prob)``; ``max_batches`` stops early."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).dropDuplicates(["app_id"])
    scored = scores(stream)
    query = (scored.writeStream.outputMode("append").format("parquet")
             .option("path", output_path).option("checkpointLocation", checkpoint))
    if max_batches is None:
        handle = query.trigger(availableNow=True).start()
        handle.awaitTermination()
    else:
        handle = query.trigger(processingTime="0 seconds").start()
        try:
            while True:
                done = sum(1 for p in handle.recentProgress if p.get("numInputRows", 0) > 0)
                if done >= max_batches or not handle.isActive:
                    break
                handle.awaitTermination(0.2)
        finally:
            handle.stop()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_path)
