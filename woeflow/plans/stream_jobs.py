"""Streaming jobs over a folder of input tables.

A table's files are the stream source, be it one file or a folder of many; new
files dropped there are picked up by later runs from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from woeflow.operators import evaluate as E
from woeflow.operators.encode import bin_value
from woeflow.plans.common import StoredBins
from woeflow.plans.scoring_jobs import DEPLOYED_MODEL
from woeflow.session import work_path
from woeflow.sources.tables import Workspace, stream_source
from woeflow.streaming.arrival import run_feature_arrival
from woeflow.streaming.intake import run_daily_intake
from woeflow.streaming.scoring import run_application_scoring

#: Files that the daily intake takes in at once.
INTAKE_FILES = 200


def feature_arrival_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, late rows, distinct keys and latest load per recall date and
    feature group, from the long feature rows read as a stream."""
    ws = Workspace(spark, folder)
    root = work_path(spark, "feature-arrival")
    source, only = stream_source(spark, folder, "factor_values")
    return run_feature_arrival(spark, source, ws.factor_values.schema, f"{root}/result",
                               f"{root}/checkpoint", file_glob=only)


def application_scorer(spark: SparkSession, ws: Workspace, model_id: str = DEPLOYED_MODEL):
    """Fix bins, WOE and coefficients now; return a function that scores a
    (streaming) frame of applications."""
    stored = StoredBins(spark, ws)
    coefs = E.model_coefficients(ws.model_terms, model_id)
    woe = stored.woe()
    variables = [t[len("WOE_"):] for t in coefs if t.startswith("WOE_")]
    variables = [v for v in variables if v in stored.specs]
    coefs = {t: c for t, c in coefs.items() if t == "intercept" or t[len("WOE_"):] in variables}

    def scores(apps: DataFrame) -> DataFrame:
        enc = apps.select("app_id", "app_ts", *[
            bin_value(stored.specs[v], v, woe.get(v, {})).alias(f"WOE_{v}") for v in variables])
        return E.score_rows(enc, coefs, keep=["app_id", "app_ts"])
    return scores


def score_application_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applications scored once per id as they arrive, with cash_v1."""
    ws = Workspace(spark, folder)
    root = work_path(spark, "application-scores")
    source, only = stream_source(spark, folder, "applications")
    return run_application_scoring(spark, source, ws.applications.schema,
                                   application_scorer(spark, ws), f"{root}/scores",
                                   f"{root}/checkpoint", file_glob=only)


def daily_intake_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per day and channel, published once a day is complete; later arrivals stay apart."""
    source, only = stream_source(spark, folder, "applications")
    return run_daily_intake(spark, source, Workspace(spark, folder).applications.schema, work_path(spark, "daily-intake"),
                            file_glob=only, max_files_per_trigger=INTAKE_FILES)
