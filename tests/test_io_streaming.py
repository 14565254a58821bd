"""Sinks, staging, repeatable splits, model persistence and streaming restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import sf_dir
from woeflow.plans import assembly_jobs, io_jobs, scoring_jobs
from woeflow.plans.stream_jobs import application_scorer
from woeflow.sources import files
from woeflow.sources.tables import Workspace
from woeflow.streaming.arrival import run_feature_arrival
from woeflow.streaming.scoring import run_application_scoring


def scratch() -> str:
    return tempfile.mkdtemp(prefix="woeflow-io-")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_partitioned_write_replaces_only_written_months(spark):
    ws = Workspace(spark, sf_dir("sf0.001"))
    rows = ws.factor_values.withColumn("recall_month", F.date_format("recall_date", "yyyyMM"))
    path = os.path.join(scratch(), "by_month")
    files.write_partitioned(rows, path, "recall_month")
    files.write_partitioned(rows, path, "recall_month")
    back = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    assert_same_rows(rows_of(back), rows_of(rows), rows.columns)

    month = rows.select(F.min("recall_month")).collect()[0][0]
    replacement = rows.where(F.col("recall_month") == month).limit(3)
    files.write_partitioned(replacement, path, "recall_month")
    back = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    expected = rows.where(F.col("recall_month") != month).unionByName(replacement)
    assert_same_rows(rows_of(back), rows_of(expected), rows.columns)


def test_export_sums_to_sample_count(spark):
    folder = sf_dir("sf0.01")
    out = io_jobs.export_query_job(spark, folder)
    total = out.agg(F.sum("n_rows")).collect()[0][0]
    assert total == Workspace(spark, folder).samples.count()


def test_staged_sets_reload_bit_for_bit(spark):
    folder = sf_dir("sf0.01")
    got = io_jobs.stage_roundtrip_job(spark, folder)
    staged = Workspace(spark, folder).applications.select(*io_jobs.STAGED_COLUMNS)
    assert got.schema == staged.schema
    assert got.exceptAll(staged).count() == 0 and staged.exceptAll(got).count() == 0


def test_split_is_repeatable_and_near_thirty_percent(spark):
    apps = spark.range(0, 20000).withColumnRenamed("id", "app_id")
    a = io_jobs.split_samples(apps, "app_id", 100, 0.3)
    b = io_jobs.split_samples(apps.repartition(7).union(apps.limit(50)), "app_id", 100, 0.3)
    joined = a.join(b.distinct(), "app_id")
    assert joined.where(a["part"] != b["part"]).count() == 0
    share = a.where(F.col("part") == "holdout").count() / 20000
    assert abs(share - 0.3) < 0.01


def test_model_roundtrip_scores_like_unsaved_model(spark):
    folder = sf_dir("sf0.01")
    reloaded = scoring_jobs.model_roundtrip_job(spark, folder)
    enc = scoring_jobs.Encoded(spark, folder)
    direct = enc.scored(scoring_jobs.CHALLENGER_MODEL).where(F.col("sample_set") == "validate")
    direct = direct.select("app_id", "log_odds", "prob")
    assert sorted(rows_of(reloaded)) == sorted(rows_of(direct))


def test_client_staging_laws(spark):
    folder = sf_dir("sf0.01")
    out = assembly_jobs.collect_client_samples_job(spark, folder)
    assert out.count() == out.distinct().count()
    keys = Workspace(spark, folder).samples.where(F.col("customer_name") == "lark_credit")
    stray = out.join(keys, ["input_key", "recall_date"], "left_anti")
    assert stray.count() == 0


def _split_files(spark, table, parts, folder):
    """Copy one table into several files so a stream sees several batches."""
    df = spark.read.parquet(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    src = os.path.join(folder, "src")
    df.repartition(parts).write.parquet(src)
    return df, src


def test_arrival_stream_restart_gives_same_result(spark):
    root = scratch()
    df, src = _split_files(spark, "factor_values", 4, root)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    run_feature_arrival(spark, src, df.schema, out, ckpt, max_files_per_trigger=1, max_batches=1)
    final = run_feature_arrival(spark, src, df.schema, out, ckpt, max_files_per_trigger=1)
    one_shot = run_feature_arrival(spark, src, df.schema, os.path.join(root, "out2"),
                                   os.path.join(root, "ckpt2"))
    assert sorted(rows_of(final)) == sorted(rows_of(one_shot))
    assert final.agg(F.sum("n_rows")).collect()[0][0] == df.count()


def test_scoring_stream_restart_scores_each_id_once(spark):
    root = scratch()
    df, src = _split_files(spark, "applications", 4, root)
    ws = Workspace(spark, sf_dir("sf0.01"))
    scorer = application_scorer(spark, ws)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    run_application_scoring(spark, src, df.schema, scorer, out, ckpt, max_files_per_trigger=1,
                            max_batches=2)
    final = run_application_scoring(spark, src, df.schema, scorer, out, ckpt,
                                    max_files_per_trigger=1)
    assert final.count() == final.select("app_id").distinct().count()
    assert final.count() == df.select("app_id").distinct().count()
    batch = scorer(df.dropDuplicates(["app_id"]))
    assert_same_rows(rows_of(final), rows_of(batch), final.columns)


def test_texts_survive_delimited_files(spark, tmp_path):
    texts = [None, "", " ", "a,b\tc", 'say "so"', '"', 'ends with \\', '\\"', "two\nlines", "\r", "a\r\nb", "#", "NULL", "é語"]
    rows = [(i, text, i / 3 if i % 2 else None) for i, text in enumerate(texts)]
    schema = "id int, text string, x double"
    df = spark.createDataFrame(rows, schema)
    files.export_delimited(df, f"{tmp_path}/tabs")
    assert sorted(map(tuple, files.read_export(spark, f"{tmp_path}/tabs", schema).collect())) == rows
    files.export_delimited(df, f"{tmp_path}/commas", ",", header=True)
    back, failures = files.read_delimited(spark, {"all": f"{tmp_path}/commas"}, df.schema)
    plain = [(i, text and text.replace("\r\n", "\n"), x) for i, text, x in rows]
    assert sorted((i, text and text.replace("\r\n", "\n"), x) for i, text, x in back.collect()) == plain
    assert {r["failed"] or 0 for r in failures.collect()} == {0}
