"""Physical plan shapes the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from woeflow.operators import binning as B
from woeflow.plans import assembly_jobs, scoring_jobs
from woeflow.sources.tables import Workspace

CATEGORICAL = ["channel", "cus_sex", "cus_education", "other_person_type", "marriage", "housing",
               "occupation", "province"]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        if mode == "simple":
            df.explain()
        else:
            df.explain(mode)
    return buf.getvalue()


def test_binning_scans_once_whatever_the_variable_count(spark):
    apps = Workspace(spark, sf_dir("sf0.01")).applications
    one = plan_text(B.bin_all_categorical(apps, CATEGORICAL[:1], "target"), "simple")
    many = plan_text(B.bin_all_categorical(apps, CATEGORICAL, "target"), "simple")
    assert one.count("FileScan parquet") == 1
    assert many.count("FileScan parquet") == 1


def test_woe_encoding_is_a_projection(spark):
    enc = scoring_jobs.Encoded(spark, sf_dir("sf0.01"))
    text = plan_text(enc.frame())
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark):
    apps = Workspace(spark, sf_dir("sf0.01")).applications
    text = plan_text(B.class_categorical(
        apps.where(F.col("sample_set") == "train"), "cus_education", "target"))
    assert "EqualTo(sample_set,train)" in text
    assert "ReadSchema: struct<sample_set:string,cus_education:string,target:int>" in text


def test_no_row_at_a_time_python(spark):
    folder = sf_dir("sf0.01")
    for df in [assembly_jobs.clean_by_dictionary_job(spark, folder),
               assembly_jobs.pivot_first_job(spark, folder),
               scoring_jobs.score_rows_job(spark, folder)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text


def test_ranking_windows_stay_within_range_partitions(spark):
    df = scoring_jobs.score_buckets_job(spark, sf_dir("sf0.01"))
    lines = plan_text(df, "simple").splitlines()
    row_windows = [ln for ln in lines if "Window [sum(_m_rank" in ln]
    assert row_windows and all("windowspecdefinition(_part" in ln for ln in row_windows)
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            # Only the per-partition totals (one row per range partition) meet in one task.
            assert any("_tot_" in prev for prev in lines[max(0, i - 3):i])
