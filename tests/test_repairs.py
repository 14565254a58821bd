"""Cases that small, tidy tables don't show: many files, missing and separating
variables, large means, line breaks."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from woeflow.functions.columns import parse_number
from woeflow.operators import assemble
from woeflow.operators.binning import auto_bin_many
from woeflow.operators.model import WeightedDesign, pearson_matrix, select_forward_aic, select_stepwise_pvalue
from woeflow.plans import assembly_jobs, stream_jobs
from woeflow.sources.tables import TABLES, Workspace, read_table

KEY = ["input_key", "recall_date"]


def test_feature_table_has_every_mapped_feature(spark):
    folder = sf_dir("sf0.01")
    got = assembly_jobs.build_feature_table_job(spark, folder)
    rows = pd.read_parquet(f"{folder}/factor_values.parquet")
    names = pd.read_parquet(f"{folder}/factor_names.parquet").query("version == 'V2'").drop_duplicates()
    rows = rows.merge(names, left_on="feature", right_on="internal_name")
    rows["number"] = pd.to_numeric(rows["value"].str.strip(" "), errors="coerce")
    rows = rows.sort_values(["load_ts", "value"], na_position="last").drop_duplicates([*KEY, "outside_name"])
    wide = rows.pivot(index=KEY, columns="outside_name", values="number")
    groups = rows.groupby("outside_name")["type"].min()
    outside = dict(zip(names["internal_name"], names["outside_name"], strict=True))
    for group, internal in assembly_jobs.GROUP_INDICATORS.items():
        mark = wide[outside[internal]]
        for c in groups.index[(groups == group) & (groups.index != outside[internal])]:
            wide[c] = wide[c].fillna(0).where(mark.notna())
    assert len(wide.columns) > 100 and set(wide.columns) <= set(got.columns)
    # A sample with several device profiles has several rows.
    own = got.where("v2_mark = 1").select(*KEY, *wide.columns).dropDuplicates(KEY).toPandas().set_index(KEY).sort_index()
    np.testing.assert_array_equal(own.to_numpy(float), wide.sort_index().to_numpy(float))


def test_partitions_of_wide_rows_grow_in_number(spark, monkeypatch):
    ws = Workspace(spark, sf_dir("sf0.01"))
    monkeypatch.setattr(assemble, "ROWS_AT_ONCE", 1000, raising=False)
    wide = assembly_jobs.long_feature_table(ws)
    assert wide.rdd.getNumPartitions() == -(-ws.factor_values.count() // 1000) > 20


@pytest.mark.parametrize(("job", "table"), [(stream_jobs.feature_arrival_stream_job, "factor_values"),
                                            (stream_jobs.score_application_stream_job, "applications")])
def test_streams_read_tables_of_many_files(spark, job, table):
    folder = tempfile.mkdtemp(prefix="woeflow-many-")
    for name in TABLES:
        rows = read_table(spark, sf_dir("sf0.001"), name)
        rows.repartition(3 if name == table else 1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    one, many = (sorted(map(tuple, job(spark, f).collect())) for f in (sf_dir("sf0.001"), folder))
    assert one and len(one) == len(many) and [r[0] for r in one] == [r[0] for r in many]


def test_separating_candidate_is_skipped(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=400)
    y = (x + rng.normal(size=400) > 0).astype(float)
    rows = [(float(a), float(2 * b - 1), float(b)) for a, b in zip(x, y, strict=True)]
    design = WeightedDesign(spark.createDataFrame(rows, "x double, tells double, y double"), ["x", "tells"], "y")
    log, terms = select_forward_aic(design, ["x", "tells"])
    assert terms == ["x"] and [step[2] for step in log] == [True, False]
    assert select_stepwise_pvalue(design, ["x", "tells"]) == ["x"]


def test_variable_without_values_keeps_its_bin(spark):
    rows = spark.range(200).select((F.col("id") % 7).cast("double").alias("a"), F.lit(None).cast("double").alias("b"),
                                   (F.col("id") % 3 == 0).cast("int").alias("y"))
    assert auto_bin_many(rows, ["a", "b"], "y").where("var_name = 'b'").select("clus_num", "is_missing").collect() == [
        (1, True)]
    assert auto_bin_many(rows, ["b"], "y").count() == 1


def test_correlation_survives_a_large_mean(spark):
    x, noise = np.random.default_rng(4).normal(size=(2, 500))
    y = x + noise
    df = spark.createDataFrame([(1e7 + float(a), 1e7 + float(b), 3.0) for a, b in zip(x, y, strict=True)],
                               "a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)
    assert got["a", "a"] == pytest.approx(1) and got["c", "c"] is None


def test_number_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("5\n",), (" 5 ",), ("1e2",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, 5.0, 100.0]


def test_approximate_sample_count_is_close(spark):
    for scale in ("sf0.01", "sf0.1"):
        exact = assembly_jobs.count_samples_job(spark, sf_dir(scale)).first()[0]
        near = assembly_jobs.approx_count_samples_job(spark, sf_dir(scale)).first()[0]
        assert abs(near - exact) <= 0.02 * exact


def test_profiles_are_not_broadcast(spark, tmp_path):
    samples = spark.createDataFrame([("k1", "i1", "2017-01-01", 1), ("k2", None, "2017-01-02", 0), ("k3", "i3", "2017-01-03", 0)],
                                    "input_key string, imei string, recall_date string, label int")
    # A stored table has a known size, here a small one.
    spark.createDataFrame([("i1", "x"), ("i2", "y")], "imei string, a_cell string").write.parquet(f"{tmp_path}/profiles")
    found = assemble.lookup_profiles(samples, spark.read.parquet(f"{tmp_path}/profiles"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["input_key"]: r["cell"] for r in found.collect()} == {"k1": "x", "k2": None, "k3": None}
