"""Daily intake over many files: late rows, restarts and repeated batches."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.conftest import sf_dir
from woeflow.streaming import intake


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """Folder of files in order of arrival; a tenth of the rows arrive with a much later file."""
    apps = spark.read.parquet(f"{sf_dir('sf0.001')}/applications.parquet")
    rows = sorted(apps.collect(), key=lambda r: (r["app_ts"], r["app_id"]))
    rng, folder = np.random.default_rng(2), tmp_path_factory.mktemp("arrivals")
    file = np.minimum(np.arange(len(rows)) * 4 // len(rows) + np.where(rng.random(len(rows)) < 0.1, rng.integers(1, 3, len(rows)), 0), 3)
    frames = [spark.createDataFrame([r for r, f in zip(rows, file, strict=True) if f == k], apps.schema) for k in range(4)]
    return apps, frames, folder


def totals(apps):
    return Counter((r["app_ts"].date(), r["channel"]) for r in apps.select("app_ts", "channel").collect())


def test_rows_add_up_over_restarts(spark, arrivals):
    apps, frames, folder = arrivals
    published = {}
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        # Every run starts anew from the checkpoint, with the files that came since.
        rows = intake.run_daily_intake(spark, f"{folder}/in", apps.schema, f"{folder}/state", max_files_per_trigger=1).collect()
        tables = intake.IntakeTables(spark, f"{folder}/state/tables", apps.schema)
        now = {(r["day"], r["channel"]): (r["n"], r["amount"]) for r in tables.read("published").collect()}
        assert len(now) == tables.read("published").count()
        assert published.items() <= now.items()
        published = now
    assert {(r["day"], r["channel"]): r["n_rows"] for r in rows} == totals(apps)
    assert sum(r["n_late"] for r in rows) == tables.read("late").count() > 0
    assert sum(r["amount"] for r in rows) == pytest.approx(apps.selectExpr("sum(amount)").first()[0])


def test_a_repeated_batch_counts_once(spark, arrivals, tmp_path, monkeypatch):
    apps, frames, _ = arrivals
    tables = intake.IntakeTables(spark, str(tmp_path), apps.schema)
    intake.take_in(tables, frames[0], 0)
    write = tables.write

    def fail(table, part, rows):
        if table == "progress":
            raise OSError("made up for the test: lost before the batch was noted")
        write(table, part, rows)

    monkeypatch.setattr(tables, "write", fail)
    with pytest.raises(OSError, match="made up"):
        intake.take_in(tables, frames[1], 1)
    monkeypatch.undo()
    for number, frame in [(1, frames[1]), (1, frames[1]), (0, frames[0]), (2, frames[2].limit(0)), *enumerate(frames[2:], 3)]:
        intake.take_in(tables, frame, number)
    assert {(r["day"], r["channel"]): r["n_rows"] for r in intake.intake_result(tables).collect()} == totals(apps)
