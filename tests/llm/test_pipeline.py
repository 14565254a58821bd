"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tests.conftest import sf_dir


def test_each_stage_keeps_whole_rows(spark):
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in rows} < before, name
        assert len(rows) > 0.6 * len(before), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_pipeline_ends_in_tokens(spark):
    rows = corpus_pipeline.run(spark, sf_dir("sf0.001")).collect()
    assert rows and all(r["n_tokens"] == len(r["tokens"]) and r["round_trip"] for r in rows)


def test_texts_in_no_learned_language_go(spark):
    folder = sf_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    # Random letters are made up for the test; the others open a public declaration.
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz  "), 600)
    strange = [(-1, "".join(letters)),
               (-2, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni "
                    "rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa."),
               (-3, "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и "
                    "совестью и должны поступать в отношении друг друга в духе братства.")]
    short = docs.selectExpr("-10 - doc_id", "substring(text, 1, 80)", "cast(null as string)").where("text rlike '[a-z]{3}'")
    added = spark.createDataFrame([(*r, None) for r in strange], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs.union(short).union(added), folder).select("doc_id").collect()
    ids = {r["doc_id"] for r in kept}
    assert not ids & {-1, -2, -3}
    assert sum(i >= 0 for i in ids) > 0.998 * docs.count()
    assert sum(i <= -10 for i in ids) > 0.995 * short.count()
