"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Classifiers and the language model learn from a fixed part of the documents,
told by a checksum of the id, so that the others show how well they do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.llm import (byte_bpe, decontaminate, html_text, language_id, lm_scoring, ngram_jaccard, quality,
                         sentencepiece_codec, simplex_clusters, token_counts, token_file, topk_search, whitening)
from woeflow.llm.sentencepiece_codec import read_file, tokenizer_path
from woeflow.session import work_path
from woeflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Length of the vectors that are clustered.
VECTOR_LENGTH = 64
#: Added to quantised components before whitening, so that none is negative.
RAISED_BY = 100_000


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a row's doc_id falls in one of ``parts`` equal folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = topk_search.quantise(read_table(spark, folder, "embeddings"))
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 hundredths."""
    return ngram_jaccard.near_duplicates(read_table(spark, folder, "documents"), n=4, similarity=85)


def piece_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_documents(docs, read_file(tokenizer_path(PIECE_MODEL))).drop("text")


def likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 likelihood of every document under a model of the training fold."""
    docs = read_table(spark, folder, "documents")
    model = lm_scoring.fit(docs.where(~_in_fold(7, 2)))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and list what the files hold."""
    files = token_file.write_tokens(read_table(spark, folder, "documents"),
                                    read_file(tokenizer_path(WORD_TOKENIZER)).decode())
    return token_file.read_tokens(files)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled training fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels").where(~_in_fold(3, 1)))
    return quality.score_quality(docs, model).select("doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the training fold."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(~_in_fold(5, 0)).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items concerned."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of every document, counted without building them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, read_file(tokenizer_path(PIECE_MODEL))).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def byte_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, encoded and decoded again, as digests."""
    ranks = read_file(tokenizer_path(BYTE_RANKS))
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return byte_bpe.decode_documents(encoded.drop("text"), ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of the usual length around eight centroids, with the spread of each cluster."""
    rows = read_table(spark, folder, "embeddings").where(F.size("embedding") == VECTOR_LENGTH)
    found = simplex_clusters.cluster_vectors(topk_search.quantise(rows), k=8, rounds=10, seed=3)
    if found is None:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    about = spark.createDataFrame(
        [(c, own, sum(found.inertia.values()), simplex_clusters.centroid_digest(found.centroids[c]))
         for c, own in found.inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight main components, in standard deviations."""
    vectors = topk_search.quantise(read_table(spark, folder, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: x + RAISED_BY))
    model = whitening.fit(vectors, wanted=8)
    path = work_path(spark, "whitened")
    whitening.whiten(vectors, model).where("whitened is not null").write.parquet(path)
    rows = spark.read.parquet(path)
    spread = whitening.covariance(rows, "whitened", np.zeros(len(model.variances)))
    off = np.abs(spread - np.eye(len(spread))).max(initial=0)
    total = F.array(*[F.lit(t).cast("long") for t in model.total])
    squares = F.zip_with("vector", total, lambda x, s: (x * model.n - s) * (x * model.n - s))
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return (rows.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
                        F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(float(off)).alias("identity_error")))
