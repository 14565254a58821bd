"""Clean a corpus of documents and encode it for training.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns
the documents it keeps, with all their columns; the last adds token ids. ``folder``
holds the tables that steps learn from or compare with (labels, benchmark).
``run`` applies them to the folder's documents and writes the rows between two
steps to shared storage, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.llm import decontaminate, language_id, ngram_jaccard, quality, sentencepiece_codec
from woeflow.llm.jobs import PIECE_MODEL
from woeflow.llm.sentencepiece_codec import read_file, tokenizer_path
from woeflow.session import work_path
from woeflow.sources.tables import read_table

#: Documents below this quality score go. Short clean texts score lower than long ones.
LEAST_QUALITY = 0.1


def _text_and_rest(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that judging a text replaces none of them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_rest"))


def _whole_rows(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*[F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in columns])


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, also those without a text or without a letter."""
    model = language_id.fit(docs.select("text", "lang"))
    return _whole_rows(language_id.identify(_text_and_rest(docs), model).where("fits"), docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled texts are of low quality. A null text is judged as
    an empty one."""
    model = quality.fit(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    judged = quality.score_quality(_text_and_rest(docs), model)
    return _whole_rows(judged.where(F.col("score") >= LEAST_QUALITY), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Of rows alike in id and text one
    stays; different texts that share an id stay together. Rows without an id stay, and so do
    null and empty texts."""
    groups = ngram_jaccard.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    # Both steps below need the rows of an id together, so texts are shuffled once for both.
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    return (kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and empty texts hold none."""
    return decontaminate.remove_passages(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each document; null and empty texts have none."""
    return sentencepiece_codec.encode_documents(docs, read_file(tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark texts", drop_benchmark_texts),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), work_path(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
