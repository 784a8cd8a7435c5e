"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the documents that its predecessor kept, as
``(spark, docs, folder)`` with ``folder`` holding the other tables, and all
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, decontaminate, language, ngram_join, secrets
from fleetscope.session import run_folder

#: Texts whose words are spread over languages so evenly that none has this share are no usable prose.
LEAST_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a recognisable language and fill in missing language labels."""
    field = language.fit_language_field(docs)
    labelled = language.identify_languages(docs, field, segments=False)
    kept = labelled.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    classes = ngram_join.similar_classes(docs, size=5, threshold=0.8)
    return docs.join(classes.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or nearly so."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every credential."""
    found = secrets.find_secrets(docs, path="source").where("is_secret")
    return secrets.redact(docs, found).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, checked by decoding them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        coded = bpe.encode_and_decode(docs, f.read())
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stored = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
