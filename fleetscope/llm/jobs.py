"""Corpus jobs: each reads tables of a data folder and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (bpe, decontaminate, hard_negatives, language, middle, ngram_join, packing, personal_data,
                            quality, secrets, url_rules, vector_search, warc)
from fleetscope.llm.url_rules import Rule
from fleetscope.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    field = language.fit_language_field(docs.where(~F.col("held_out")))
    labelled = language.identify_languages(docs.select("doc_id", "text", "held_out"), field, segments=False)
    return labelled.select("doc_id", "held_out", "lang_pred", "score")


def _vocabulary(tokenizer_dir: str | None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, _vocabulary(tokenizer_dir))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold("doc_id", 5) == 0).alias("held_out"))
    model = quality.fit_quality_model(docs, _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: The site's host and path rules.
URL_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report the records found."""
    archives = warc.write_archives(_table(spark, folder, "pages"), run_folder(spark, "warc"))
    return warc.read_archives(archives, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def _stepped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings without null or non-finite components, each component in whole steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    whole = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    return _table(spark, folder, "embeddings").where(whole).withColumn("embedding", steps)


def vector_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one, by products of components in steps of 1/256."""
    vectors = _stepped_vectors(spark, folder).select("vec_id", "embedding")
    return vector_search.nearest_by_product(vectors, F.col("vec_id") % 50 == 0)


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for five positives of every fiftieth vector, with every seventh vector moved to the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _stepped_vectors(spark, folder).withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    moved = middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = middle.restored_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary(tokenizer_dir),
                                    run_folder(spark, "packing"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents, with the place and similarity of the best window."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    order = "map('email', 0, 'ip', 1, 'card', 2, 'phone', 3)"
    every = (f"array_sort(concat(base, discovered), (a, b) -> case when a.start != b.start then a.start - b.start "
             f"else {order}[a.kind] - {order}[b.kind] end)")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(personal_data.span_line("base")), 256).alias("base_sha256"),
                        F.expr(personal_data.span_line(every)).alias("spans"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every long token or assigned value of the documents that may be a credential, judged by the forest."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), path="source")
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def ngram_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return ngram_join.similar_classes(_table(spark, folder, "documents"), size=3, threshold=0.9)
