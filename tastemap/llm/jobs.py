"""One function per query: ``(spark, data_dir) -> DataFrame`` over the whole tables of a folder.

``data_dir`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet.
Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import chunked_bpe, contamination, html_text, language_id, personal_data, repetition, secrets, simhash, token_counts, token_files, url_filter
from tastemap.llm.texts import read_table
from tastemap.session import work_path


# Hosts, with the start of a path, whose pages are always taken or always left out.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads each document's place and checksum back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.document_checksums(token_files.read_shards(spark, path))


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, with digests of both results."""
    return chunked_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", language_id.in_held_out_fold(F.col("doc_id")))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    found = language_id.identify(docs, profiles)
    return found.select("doc_id", language_id.in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and quality verdict of every document."""
    return repetition.repetition_report(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by rules and by a network trained on what the rules find."""
    docs = read_table(spark, data_dir, "documents")
    return secrets.scan(docs, secrets.train_model(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = contamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    found = personal_data.report(read_table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take, by their URL: by rules, else by models learned from the URLs with a rule."""
    judged = url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
