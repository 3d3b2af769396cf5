"""Turns a table of raw documents into clean, encoded training text.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``,
works on every document the step before it kept, and returns a table that is
written before the next step reads it. Rows are told apart by a key of their
own, so a ``doc_id`` may be null or stand in several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import chunked_bpe, contamination, personal_data, repetition, simhash
from tastemap.llm.jobs import tokenizer_path
from tastemap.llm.texts import ROW_KEY, read_table, row_texts, with_row_key
from tastemap.session import stage_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves."""
    return repetition.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest ``doc_id``, null last."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicates(row_texts(keyed), shingle_words=3, max_bits=3)
    groups = stage_table(groups.select(F.col("doc_id").alias(ROW_KEY), "component_id"), "near-copy-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY].alias(ROW_KEY)
    kept = groups.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(first)
    copies = stage_table(groups.select(ROW_KEY).join(kept, ROW_KEY, "left_anti"), "near-copies")
    return keyed.join(copies, ROW_KEY, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    keyed = with_row_key(docs)
    found = contamination.contamination(row_texts(keyed), read_table(spark, data_dir, "benchmark"))
    leaks = stage_table(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW_KEY)), "contaminated")
    return keyed.join(leaks, ROW_KEY, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    cleaned = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return chunked_bpe.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the encoded ones."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
