"""Token files: every document's ids in ascending key order, as one wavelet matrix per shard."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tastemap.llm.texts import pieces
from tastemap.llm.wavelet import WaveletMatrix
from tastemap.llm.word_memo import load_tokenizer, spaced_words, word_memo

# A shard closes with the document that brings it to this many ids.
SHARD_TOKENS = 1 << 20

SHARD_FIELDS = (
    "part int, shard int, doc_ids array<bigint>, sizes array<int>, n_tokens bigint, "
    "planes binary, ranks binary, zeros array<bigint>"
)


def _shard(part: int, shard: int, keys: list, sizes: list[np.ndarray], ids: list[np.ndarray], levels: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(ids), levels)
    planes, ranks, zeros = matrix.to_bytes()
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()),
        "shard": pa.array([shard], pa.int32()),
        "doc_ids": pa.array([keys], pa.list_(pa.int64())),
        "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int32())),
        "n_tokens": pa.array([matrix.n], pa.int64()),
        "planes": pa.array([planes], pa.binary()),
        "ranks": pa.array([ranks], pa.binary()),
        "zeros": pa.array([zeros], pa.list_(pa.int64())),
    })


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes shards to a new folder.

    ``docs`` needs ``doc_id`` and ``text``. Files follow each other in
    ascending ``doc_id``; a null ``doc_id`` comes first and a null text is
    empty, so it has the end id only. Repeated keys are kept, in text order.
    An empty table gives a folder without shards.
    """
    levels = max(load_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for piece in pieces(batch, 1):
                found, lengths = word_memo(tokenizer).encode([spaced_words(t) for t in piece.column(1).to_pylist()])
                ids.append(np.insert(found, np.cumsum(lengths), end_id))
                sizes.append(lengths + 1)
                keys += piece.column(0).to_pylist()
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield _shard(part, shard, keys, sizes, ids, levels)
                    shard, held, keys, sizes, ids = shard + 1, 0, [], [], []
        if keys:
            yield _shard(part, shard, keys, sizes, ids, levels)

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, SHARD_FIELDS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_FIELDS).parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """For each shard, the number of ids in all shards before it."""

    def before(window: WindowSpec, size: str) -> Column:
        return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(size)

    # One row for each written part, so a single task can add them up.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts = parts.select("part", before(Window.orderBy("part"), "part_tokens").alias("part_start"))
    within = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard"), "n_tokens").alias("within"))
    return within.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("within")).alias("shard_start"))


def document_checksums(shards: DataFrame) -> DataFrame:
    """Each document's place, id count and CRC-32, read back from its shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_bytes(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])
                ids = matrix.ids().astype("<u4")
                ends = np.cumsum(np.asarray(row["sizes"], np.int64))
                begins = ends - row["sizes"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "begin": pa.array(begins, pa.int64()),
                    "n_tokens": pa.array(ends - begins, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
                })

    fields = "part int, shard int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"
    return (
        shards.mapInArrow(decode, fields)
        .join(shard_starts(shards), ["part", "shard"])
        .select("doc_id", (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
    )
