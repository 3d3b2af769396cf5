"""Near-duplicate documents by SimHash fingerprints and an index of their positional bytes.

Fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their eight bytes, so a linked pair shares at least ``8 - d`` bytes in place.
The index lists distinct fingerprints under groups of positional bytes that
every such pair must have in common; within a list, shared bytes are tallied,
pairs below the guaranteed number drop out, and the rest are verified bit by
bit. Only links that join something new leave a list, so a large group of
copies gives as many links as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemap.llm.components import components
from tastemap.llm.texts import map_texts
from tastemap.session import stage_table

SEED = 42
BYTES = 8
# One byte can sum this many bits.
_LANE = 255
_ONES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words; fewer words make one shingle, none make none.

    Words part at ASCII white space; only A-Z are lower-cased.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    count = max(1, len(words) - length + 1)
    shingles = map(b" ".join, zip(*(words[i : i + count] for i in range(length)))) if len(words) > length else [b" ".join(words)]
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; an empty run gives zero."""
    result = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    sizes = sizes[filled]
    begins = np.cumsum(sizes) - sizes
    blocks = -(-sizes // _LANE)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(begins - first * _LANE, blocks) + np.arange(int(blocks.sum())) * _LANE
    for bit in range(8):
        # Eight counters side by side, one in each byte.
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _ONES, starts)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, BYTES), first, axis=0, dtype=np.int64)
        chosen = (counts * 2 > sizes[:, None]).astype(np.uint64)
        for byte in range(BYTES):
            result[filled] |= chosen[:, byte] << np.uint64(8 * byte + bit)
    return result


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each whole text, as a signed number."""

    def rows(keys: list, texts: list[str]) -> list:
        hashes = [shingle_hashes(text, shingle_words) for text in texts]
        sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        return [keys, majority_bits(np.concatenate(hashes), sizes).view(np.int64)]

    return map_texts(docs, "doc_id", "text", "doc_id bigint, fingerprint bigint", rows)


def byte_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions of which any ``8 - max_bits`` equal bytes contain one.

    The larger part of the equal bytes lies in one half of the fingerprint, so
    the groups are all choices of that many bytes from either half.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    size = -(-(BYTES - max_bits) // 2)
    halves = range(BYTES // 2), range(BYTES // 2, BYTES)
    return [group for half in halves for group in combinations(half, size)]


def _keys(fingerprint: Column, max_bits: int) -> Column:
    """One key for each group of positional bytes: the group's number and the bytes themselves."""
    groups = byte_groups(max_bits)
    masks = [sum(0xFF << 8 * byte for byte in group) for group in groups]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("group"), fingerprint.bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a list which links connect, without a circle.

    Each fingerprint is compared with those not reached yet, in one sweep. A
    group of near copies is reached in a few sweeps.
    """
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    rest, open_ = prints, []
    while len(rest):
        if open_:
            now = open_.pop()
        else:
            now, rest = rest[0], rest[1:]
        differing = rest ^ now
        shared = np.zeros(len(rest), np.uint8)
        for byte in range(BYTES):
            shared += differing & np.uint64(0xFF << 8 * byte) == 0
        near = shared >= BYTES - max_bits
        near[near] = np.bitwise_count(differing[near]) <= max_bits
        if near.any():
            found, rest = rest[near], rest[~near]
            left.append(np.full(len(found), now))
            right.append(found)
            open_.extend(found)
    none = np.empty(0, np.uint64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(u, v)`` between distinct fingerprints that differ in ``max_bits`` bits or fewer.

    The links connect the same fingerprints as all links together would.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(prints: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            found = [spanning_links(prints[a:b], max_bits) for a, b in zip([0, *ends[:-1]], ends) if b - a > 1]
            u, v = (np.concatenate([x[i] for x in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_pydict({"u": u, "v": v})

        open_: list[np.ndarray] = []  # the list that the next batch may continue
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            group, held, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.astype(np.int64).view(np.uint64)
            changes = np.flatnonzero((group[1:] != group[:-1]) | (held[1:] != held[:-1])) + 1
            if last is not None and last != (group[0], held[0]):
                whole = np.concatenate(open_)
                yield links(whole, np.array([len(whole)]))
                open_ = []
            last = (group[-1], held[-1])
            if not len(changes):
                open_.append(prints)
                continue
            whole = np.concatenate([*open_, prints[: changes[-1]]])
            yield links(whole, changes + (len(whole) - changes[-1]))
            open_ = [prints[changes[-1] :]]
        if open_:
            whole = np.concatenate(open_)
            yield links(whole, np.array([len(whole)]))

    index = distinct.select(F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"), "fingerprint")
    return (
        index.select("key.group", "key.bytes", "fingerprint")
        .repartition("group", "bytes")
        .sortWithinPartitions("group", "bytes")
        .mapInArrow(search, "u bigint, v bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Fingerprints link at ``max_bits`` or fewer differing bits. Texts without a
    word, null ones included, share fingerprint zero, which links like any
    other. An empty table gives an empty result.
    """
    prints = stage_table(fingerprints(docs, shingle_words), "fingerprints")
    # Copies meet here: from now on their fingerprint counts once.
    distinct = stage_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stage_table(rooted, "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
