"""BPE encoding and decoding that reuses chunks shared between documents.

A rolling hash over the bytes cuts texts where their content says so, so a
passage copied into another document falls into the same chunks there. A
worker encodes such a chunk once. A cut may split a word; the join is
repaired by encoding again from the last space before it to the first space
behind it, where the new tokens agree with those kept on both sides.
"""

from __future__ import annotations

import functools
import hashlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tastemap.llm.texts import map_texts
from tastemap.llm.word_memo import WordMemo, load_tokenizer

WINDOW = 32
MEAN_CHUNK = 1 << 10
MIN_CHUNK = 1 << 8
MAX_CHUNK = 1 << 14
# Bytes of encoded chunks that one Python worker keeps before it drops the oldest.
KEPT_BYTES = 32 << 20
# Words remembered inside new chunks.
MAX_WORDS = 500_000

_BASE = 0x01000193
_MIX = np.uint32(0x9E3779B1)


def cut_points(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a UTF-8 text; no cut falls inside a character."""
    n = len(data)
    if n <= MIN_CHUNK:
        return [n]
    # The hash of the last 2w bytes comes from two hashes of w bytes.
    rolling, width = data.astype(np.uint32) + np.uint32(1), 1
    while width < WINDOW:
        longer = rolling.copy()
        longer[width:] += rolling[:-width] * np.uint32(pow(_BASE, width, 1 << 32))
        rolling, width = longer, width * 2
    chosen = (rolling * _MIX) >> np.uint32(32 - (MEAN_CHUNK.bit_length() - 1)) == 0
    starts_character = (data & 0xC0) != 0x80
    # A cut stands behind the hashed byte, in front of a new character.
    candidates = np.flatnonzero(chosen[:-1] & starts_character[1:]) + 1
    ends, begin = [], 0
    while n - begin > MIN_CHUNK:
        at = int(np.searchsorted(candidates, begin + MIN_CHUNK))
        end = int(candidates[at]) if at < len(candidates) else n
        if end - begin > MAX_CHUNK:
            end = begin + MAX_CHUNK
            while not starts_character[end]:
                end -= 1
        ends.append(end)
        begin = end
    if begin < n:
        ends.append(n)
    return ends


class Chunk(NamedTuple):
    """Ids of the whole words between the first and the last space, and the open ends."""

    head: str
    ids: np.ndarray | None  # None: no space, all of it is in head
    tail: str


class ChunkedEncoder:
    """Encodes texts for tokenizers in which every space ends a token."""

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        self.words, self.kept_bytes = WordMemo(path, max_words=MAX_WORDS, drops_spaces=True), kept_bytes
        tokenizer = load_tokenizer(path)
        self.strings = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
        self.chunks: dict[bytes, Chunk] = {}
        self.held = 0

    def _new_chunks(self, found: dict[bytes, str]) -> dict[bytes, Chunk]:
        parts = []
        for text in found.values():
            head, *rest = text.split(" ")
            parts.append((head, rest[:-1], rest[-1] if rest else None))
        ids, sizes = self.words.encode([(words, []) for _, words, _ in parts])
        ends = np.cumsum(sizes)
        return {
            key: Chunk(head, None if tail is None else ids[end - size : end].copy(), tail or "")
            for key, (head, _, tail), end, size in zip(found, parts, ends, sizes, strict=True)
        }

    def _keep(self, new: dict[bytes, Chunk]) -> None:
        cost = lambda c: 300 + len(c.head) + len(c.tail) + (0 if c.ids is None else c.ids.nbytes)
        self.chunks.update(new)
        self.held += sum(map(cost, new.values()))
        while self.held > self.kept_bytes:
            self.held -= cost(self.chunks.pop(next(iter(self.chunks))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        keys: list[list[bytes]] = []
        missing: dict[bytes, str] = {}
        known: dict[bytes, Chunk] = {}
        for text in texts:
            data, begin, own = text.encode(), 0, []
            for end in cut_points(np.frombuffer(data, np.uint8)):
                part = data[begin:end]
                key = hashlib.blake2b(part, digest_size=16).digest()
                if key in self.chunks:
                    known[key] = self.chunks[key]
                elif key not in missing:
                    missing[key] = part.decode()
                own.append(key)
                begin = end
            keys.append(own)
        new = self._new_chunks(missing)
        known |= new
        self._keep(new)
        # The words that cuts have split, one after each kept run of ids.
        seams: list[tuple[list[str], list[str]]] = []
        runs: list[list[np.ndarray]] = []
        for own in keys:
            open_word, kept = "", []
            for chunk in map(known.__getitem__, own):
                open_word += chunk.head
                if chunk.ids is not None:
                    seams.append(([open_word], []))
                    kept.append(chunk.ids)
                    open_word = chunk.tail
            seams.append(([open_word], []))
            runs.append(kept)
        ids, sizes = self.words.encode(seams)
        repaired = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        return [np.concatenate([x for run in kept for x in (next(repaired), run)] + [next(repaired)]) for kept in runs]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a tokenizer without a decoder: its token strings, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def worker_encoder(path: str) -> ChunkedEncoder:
    return ChunkedEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text; a null or empty text has none."""

    def rows(keys: list, texts: list[str]) -> list:
        return [keys, worker_encoder(tokenizer).encode(texts)]

    return map_texts(docs, "doc_id", "text", "doc_id bigint, ids array<int>", rows)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """SHA-256 of each document's ids (little-endian, 32 bits) and of the text decoded from them."""

    def rows(keys: list, texts: list[str]) -> list:
        encoder = worker_encoder(tokenizer)
        found = encoder.encode(texts)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return [
            keys,
            [len(ids) for ids in found],
            [digest(ids.astype("<u4").tobytes()) for ids in found],
            [digest(encoder.decode(ids).encode()) for ids in found],
        ]

    fields = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, "doc_id", "text", fields, rows)
