"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three letters,
permuted by their places and multiplied, are bound into one for the n-gram;
those of all n-grams of a text are bundled by adding them up. Languages are
bundles of labelled texts, and a document belongs to the one at the smallest
angle.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.texts import map_texts

DIMENSIONS = 512
# Letters share this many vectors; 0 stands for anything that is no letter.
ALPHABET = 98
# Profiles are learned from at most this many labelled documents of each language.
DOCS_PER_LANGUAGE = 2000

# Texts whose n-grams are counted in one table.
COUNTED_TEXTS = 256

UNKNOWN = "und"


class Profiles(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # one row of unit length for each language


@functools.cache
def _symbols() -> np.ndarray:
    """The vector number of each code point."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (ALPHABET - 1) + 1, 0).astype(np.uint8)


@functools.cache
def _letter_vectors() -> np.ndarray:
    """The letters' vectors as they stand in first, second and third place."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (ALPHABET, DIMENSIONS))
    return np.stack([np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors])


def ngram_vectors(codes: np.ndarray) -> np.ndarray:
    """Binds the letters of each n-gram."""
    first, second, third = _letter_vectors()
    return first[codes // ALPHABET**2] * second[codes // ALPHABET % ALPHABET] * third[codes % ALPHABET]


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes that occur in the texts, and how often each text has each of them."""
    lowered = [text.lower() for text in texts]
    points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), "<u4")
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols, owner = np.concatenate([[0], symbols[kept], [0]]).astype(np.int64), owner[kept]
    middle = symbols[1:-1] > 0
    codes = ((symbols[:-2] * ALPHABET + symbols[1:-1]) * ALPHABET + symbols[2:])[middle]
    place = np.zeros(ALPHABET**3, np.int64)
    place[codes] = 1
    distinct = np.flatnonzero(place)
    place[distinct] = np.arange(len(distinct))
    counts = np.bincount(owner[middle] * len(distinct) + place[codes], minlength=len(texts) * len(distinct))
    return distinct, counts.reshape(len(texts), len(distinct))


def predict(texts: list[str], profiles: Profiles) -> tuple[list[str], np.ndarray]:
    """Language and cosine of each text; no letter, or no profile, gives ``und`` and 0."""
    found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    for begin in range(0, len(texts) if profiles.languages else 0, COUNTED_TEXTS):
        codes, counts = count_ngrams(texts[begin : begin + COUNTED_TEXTS])
        bundles = counts.astype(np.float32) @ ngram_vectors(codes).astype(np.float32)
        lengths = np.linalg.norm(bundles, axis=1)
        cosines = bundles @ profiles.vectors.T / np.maximum(lengths, 1e-9)[:, None]
        for i in np.flatnonzero(counts.any(axis=1)):
            best = cosines[i].argmax()
            found[begin + i], scores[begin + i] = profiles.languages[best], min(max(cosines[i, best], 0), 1)
    return found, scores


def learn_profiles(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Bundles the texts of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Of a language with more
    documents, those with the smallest hash of ``doc_id`` are taken.
    """
    labelled = labelled.where("lang is not null").withColumn("_order", F.xxhash64("doc_id"))
    ranked = labelled.select("lang", "_order", F.row_number().over(Window.partitionBy("lang").orderBy("_order")).alias("rank"))
    limits = ranked.where(F.col("rank") <= docs_per_language).groupBy("lang").agg(F.max("_order").alias("last")).collect()
    if not limits:
        return Profiles([], np.empty((0, DIMENSIONS), np.float32))
    last = F.create_map(*(F.lit(x) for row in limits for x in (row["lang"], row["last"])))
    chosen = labelled.where(F.col("_order") <= last[F.col("lang")])

    def rows(languages: list[str], texts: list[str]) -> list:
        found: dict[str, np.ndarray] = {}
        for begin in range(0, len(texts), COUNTED_TEXTS):
            codes, counts = count_ngrams(texts[begin : begin + COUNTED_TEXTS])
            for language, row in zip(languages[begin:], counts):
                found.setdefault(language, np.zeros(ALPHABET**3, np.int64))[codes] += row
        seen = {language: np.flatnonzero(total) for language, total in found.items()}
        names = [language for language, codes in seen.items() for _ in codes]
        none = np.empty(0, np.int64)
        return [names, np.concatenate([none, *seen.values()]), np.concatenate([none, *(found[l][c] for l, c in seen.items())])]

    counted = map_texts(chosen, "lang", "text", "lang string, code bigint, n bigint", rows)
    # At most ALPHABET ** 3 rows for each language.
    found = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages, vectors = [], []
    for language, part in found.sort_values(["lang", "code"]).groupby("lang"):
        bundle = part["n"].to_numpy(np.float64) @ ngram_vectors(part["code"].to_numpy()).astype(np.float64)
        languages.append(language)
        vectors.append(bundle / max(np.linalg.norm(bundle), 1e-9))
    return Profiles(languages, np.array(vectors, np.float32).reshape(-1, DIMENSIONS))


def in_held_out_fold(key: Column) -> Column:
    """A fixed fifth of the documents, chosen by key, that profiles are not learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each whole text."""

    def rows(keys: list, texts: list[str]) -> list:
        return [keys, *predict(texts, profiles)]

    return map_texts(docs, "doc_id", "text", "doc_id bigint, lang_pred string, score double", rows)
