"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

All texts of a piece are measured together in numpy. Prefix sums of a
polynomial give the hash of any byte range, and rolling hashes of words give
those of n-grams, so no n-gram is ever built as a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemap.llm.texts import map_texts, pieces

# Largest allowed share of a text's word characters inside n-grams seen before, by n.
MAX_COVERAGE = {5: 0.30, 7: 0.25, 10: 0.20}
# Largest allowed share inside lines seen before.
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 50
# A text fails when more than this many in 100 words lie in repeated windows of three.
MAX_REPEAT_WORDS = 50

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _scramble(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return keys ^ keys >> np.uint64(29)


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in the array, and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier = np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    repeated = earlier.copy()
    repeated[order[:-1][same]] = True
    return earlier, repeated


def _spread(starts: np.ndarray, n: int) -> np.ndarray:
    """Marks the n words of each marked window."""
    marked = starts.copy()
    for i in range(1, n):
        marked[i:] |= starts[:-i]
    return marked


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """Word, symbol and repetition figures of each text, as arrays."""
    encoded = [text.encode() for text in texts]
    n_texts = len(encoded)
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    limits = np.cumsum(np.fromiter((len(e) + 1 for e in encoded), np.int64, n_texts))
    of_text = lambda positions: np.searchsorted(limits, positions, side="right")

    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    begins, ends = edges[::2], edges[1::2]
    owner = of_text(begins)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    hashed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=hashed[1:])
    back = _powers(_INVERSE, len(data) + 1)
    range_hash = lambda a, b: _scramble((hashed[b] - hashed[a]) * back[a])
    per_text = lambda owners, weights=None: np.bincount(owners, weights, n_texts).astype(np.int64)

    word_characters = characters[ends] - characters[begins]
    result = {"n_words": per_text(owner), "word_chars": per_text(owner, word_characters)}
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    result["n_symbols"] = per_text(of_text(np.flatnonzero(symbols)))

    line_ends = np.flatnonzero(data == 0x0A)
    line_begins = np.concatenate([[0], line_ends[:-1] + 1])
    words_before = np.searchsorted(begins, np.concatenate([line_begins, line_ends]))
    filled = words_before[: len(line_ends)] < words_before[len(line_ends) :]
    line_begins, line_ends = line_begins[filled], line_ends[filled]
    line_owner = of_text(line_begins)
    salt = lambda owners: owners.astype(np.uint64) * _STEP
    earlier, _ = _seen(_scramble(range_hash(line_begins, line_ends) + salt(line_owner)))
    result["n_dup_lines"] = per_text(line_owner[earlier])
    line_characters = np.concatenate([[0], np.cumsum(word_characters)])[np.searchsorted(begins, [line_begins, line_ends])]
    result["line_chars"] = per_text(line_owner[earlier], (line_characters[1] - line_characters[0])[earlier])

    words = range_hash(begins, ends)
    rolling = words
    for n in range(2, max(MAX_COVERAGE) + 1):
        rolling = rolling[:-1] * _STEP + words[n - 1 :] if len(words) >= n else rolling[:0]
        if n != 3 and n not in MAX_COVERAGE:
            continue
        inside = np.zeros(len(words), bool)
        whole = owner[: len(rolling)] == owner[n - 1 :] if len(rolling) else np.zeros(0, bool)
        at = np.flatnonzero(whole)
        earlier, repeated = _seen(_scramble(rolling[at] + salt(owner[at])))
        inside[at[repeated if n == 3 else earlier]] = True
        inside = _spread(inside, n)
        if n == 3:
            result["n_repeat_words"] = per_text(owner[inside])
        else:
            result[f"repeat_chars_{n}"] = per_text(owner[inside], word_characters[inside])
    return result


def verdicts(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the base rules, and which pass every rule."""
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_WORDS * found["n_words"])
    kept = ~failed & (found["line_chars"] <= MAX_LINE_COVERAGE * found["word_chars"])
    for n, most in MAX_COVERAGE.items():
        kept &= found[f"repeat_chars_{n}"] <= most * found["word_chars"]
    return failed, kept


def repetition_report(docs: DataFrame) -> DataFrame:
    """Figures and verdicts for each whole text; a null or empty text has no words and fails."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["line_chars", *(f"repeat_chars_{n}" for n in MAX_COVERAGE)]

    def rows(keys: list, texts: list[str]) -> list:
        found = measure(texts)
        return [keys, *(found[f] for f in figures), *verdicts(found), *(found[s] for s in shares)]

    fields = ", ".join(["doc_id bigint", *(f"{f} bigint" for f in figures), "base_failed boolean, kept boolean", *(f"{s} bigint" for s in shares)])
    return map_texts(docs, "doc_id", "text", fields, rows)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, all columns as they were."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                texts = [t or "" for t in piece.column(text).to_pylist()]
                yield piece.filter(pa.array(verdicts(measure(texts))[1]))

    return docs.mapInArrow(keep, docs.schema)
