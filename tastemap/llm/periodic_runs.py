"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are
equal) that holds at least four periods and six words and can't be extended.

The words are read in order. Each word's earlier occurrences extend the match
length of their lag (a diagonal of the word-by-word comparison of the text with
itself); a diagonal that is not extended has ended, and is a run if it is long
enough. Only occurrences that can still lead to a run count: those at whose lag
a window of words before agrees as well. Lags are taken in bands, each with one
window length that is at least twice and at most three times its lags. In a
run of smallest period ``p`` the nearest earlier copy of such a window lies
exactly ``p`` words back, so each word has one link in a band, common words
make no extra ones, and multiples of a period are never mistaken for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.texts import map_texts

MIN_WORDS = 6
MIN_PERIODS = 4

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _links(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each band of lags: its window length, and the words with a link and its lag, in text order."""
    n = len(codes)
    spread = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    spread ^= spread >> np.uint64(29)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * _powers(_BASE, n))])
    back = _powers(_INVERSE, n)
    ends = np.arange(n)
    lag = 1
    while len(ends) and MIN_PERIODS * lag <= n:
        window, highest = 3 * lag, 3 * lag // 2
        ends = ends[ends >= window - 1]
        keys = (sums[ends + 1] - sums[ends + 1 - window]) * back[ends + 1 - window]
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later, earlier = ends[order[1:][same]], ends[order[:-1][same]]
        within = (later - earlier >= lag) & (later - earlier <= highest)
        place = np.argsort(later[within])
        yield window, later[within][place], (later - earlier)[within][place]
        # A longer window can only recur where this one does.
        ends = np.union1d(later, earlier)
        lag = highest + 1


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    runs = []
    for window, places, lags in _links(codes):
        active = matched = last = 0  # the band's one open diagonal: its lag, match length and last word
        for place, lag in [*zip(places.tolist(), lags.tolist()), (0, 0)]:
            if lag == active and place == last + 1:
                matched += 1
            else:
                length = matched + active
                if active and length >= max(MIN_WORDS, MIN_PERIODS * active):
                    runs.append((last + 1 - length, length, active))
                active, matched = lag, window
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` of the whole text, and the ``collapsed`` text.

    Words are parted by ASCII white space. A null or empty text has no runs and
    collapses to the empty text. Rows are taken one by one, so repeated ones
    give repeated results, and an empty table an empty one.
    """

    def rows(keys: list, texts: list[str]) -> list:
        found, collapsed = [], []
        for text in texts:
            words = text.encode().split()
            runs = find_runs(words)
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            collapsed.append(b" ".join(collapse(words, runs)).decode())
        return [keys, found, collapsed]

    run_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return map_texts(docs, "doc_id", "text", f"doc_id bigint, runs {run_type}, collapsed string", rows)


def run_report(found: DataFrame) -> DataFrame:
    """One line for each row of :func:`periodic_runs`: its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the shortest period.
    ``exponent_milli`` is how often the period fits into the run, in thousandths.
    Without a run the four figures of the longest are null.
    """
    order = lambda run: F.struct((-run["length"]).alias("a"), run["start"].alias("b"), run["period"].alias("c"))
    longest = F.array_min(F.transform("runs", order))
    start, length, period = longest["b"], -longest["a"], longest["c"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
