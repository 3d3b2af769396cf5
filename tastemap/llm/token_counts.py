"""Token counts by byte-pair merging, without producing ids.

A word starts as one symbol for each byte. A heap gives the adjacent pair of
lowest rank, a linked list joins it, and every merge leaves one symbol fewer:
the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import functools
import heapq
import json

import regex
from pyspark.sql import DataFrame

from tastemap.llm.texts import map_texts
from tastemap.llm.word_memo import spaced_words

# Words whose counts one Python worker remembers before it starts afresh.
MAX_WORDS = 1_000_000

# How byte-level tokenizers part a text before merging.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def count_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Joins the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        found = merges.get((symbols[i], symbols[i + 1]))
        if found:
            heap.append((found[0], i, found[1]))
    heapq.heapify(heap)
    done = 0
    while heap:
        rank, left, joined = heapq.heappop(heap)
        right = after[left]
        # An entry is out of date when a neighbour has merged since.
        if symbols[left] < 0 or right >= n or merges.get((symbols[left], symbols[right])) != (rank, joined):
            continue
        symbols[left], symbols[right] = joined, -1
        after[left] = following = after[right]
        done += 1
        if following < n:
            before[following] = left
            found = merges.get((joined, symbols[following]))
            if found:
                heapq.heappush(heap, (found[0], left, found[1]))
        previous = before[left]
        if previous >= 0:
            found = merges.get((symbols[previous], joined))
            if found:
                heapq.heappush(heap, (found[0], previous, found[1]))
    return done


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Counts(dict):
    def __init__(self, lead: str, counter: MergeCounter):
        super().__init__()
        self.lead, self.counter = lead, counter

    def __missing__(self, word: str) -> int:
        count = self[word] = self.counter.count_word(self.lead + word)
        return count


class MergeCounter:
    """Counts the tokens a byte-level BPE file gives, its special strings included."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary = parts["model"]["vocab"]
        self.merges = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.symbols = [vocabulary[letter] for letter in byte_letters()]
        special = sorted((x["content"] for x in parts["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.max_words = max_words
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.alone, self.spaced = _Counts("", self), _Counts(" ", self)

    def count_word(self, text: str) -> int:
        texts = self.special.split(text)
        total = len(texts) - 1
        for part in texts:
            for word in PRETOKEN.findall(part):
                data = word.encode()
                total += len(data) - count_merges([self.symbols[b] for b in data], self.merges)
        return total

    def count(self, text: str) -> int:
        if len(self.alone) + len(self.spaced) > self.max_words:
            self._start_afresh()
        alone, spaced = spaced_words(text)
        return sum(map(self.alone.__getitem__, alone)) + sum(map(self.spaced.__getitem__, spaced))


@functools.lru_cache(maxsize=1)
def worker_counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of each whole text, and whether they pass ``limit``.

    A null text counts as empty and has no bytes and no tokens.
    """

    def rows(keys: list, texts: list[str]) -> list:
        counter = worker_counter(tokenizer)
        counts = [counter.count(text) for text in texts]
        return [keys, [len(text.encode()) for text in texts], counts, [n > limit for n in counts]]

    fields = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_texts(docs, "doc_id", "text", fields, rows)
