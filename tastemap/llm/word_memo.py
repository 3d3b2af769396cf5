"""Tokenizing long texts through a bounded memo of their words.

Byte-level tokenizers never let a token reach from one word over the next
single space, so each distinct word needs the tokenizer only once.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

# Spark runs one task on each core, so the library's own threads would only compete.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Words remembered by one Python worker before it forgets the rarest ones.
MAX_WORDS = 700_000
# New words that the tokenizer gets at once.
ENCODED_TOGETHER = 1000
# Stands for a space in byte-level vocabularies.
SPACE_LETTER = "\u0120"

# A space behind a white-space character belongs to a longer run of white space.
_RUN = re.compile(r"\s ")
# Where a text may be cut without changing its tokens: before a lone space or a run that begins with one.
_CUT = re.compile(r"(?<=\S)(?= )")


def spaced_words(text: str) -> tuple[list[str], list[str]]:
    """Parts of a text that tokenize alone: whole parts, then words that follow one space each."""
    if _RUN.search(text):
        return _CUT.split(text), []
    first, *rest = text.split(" ")
    return [first], rest


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Indexes(dict):
    """Gives each new word the next number and notes it for encoding."""

    def __init__(self, lead: str, noted: list[str]):
        super().__init__()
        self.lead, self.noted = lead, noted

    def __missing__(self, word: str) -> int:
        index = self[word] = len(self.noted)
        self.noted.append(self.lead + word)
        return index


class WordMemo:
    """Encodes lists of words to token ids; the tokenizer sees each remembered word once.

    ``drops_spaces`` says that the tokenizer gives no tokens for spaces.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS, drops_spaces: bool = False):
        self.tokenizer, self.max_words, self.drops_spaces = load_tokenizer(path), max_words, drops_spaces
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        self.opens_word = np.array([name.startswith(SPACE_LETTER) for name in names])
        self.noted: list[str] = []
        self.alone, self.spaced = _Indexes("", self.noted), _Indexes(" ", self.noted)
        self.ids = np.empty(0, np.uint32)
        self.begins, self.sizes, self.uses = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keeps the words used most, up to half of what the memo may hold."""
        least = 2
        while np.count_nonzero(self.uses >= least) > self.max_words // 2:
            least *= 2
        kept = self.uses >= least
        number = np.cumsum(kept) - 1
        self.noted = [""] * int(np.count_nonzero(kept))
        for name in ("alone", "spaced"):
            words: _Indexes = getattr(self, name)
            fewer = _Indexes(words.lead, self.noted)
            fewer.update((word, int(number[i])) for word, i in words.items() if kept[i])
            setattr(self, name, fewer)
        begins, self.sizes = self.begins[kept], self.sizes[kept]
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.ids = self.ids[np.repeat(begins - self.begins, self.sizes) + np.arange(int(self.sizes.sum()))]
        self.uses = np.zeros(len(self.sizes), np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that share one text, and how many each has: a token belongs to the word it starts in."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        return np.array(encoding.ids, np.uint32), np.diff(np.searchsorted(starts, begins))

    def _learn(self) -> None:
        known = len(self.sizes)
        new = self.noted[known:]
        if not new:
            return
        self.noted[known:] = [""] * len(new)
        # Words behind one space can share one text: the tokens that open with the space tell them apart.
        together = [i for i, word in enumerate(new) if word.rfind(" ") == 0 and not word[-1].isspace()] if self.opens_word.any() else []
        sizes, order, found = np.zeros(len(new), np.int64), [], []
        for begin in range(0, len(together), ENCODED_TOGETHER):
            some = together[begin : begin + ENCODED_TOGETHER]
            (ids,) = self._encode(["".join(new[i] for i in some)])
            sizes[some] = np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))
            found.append(ids)
        order += together
        rest = sorted(set(range(len(new))).difference(together))
        for begin in range(0, len(rest), ENCODED_TOGETHER):
            some = rest[begin : begin + ENCODED_TOGETHER]
            if self.drops_spaces:
                ids, sizes[some] = self._encode_joined([new[i] for i in some])
                found.append(ids)
                continue
            ids = self._encode([new[i] for i in some])
            sizes[some] = [len(x) for x in ids]
            found += ids
        order += rest
        begins = np.empty(len(new), np.int64)
        begins[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, *found])
        self.begins, self.sizes = np.concatenate([self.begins, begins]), np.concatenate([self.sizes, sizes])

    def encode(self, parts: list[tuple[list[str], list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each part has.

        A part is a pair: words that stand alone, then words that follow a space.
        """
        if len(self.noted) > self.max_words:
            self._forget()
        indexes = []
        for alone, spaced in parts:
            indexes.append(np.fromiter(map(self.alone.__getitem__, alone), np.int64, len(alone)))
            indexes.append(np.fromiter(map(self.spaced.__getitem__, spaced), np.int64, len(spaced)))
        self._learn()
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        words = np.concatenate(indexes)
        uses = np.bincount(words, minlength=len(self.sizes))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        begins, sizes = self.begins[words], self.sizes[words]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(total)]
        last = np.cumsum([len(a) + len(s) for a, s in parts])
        upto = np.concatenate([[0], ends])[last]
        return ids, np.diff(upto, prepend=0)


@functools.lru_cache(maxsize=2)
def word_memo(path: str) -> WordMemo:
    """The memo of this Python worker; later tasks of the same worker go on with it."""
    return WordMemo(path)
