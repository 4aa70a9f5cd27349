"""Hashed words and character n-grams of many texts at once, as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in runs of about this many bytes, so that the working arrays stay in the processor's cache.
_BATCH_BYTES = 2**16
MAX_BATCH_TEXTS = 2**10

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINT_BITS = 21


class HashedNgrams(NamedTuple):
    """For each occurrence of a word or n-gram: the number of its text in the run, and its 64-bit hash."""

    texts: np.ndarray
    hashes: np.ndarray

    def buckets(self, bits: int) -> np.ndarray:
        """The hashes, reduced to numbers below ``2 ** bits``."""
        return (self.hashes >> np.uint64(64 - bits)).view(np.int64)


class TextBatch:
    """Whole texts, laid end to end. Every character that ``in_word`` refuses counts as a space."""

    def __init__(
        self, texts: list[str], in_word: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        characters = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<U1")
        self.size = len(texts)
        self._inside = in_word(characters)
        self._codes = np.where(self._inside, characters.view("<u4"), ord(" ")).astype(
            np.uint64
        )
        self._texts = np.repeat(np.arange(self.size), [len(text) + 2 for text in texts])

    def character_ngrams(self, orders: Collection[int]) -> Iterator[HashedNgrams]:
        """For each order, rising, the n-grams of each word with one space before and after it."""
        hashes = self._codes * _HASH_MULTIPLIER
        valid = self._inside
        for order in range(1, max(orders) + 1):
            if order > 1:
                hashes = (hashes[:-1] + self._codes[order - 1 :]) * _HASH_MULTIPLIER
            if order == 2:
                valid = self._inside[:-1] | self._inside[1:]
            elif order > 2:
                valid = valid[:-1] & self._inside[order - 2 : -1]
            if order in orders:
                at = np.flatnonzero(valid)
                yield HashedNgrams(self._texts[at], hashes[at])

    def words(self, stem_lengths: Collection[int] = ()) -> Iterator[HashedNgrams]:
        """The words in order; then, for each of ``stem_lengths``, that many first characters of the longer words."""
        starts, ends = (
            (np.flatnonzero(self._inside[:-1] != self._inside[1:]) + 1).reshape(-1, 2).T
        )
        word_start = np.repeat(
            np.append(0, starts), np.diff(starts, prepend=0, append=len(self._codes))
        )
        places = (np.arange(len(self._codes)) - word_start).view(np.uint64)
        sums = np.cumsum(
            mix_bits(self._codes + (places << np.uint64(_CODE_POINT_BITS)))
        )
        yield HashedNgrams(self._texts[starts], sums[ends - 1] - sums[starts - 1])
        for length in stem_lengths:
            longer = starts[ends - starts > length]
            yield HashedNgrams(
                self._texts[longer], sums[longer + length - 1] - sums[longer - 1]
            )


def iter_text_batches(
    texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray], lower: bool = False
) -> Iterator[TextBatch]:
    """All ``texts`` in order, null as empty, in runs of at most ``MAX_RUN_TEXTS``. No text is ever divided."""
    weights = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + _BATCH_BYTES // MAX_BATCH_TEXTS
    )
    firsts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // _BATCH_BYTES, prepend=-1)
    )
    for first, end in pairwise([*firsts, len(texts)]):
        part = pc.utf8_lower(texts[first:end]) if lower else texts[first:end]
        yield TextBatch([text or "" for text in part.to_pylist()], in_word)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, mixed so that their leading bits depend on all the others."""
    values = (values + np.uint64(1)) * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of non-negative ``keys``, rising, and how often each occurs."""
    ordered = np.sort(keys)
    firsts = np.flatnonzero(np.diff(ordered, prepend=-1) != 0)
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds of any size, without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
