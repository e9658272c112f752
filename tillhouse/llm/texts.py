"""Vectorized tokenization and feature hashing for batches of texts, using NumPy. Runs on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in batches of about this size to bound task memory and keep arrays in the CPU cache.
_SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 1 << 10

# Character classes. In scripts written without spaces, each ideograph or syllable counts as a word.
SPACE, SYMBOL, LETTER, IDEOGRAPH = range(4)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def kind_of(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER
    return SPACE if character.isspace() else SYMBOL


def lower_case(character: str) -> int:
    return ord(character.lower()[0])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Group values into an Arrow list array with ``num_rows`` rows. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class TextBatch:
    """A batch of concatenated texts, each followed by one whitespace character.

    Attributes:
        codes: Unicode code points.
        starts: Start offset of each text, followed by the end offset of the last one.
    """

    codes: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> TextBatch:
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return TextBatch(codes, np.cumsum([0, *(len(text) + 1 for text in texts)]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.starts))
        )

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint32) -> np.ndarray:
        """Map ``func`` over all characters through a lookup table, calling it once per distinct character."""
        distinct_codes = [
            *range(128),
            *np.unique(self.codes[self.codes > 127]).tolist(),
        ]
        lookup_table = np.zeros(distinct_codes[-1] + 1, dtype)
        lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
        return lookup_table.take(self.codes)

    def normalized(self) -> TextBatch:
        """Return the texts as lowercase words, each followed by one space."""
        codes = self.mapped(
            lambda character: (
                lower_case(character) if kind_of(character) >= LETTER else ord(" ")
            )
        )
        selection = codes != ord(" ")
        selection[1:] |= selection[:-1].copy()
        selection = np.flatnonzero(selection)
        return TextBatch(codes.take(selection), np.searchsorted(selection, self.starts))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 32-bit hash of each character n-gram. The high bits are the best distributed."""
        num_ngrams = max(len(self.codes) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint32)
        for offset in range(n):
            hashes += self.codes[offset : offset + num_ngrams]
            hashes *= np.uint32(GOLDEN_GAMMA >> np.uint64(32))
        return hashes


class Tokens:
    """Word tokens of a text batch, optionally including runs of punctuation and symbols.

    Attributes:
        starts, ends: Character offsets of each token within the batch.
        owners: Index of the text containing each token.
        hashes: Case-insensitive 64-bit hash of each token.
        counts: Number of tokens in each text.
    """

    def __init__(self, texts: TextBatch, with_symbols: bool = False) -> None:
        char_classes = texts.mapped(kind_of, np.uint8)
        is_boundary = char_classes == IDEOGRAPH
        is_boundary[:1] = True
        is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(
            char_classes.take(boundaries) >= (SYMBOL if with_symbols else LETTER)
        )
        self.starts = boundaries.take(token_indices)
        self.ends = boundaries.take(token_indices + 1)
        self.owners = texts.owners(self.starts)
        self.counts = np.bincount(self.owners, minlength=len(texts))

        # Prefix sums of a polynomial hash give the hash of any substring with one subtraction.
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(char_classes)))
        self._sums = np.zeros(len(char_classes) + 1, np.uint64)
        np.multiply(texts.mapped(lower_case), self._powers, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self.hashes = self._hashes_up_to(self.ends)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each token."""
        return self._hashes_up_to(np.minimum(self.ends, self.starts + length))

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        size = len(self._powers)
        inverse_powers = self._powers.take(size - 1 - self.starts) * np.uint64(
            pow(int(GOLDEN_GAMMA), -size, 1 << 64)
        )
        return mix64(
            (self._sums.take(ends) - self._sums.take(self.starts)) * inverse_powers
        )


def ngrams(
    row_indices: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word n-gram that does not cross a text boundary."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    in_same_text = row_indices[:num_ngrams] == row_indices[n - 1 : n - 1 + num_ngrams]
    return row_indices[:num_ngrams][in_same_text], mix64(ngram_hashes[in_same_text])


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @staticmethod
    def counting(
        num_rows: int, bits: int, *occurrences: tuple[np.ndarray, np.ndarray]
    ) -> SparseRows:
        """Build per-row term counts over ``2 ** bits`` hashed features."""
        keys = [
            row_indices << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
            for row_indices, hashes in occurrences
        ]
        downcast_keys = np.concatenate(
            keys, dtype=np.min_scalar_type(num_rows << bits), casting="unsafe"
        )
        distinct_keys, counts = np.unique(downcast_keys, return_counts=True)
        distinct_keys = distinct_keys.astype(np.int64)
        return SparseRows(
            num_rows, distinct_keys >> bits, distinct_keys & ((1 << bits) - 1), counts
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, weights.take(self.features) * self.values, self.count
        ).astype(np.float64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextBatch]:
    """Yield batches from a non-null text column without splitting individual texts."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    batch_starts = np.flatnonzero(
        np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield TextBatch.of(texts[start:end].to_pylist())


def map_texts(
    func: Callable[[TextBatch], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to batches of a non-null text column as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply, return_type)(text)
