"""Content-defined chunking of texts into phrases for suffix sampling, with related array helpers. Runs on executors.

A *window* is a substring of exactly the minimum repeat length. An *anchor* is a minimizer: the position whose byte
n-gram has the minimum hash in a *stretch* of consecutive positions. A *phrase* extends from one anchor to the next.
Anchors depend only on content, so equal windows contain equal phrases. A window thus consists of a *core* of whole
phrases, starting at its first anchor, and two short *flanks*; two windows are equal if and only if their cores and
flanks are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.texts import GOLDEN_GAMMA

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SuffixSampler:
    """Minimizer-based suffix sampler for windows of ``window`` bytes. ``window`` must be at least 4."""

    window: int

    @property
    def stretch(self) -> int:
        """The number of consecutive positions from which an anchor is selected, and thus the maximum phrase length."""
        return self.window // 4

    @property
    def shortest_core(self) -> int:
        """Minimum core length. The stretch at this offset from the first anchor fits the window; its anchor ends the core."""
        return self.window - 2 * self.stretch - self._hashed_bytes + 2

    @property
    def _hashed_bytes(self) -> int:
        return min(self.stretch, 8)

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors of a text at least one window long, and the start of the first stretch selecting each."""
        num_grams = len(text) - self._hashed_bytes + 1
        grams = np.ndarray(num_grams, "<u8", text + bytes(8), strides=1) << np.uint64(
            64 - 8 * self._hashed_bytes
        )
        min_hashes = (
            grams ^ grams >> np.uint64(29)
        ) * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(num_grams, dtype=np.uint64)
        width = 1
        while step := min(width, self.stretch - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        min_starts = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
        return (min_hashes[min_starts] & _POSITION_MASK).astype(
            np.int32
        ), min_starts.astype(np.int32)

    def examine(
        self,
        text: bytes,
        base_offset: int,
        anchors: np.ndarray,
        min_starts: np.ndarray,
        runs: np.ndarray,
    ) -> tuple:
        """Return the duplicate spans confirmed by a text's repeated phrase runs, and the candidate cores to compare.

        ``runs`` has rows of levels, starts, lengths and ranks. A core represents all windows that start between
        ``near`` and ``far`` bytes before its anchor, and is keyed by two overlapping runs and its phrase count.
        It is skipped if it is unique, or if its windows lie in a later occurrence of a run, since the first occurrence
        already represents them. Otherwise it is ``open`` if it could add to the spans, and if not, it is kept only
        for other cores to match against.
        """
        levels, starts, lengths, ranks = runs[:, np.argsort(runs[1])]
        ends = starts + lengths
        is_long = lengths >= self.window
        spans = _merge_spans(starts[is_long], ends[is_long])

        max_starts = np.minimum(
            np.append(min_starts[1:] - 1, len(text)), len(text) - self.window
        )
        first = np.flatnonzero(min_starts <= max_starts)
        last = (
            np.searchsorted(
                min_starts, anchors[first] + self.shortest_core, side="right"
            )
            - 1
        )
        level = np.frexp(last - first)[1] - 1
        rank_table = np.full((max(level.max(), levels.max()) + 1, len(anchors)), -1)
        rank_table[levels, np.searchsorted(anchors, starts)] = ranks
        head_ranks = rank_table[level, first]
        tail_ranks = rank_table[level, last - (1 << level)]

        low = min_starts[first]
        high = max_starts[first] + self.window
        is_duplicate = ranks != base_offset + starts
        is_candidate = (
            (head_ranks >= 0)
            & (tail_ranks >= 0)
            & ~_is_within_spans(low, high, starts[is_duplicate], ends[is_duplicate])
        )
        columns = (
            head_ranks,
            tail_ranks,
            last - first,
            anchors[first],
            anchors[last],
            low,
            high,
            ~_is_within_spans(low, high, *spans),
        )
        cores = [
            (
                *key,
                anchor,
                anchor + self.window - high,
                anchor - low,
                bool(is_open),
                text[low:anchor] + text[end:high],
            )
            for *key, anchor, end, low, high, is_open in np.column_stack(columns)[
                is_candidate
            ].tolist()
        ]
        return list(zip(*(bounds.tolist() for bounds in spans))), cores


def find_repeated_offsets(
    groups: np.ndarray, near: np.ndarray, far: np.ndarray, flanks: list[bytes]
) -> np.ndarray:
    """Find repeated windows by comparing flanks within groups of equal cores.

    Returns, per core, the minimum and maximum offset from the start of a repeated window to the anchor, or -1 if none.
    The cores are sorted once by left flank and once by right flank, so cores that match for a given number of bytes
    are adjacent. A window repeats if another core is in the same equivalence class on both sides.
    """
    left = _sort_with_common_prefix_lengths(
        groups, [flank[:split][::-1] for flank, split in zip(flanks, far.tolist())]
    )
    right = _sort_with_common_prefix_lengths(
        groups, [flank[split:] for flank, split in zip(flanks, far.tolist())]
    )
    non_core_lengths = np.fromiter(map(len, flanks), np.int64) - (far - near)
    offsets = np.full((2, len(groups)), -1)
    classes = np.empty((2, len(groups)), np.int64)
    for offset in range(far.max() + 1):
        classes[0, left[0]] = np.cumsum(left[1] < offset)
        classes[1, right[0]] = np.cumsum(right[1] < non_core_lengths[right[0]] - offset)
        active = np.flatnonzero((near <= offset) & (offset <= far))
        _, inverse, counts = np.unique(
            classes[0, active] << 32 | classes[1, active], False, True, True
        )
        repeated = active[counts[inverse] > 1]
        offsets[0, repeated[offsets[0, repeated] < 0]] = offset
        offsets[1, repeated] = offset
    return offsets


def _sort_with_common_prefix_lengths(
    groups: np.ndarray, strings: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings within groups. Return the order and the longest common prefix (LCP) array, -1 at group starts."""
    padded = np.array(strings, f"S{max(map(len, strings)) + 1}")
    order = np.lexsort((padded, groups))
    byte_matrix = padded[order].view(np.uint8).reshape(len(strings), -1)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        -1, np.where(np.diff(groups[order]) == 0, mismatches.argmax(axis=1), -1)
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _is_within_spans(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges fully contained in a single span. The spans must be sorted by start."""
    return (
        np.append(-1, np.maximum.accumulate(ends))[
            np.searchsorted(starts, low, side="right")
        ]
        >= high
    )
