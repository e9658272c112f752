"""Detect benchmark contamination in a corpus using approximate substring matching.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of ``m`` characters that occurs with at most ``k`` edits
shares ``m + 1 - (k + 1) q`` q-grams with that occurrence, all within ``k + 1`` adjacent diagonals. Shared q-grams
are therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006). The few bands that reach
the bound are verified by banded alignment. The filter has no false negatives and the alignment no false positives.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned once per block without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize, materialize_with_metrics, scratch_scope
from tillhouse.llm.frames import (
    PassthroughFrame,
    text_digest,
    sanitize_text,
    limit_arrow_batch_size,
)
from tillhouse.llm.texts import TextBatch, map_texts, concat_ranges, iter_text_batches
from tillhouse.operators.lookup import Lookup, lookup_join

# Benchmark characters per index block. The index uses about 20 bytes per character.
BLOCK_CHARACTERS = 1 << 21
# Limits on the q-gram hits and bands that a task holds in memory at a time.
HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class MatchConfig:
    """Contamination matching settings. Texts are normalized to lowercase words separated by single spaces.

    Attributes:
        error_rate: The edits allowed per character of a passage.
        passage_characters: Longer items are split into passages of this length with 50% overlap, so that partial
            leaks are also detected.
        min_characters: Shorter items are skipped because they would match by chance.
        q: The length of the q-grams.
    """

    error_rate: float = 0.1
    passage_characters: int = 160
    min_characters: int = 24
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_characters <= self.passage_characters
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "need 1 <= q <= min_characters <= passage_characters and 0 <= error_rate < 1 / q"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each passage length, capped so that at least one q-gram stays intact."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search each document's full text for the items in ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``contaminated``; ``item_ids``, the matched item ids in ascending order; and ``least_edits``, the edit distance
    of the best match, or null. Null and empty texts are never flagged, and null, empty or too short items never match.
    An item with a null id flags the row but is not listed. All rows are preserved, and duplicate rows get identical
    results. An empty benchmark flags nothing, and an empty corpus returns an empty result. Existing columns with the
    same names as the output columns are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope() as retain:
        aggregates = [
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        ]
        matches = Lookup(
            _find_leaks(docs, benchmark, config).groupBy("digest").agg(*aggregates),
            ["digest"],
        )
        retain(matches.table)
    passthrough = PassthroughFrame(docs, digest=text_digest())
    return passthrough.restore(
        matches.attach(passthrough.rows),
        contaminated=F.col("edits").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        least_edits=F.col("edits"),
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the text ``digest``, ``item_id`` and ``edits`` for every matched passage."""
    item_passages = map_texts(
        lambda items: _passages(items, config), "array<string>", sanitize_text()
    )
    passages = benchmark.select(
        "item_id", F.explode(item_passages).alias("passage")
    ).withColumn("key", text_digest("passage"))
    passages, metrics = materialize_with_metrics(
        passages, characters=F.sum(F.length("passage"))
    )
    num_blocks = (metrics["characters"] or 0) // BLOCK_CHARACTERS + 1

    corpus = docs.select(text_digest().alias("digest"), sanitize_text().alias("text"))
    matches = []
    for block_id in range(num_blocks):
        block = (
            passages.filter(f"pmod(xxhash64(key), {num_blocks}) = {block_id}")
            .select("key", "passage")
            .distinct()
            .toArrow()
        )
        index = PassageIndex(
            block["key"].to_pylist(), block["passage"].to_pylist(), config
        )
        matches.append(
            materialize(
                corpus.mapInArrow(index.search, "digest binary, key binary, edits int")
            )
        )
    return lookup_join(
        reduce(DataFrame.union, matches),
        passages.select("key", "item_id").distinct(),
        ["key"],
        "inner",
    )


def _passages(items: TextBatch, config: MatchConfig) -> pa.Array:
    items = items.normalized()
    length = config.passage_characters
    passages = []
    for start, end in pairwise(items.starts):
        item = items.codes[start:end].tobytes().decode("utf-32-le").rstrip(" ")
        last_offset = max(len(item) - length, 0)
        offsets = (
            [*range(0, last_offset, max(length // 2, 1)), last_offset]
            if len(item) >= config.min_characters
            else []
        )
        passages.append([item[offset : offset + length] for offset in offsets])
    return pa.array(passages, pa.list_(pa.string()))


class PassageIndex:
    """An inverted index of q-gram positions in passages. Hash collisions can only increase a band's hit count."""

    def __init__(
        self, keys: list[bytes], passages: list[str], config: MatchConfig
    ) -> None:
        self._keys = keys
        self._passages = TextBatch.of(passages)
        self._q = config.q
        self._lengths = np.diff(self._passages.starts) - 1
        self._budgets = config.budget(self._lengths)
        self._needed = self._lengths + 1 - (self._budgets + 1) * self._q
        # A band is two adjacent bins of diagonals, so any ``budget + 1`` adjacent diagonals fall within one band.
        self._bin_bits = int(self._budgets.max(initial=1) - 1).bit_length()
        self._reach = config.passage_characters + (4 << self._bin_bits)

        gram_counts = self._lengths - self._q + 1
        positions = concat_ranges(self._passages.starts[:-1], gram_counts)
        self._slot_bits = min(len(positions).bit_length() + 4, 22)
        slots = self._slots(self._passages).take(positions)
        order = np.argsort(slots, kind="stable")
        self._owners = np.repeat(np.arange(len(passages), dtype=np.int32), gram_counts)[
            order
        ]
        self._offsets = (positions[order] - self._passages.starts[self._owners]).astype(
            np.int32
        )
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = slot_sizes > 0
        self._firsts = np.cumulative_sum(
            slot_sizes, dtype=np.int32, include_initial=True
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of ``digest`` and ``text`` to the ``digest``, passage ``key`` and ``edits`` of each match."""
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                if matches := self.matches(texts):
                    digests = (
                        batch["digest"]
                        .take([row_offset + text_id for text_id, _ in matches])
                        .cast(pa.binary())
                    )
                    keys = [self._keys[passage_id] for _, passage_id in matches]
                    yield pa.record_batch(
                        {
                            "digest": digests,
                            "key": keys,
                            "edits": pa.array(matches.values(), "int32"),
                        }
                    )
                row_offset += len(texts)

    def matches(self, texts: TextBatch) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each (text index, passage index) pair within the edit budget."""
        texts, min_edits = texts.normalized(), {}
        for bands in self._promising_bands(texts):
            for start in range(0, bands.shape[1], _BANDS_PER_BATCH):
                text_ids, passage_ids, diagonals = bands[
                    :, start : start + _BANDS_PER_BATCH
                ]
                edits = self._banded_distances(texts, text_ids, passage_ids, diagonals)
                verified = np.c_[text_ids, passage_ids, edits][
                    edits <= self._budgets[passage_ids]
                ]
                for text_id, passage_id, distance in verified.tolist():
                    min_edits[text_id, passage_id] = min(
                        distance, min_edits.get((text_id, passage_id), distance)
                    )
        return min_edits

    def _slots(self, texts: TextBatch) -> np.ndarray:
        return texts.gram_hashes(self._q) >> np.uint32(32 - self._slot_bits)

    def _promising_bands(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield the text index, passage index and first diagonal of the bands with enough q-gram hits."""
        slots = self._slots(texts)
        positions = np.flatnonzero(self._occupied.take(slots))
        posting_starts = self._firsts.take(slots.take(positions))
        hit_counts = self._firsts.take(slots.take(positions) + 1) - posting_starts
        # Offset the texts far enough apart that no band contains q-grams from two of them.
        shifts = np.arange(1, len(texts) + 1) * 2 * self._reach
        positions += shifts.take(texts.owners(positions))
        shifted_starts = texts.starts[:-1] + shifts

        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(hit_counts) // HITS_AT_ONCE, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._reach)
            )
            postings = concat_ranges(posting_starts[chunk], hit_counts[chunk])
            bins = (
                np.repeat(positions[chunk], hit_counts[chunk])
                - self._offsets.take(postings)
            ) >> self._bin_bits
            hits = np.sort(self._owners.take(postings).astype(np.int64) << 32 | bins)
            # Hits are sorted, so a band starting at hit i has n hits if hit i + n - 1 is at most one bin further.
            last_hit = np.arange(len(hits)) + self._needed.take(hits >> 32) - 1
            bands = np.unique(
                hits[
                    (last_hit < len(hits))
                    & (hits.take(last_hit, mode="clip") - hits <= 1)
                ]
            )
            diagonals = (bands & 0xFFFFFFFF) << self._bin_bits
            text_ids = (
                np.searchsorted(shifted_starts, diagonals + self._reach, side="right")
                - 1
            )
            yield np.stack([text_ids, bands >> 32, diagonals - shifts[text_ids]])

    def _banded_distances(
        self,
        texts: TextBatch,
        text_ids: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return each full passage's edit distance to the closest substring of its text within one bin of its band."""
        margin = 1 << self._bin_bits
        lengths = self._lengths[passage_ids]
        width, max_length = 4 * margin, lengths.max()
        positions = diagonals - margin + np.arange(max_length + width)[:, None]
        in_bounds = (positions >= texts.starts[text_ids]) & (
            positions < texts.starts[text_ids + 1] - 1
        )
        text_codes = np.where(in_bounds, texts.codes.take(positions, mode="clip"), 0)
        passage_codes = self._passages.codes.take(
            self._passages.starts[passage_ids] + np.arange(max_length)[:, None],
            mode="clip",
        )

        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passage_ids)), np.int32)
        min_costs = []
        for row in range(max_length):
            next_costs = costs + (text_codes[row : row + width] != passage_codes[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            min_costs.append(costs.min(axis=0))
        return np.array(min_costs)[lengths - 1, np.arange(len(passage_ids))]
