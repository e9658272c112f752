"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Each text is represented as a multiset of shingles and hashed with BagMinHash (Ertl, 2018). Each unit of a shingle's
count has its own Poisson process, whose points are assigned to random signature components, and each component
stores its earliest point. The probability that two texts match in a component equals their multiset Jaccard
similarity. The weights are counts, so discretizing them to integers is lossless. Signatures are split into LSH bands,
and candidate pairs that share a band are verified against their multisets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize_with_metrics, scratch_scope
from tillhouse.llm.classes import (
    DuplicateClusters,
    build_cluster_lookup,
    deduplicate_texts,
    find_cluster_roots,
    build_prefix_entries,
    filter_candidate_buckets,
)
from tillhouse.llm.frames import text_digest, frugally, sanitize_text
from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    SparseRows,
    TextBatch,
    Tokens,
    to_list_array,
    mix64,
    ngrams,
    map_texts,
    concat_ranges,
)
from tillhouse.operators.lookup import Lookup, lookup_join

# LSH buckets above this size hold a duplicate cluster or texts with shared boilerplate, where few pairs may match.
LARGE_BUCKET_THRESHOLD = 8
# Bits left for the shingle hash in a 64-bit sort key, after the text's index within its slice.
_SHINGLE_BITS = 52


@dataclass(frozen=True)
class BagMinHash:
    """Configuration for BagMinHash near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** bands``. With the defaults,
    this false negative rate is 6 in 100,000 at 0.8 and less than 1 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    def bags(self, texts: TextBatch) -> SparseRows:
        """Count the shingles in each text. A text shorter than ``shingle_words`` yields a single shorter shingle."""
        tokens = Tokens(texts)
        shingles = [ngrams(tokens.owners, tokens.hashes, self.shingle_words)]
        for length in np.unique(
            tokens.counts[(tokens.counts > 0) & (tokens.counts < self.shingle_words)]
        ).tolist():
            length_mask = tokens.counts.take(tokens.owners) == length
            shingles.append(
                ngrams(tokens.owners[length_mask], tokens.hashes[length_mask], length)
            )
        return SparseRows.counting(len(texts), _SHINGLE_BITS, *shingles)

    def sketches(self, texts: TextBatch) -> pa.Array:
        """Return each text's shingle count (``size``) and LSH band hashes (``bands``)."""
        bags = self.bags(texts)
        components = (
            signatures(bags, self.bands * self.band_width)
            .view(np.uint64)
            .reshape(-1, self.band_width)
        )
        band_hashes = np.tile(np.arange(self.bands, dtype=np.uint64), bags.count)
        for component in components.T:
            band_hashes = mix64(band_hashes * GOLDEN_GAMMA + component)
        bands = to_list_array(
            np.arange(len(band_hashes)) // self.bands,
            band_hashes.view(np.int64),
            bags.count,
        )
        sizes = np.bincount(bags.owners, bags.values, bags.count).astype(np.int32)
        return pa.StructArray.from_arrays([sizes, bands], ["size", "bands"])

    def numbered_shingles(self, texts: TextBatch) -> pa.Array:
        """Give each occurrence of a shingle a distinct ID, so set intersection equals multiset intersection."""
        bags = self.bags(texts)
        occurrence_idx = concat_ranges(np.zeros_like(bags.values), bags.values).astype(
            np.uint64
        )
        elements = (
            np.repeat(bags.features.astype(np.uint64), bags.values)
            + occurrence_idx * GOLDEN_GAMMA
        )
        return to_list_array(
            np.repeat(bags.owners, bags.values), elements.view(np.int64), bags.count
        )


def near_duplicates(
    docs: DataFrame, minhash: BagMinHash = BagMinHash()
) -> DuplicateClusters:
    """Find clusters of exact and near-duplicates in a DataFrame with ``doc_id`` and ``text`` columns.

    Full texts are compared by their words, ignoring case and punctuation. Identical texts and duplicate rows always
    share a cluster. Null text is treated as empty, and a text with no words matches only exact duplicates. IDs may be
    null or non-unique, other columns are ignored, and empty input produces no clusters.

    Exact duplicates are merged before banding, and only candidate texts are shuffled for verification. Texts in
    large buckets are re-bucketed by their rarest shingles (prefix filtering), which preserves all matching pairs.
    """
    with scratch_scope() as retain, frugally(docs.sparkSession):
        texts = deduplicate_texts(
            docs,
            map_texts(
                minhash.sketches, "size int, bands array<bigint>", sanitize_text()
            ),
        )
        sketches = texts.filter("sketch.size > 0").selectExpr("node", "sketch.*")
        bands = sketches.selectExpr(
            "explode(bands) AS bucket", "node", "size", "size AS reach"
        )
        entries, metrics = materialize_with_metrics(
            filter_candidate_buckets(bands, minhash.threshold), fullest=F.max("fill")
        )
        multisets = _build_shingle_multisets(
            docs,
            lookup_join(
                texts, entries.select("node").distinct(), ["node"], "left_semi"
            ),
            minhash,
        )

        if (metrics["fullest"] or 0) > LARGE_BUCKET_THRESHOLD:
            is_large_bucket = F.col("fill") > LARGE_BUCKET_THRESHOLD
            large_bucket_sets = lookup_join(
                multisets.table,
                entries.filter(is_large_bucket).select("node").distinct(),
                ["node"],
                "left_semi",
            )
            entries = entries.filter(~is_large_bucket).unionByName(
                build_prefix_entries(large_bucket_sets, minhash.threshold)
            )
        clusters = build_cluster_lookup(
            texts, find_cluster_roots(entries, multisets, minhash.threshold)
        )
        retain(clusters.table)
    return DuplicateClusters(clusters)


def _build_shingle_multisets(
    docs: DataFrame, candidates: DataFrame, minhash: BagMinHash
) -> Lookup:
    """Re-read the candidate texts and return a lookup from ``node`` to its shingle occurrence IDs."""
    corpus = docs.select(text_digest().alias("digest"), sanitize_text().alias("text"))
    candidate_texts = lookup_join(
        corpus, candidates.select("node", "digest"), ["digest"], "inner"
    ).dropDuplicates(["node"])
    elements = map_texts(minhash.numbered_shingles, "array<bigint>", F.col("text"))
    return Lookup(
        candidate_texts.select("node", elements.alias("elements")),
        ["node"],
        may_broadcast=False,
    )


def signatures(bags: SparseRows, size: int) -> np.ndarray:
    """Compute a signature with ``size`` components for each bag. All components of an empty bag are infinite.

    Points are generated only up to a time limit that fills every component for nearly all bags. The remaining bags
    are retried with double the limit, so the result is the same as if all points had been generated.
    """
    minima = np.full((bags.count, size), np.inf)
    time_limits = (
        size
        * (math.log(size) + 3)
        / np.maximum(np.bincount(bags.owners, bags.values, bags.count), 1)
    )
    bag_idx = bags.owners
    elements = bags.features.astype(np.uint64)
    weights = bags.values
    while len(bag_idx):
        element_idx, seeds, times = _init_poisson_processes(
            elements, weights, time_limits.take(bag_idx)
        )
        _update_signature_minima(
            minima, bag_idx.take(element_idx), seeds, times, time_limits
        )
        pending = np.flatnonzero((minima.max(axis=1) > time_limits).take(bag_idx))
        bag_idx = bag_idx[pending]
        elements = elements[pending]
        weights = weights[pending]
        time_limits = 2 * time_limits
    return minima


def _init_poisson_processes(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each unit of weight with a point within its time limit.

    Each weight range (0, 1], (1, 2], (2, 4], ... is one process with a rate equal to its width. A range is split only
    if its first point is within the limit: one randomly chosen half inherits that point, and the other restarts from
    it. The cost is therefore roughly logarithmic in an element's count, and its points do not depend on that count.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(elements)), range_counts)
    upper = 1 << concat_ranges(np.zeros_like(range_counts), range_counts)
    lower = upper >> 1
    widths = upper - lower
    seeds = mix64(elements.take(element_idx) + upper.view(np.uint64) * GOLDEN_GAMMA)
    times = _sample_exponential(seeds) / widths
    unit_processes = []
    while len(element_idx):
        is_active = (times <= time_limits.take(element_idx)) & (
            lower < weights.take(element_idx)
        )
        leaf_idx = np.flatnonzero(is_active & (widths == 1))
        split_idx = np.flatnonzero(is_active & (widths > 1))
        unit_processes.append(
            (element_idx.take(leaf_idx), seeds.take(leaf_idx), times.take(leaf_idx))
        )

        parents = np.repeat(split_idx, 2)
        half = np.tile([0, 1], len(split_idx))
        needs_restart = (seeds[parents] & np.uint64(1)) != half
        element_idx = element_idx[parents]
        widths = widths[parents] >> 1
        lower = lower[parents] + half * widths
        seeds = mix64(seeds[parents] + (half + 1).view(np.uint64) * GOLDEN_GAMMA)
        times = times[parents] + needs_restart * _sample_exponential(seeds) / widths
    return [np.concatenate(column) for column in zip(*unit_processes)]


def _update_signature_minima(
    minima: np.ndarray,
    bag_idx: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Advance unit-rate processes past their time limits in growing blocks of points, updating ``minima`` in place."""
    size, offset = minima.shape[1], 0
    while len(seeds):
        block_size = offset // 2 + 1
        bits = mix64(
            seeds
            + np.arange(offset + 1, offset + block_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        points = np.vstack([times, _sample_exponential(bits)]).cumsum(axis=0)
        component_idx = bag_idx * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
        np.minimum.at(minima.ravel(), component_idx.ravel(), points[:-1].ravel())
        active = np.flatnonzero(points[-1] <= time_limits.take(bag_idx))
        bag_idx = bag_idx.take(active)
        seeds = seeds.take(active)
        times = points[-1].take(active)
        offset = offset + block_size


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert the high 40 bits to an exponential sample with mean 1, leaving the low 24 for other random choices."""
    return -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
