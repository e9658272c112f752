"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008) in Spark SQL.

A spot signature is a common word (the anchor) plus a short chain of the content words that follow it. Anchors are
frequent in prose and rare in menus and banners, so signatures capture a page's main content rather than boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize, scratch_scope
from tillhouse.llm.classes import (
    DuplicateClusters,
    build_cluster_lookup,
    deduplicate_texts,
    find_cluster_roots,
    build_prefix_entries,
)
from tillhouse.llm.frames import PassthroughFrame, frugally, given, sanitize_text
from tillhouse.operators.lookup import Lookup, lookup_join

# Articles and the most common auxiliary verbs in English, German, French and Spanish.
ANCHORS = frozenset(
    "a an the is are was were be been has have had can will "
    "der die das den dem des ein eine ist sind war hat wird "
    "le la les un une du est sont ont "
    "el los las una del es son fue".split()
)
# Other common function words in the same languages.
STOP_WORDS = frozenset(
    "of and to in that it for on with as by this at from or not "
    "und von zu mit sich auf für im nicht als auch "
    "de et en que pour qui dans par sur au pas ou avec "
    "y se por con no su para al lo".split()
)
_SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Configuration for spot signature extraction.

    Attributes:
        anchors: Lowercase words that start a chain.
        stop_words: Additional words to skip when building a chain.
        chain_length: Number of content words per chain. Chains are truncated at the end of the text.
        distance: Stride between content words: 1 takes every word, 2 every second word.
        min_anchors, words_per_anchor: Texts with fewer anchors, or more words per anchor, also get fallback signatures.
    """

    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS
    chain_length: int = 3
    distance: int = 1
    min_anchors: int = 2
    words_per_anchor: int = 30

    def signatures(self, text: Column) -> Column:
        """Return a text's distinct signature hashes as a sorted, non-empty array.

        If a text has too few anchors (e.g. a list or another language), every word is also used as an anchor so that
        one incidental match cannot determine the fingerprint. A text without words has its hash as its only signature.
        """

        def build_signatures(words: Column) -> Column:
            content_words = F.filter(
                words, lambda word: ~word.isin(sorted(self.anchors | self.stop_words))
            )
            anchored_chains = given(
                content_words,
                lambda content_words: self._anchored_chains(words, content_words),
            )
            all_word_chains = F.transform(
                words, lambda word, index: self._chain(word, words, index + 1)
            )
            fallback = F.when(F.size(words) > 0, all_word_chains).otherwise(
                F.array(_truncate_hash(F.xxhash64(text)))
            )
            min_chains = F.greatest(
                F.lit(self.min_anchors), F.size(words) / self.words_per_anchor
            )
            return given(
                anchored_chains,
                lambda chains: F.when(F.size(chains) >= min_chains, chains).otherwise(
                    F.concat(chains, fallback)
                ),
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(F.array_distinct(given(words, build_signatures)))

    def _anchored_chains(self, words: Column, content_words: Column) -> Column:
        def build_chain(index: Column, num_preceding_stops: Column) -> Column:
            word = F.get(words, index)
            return F.when(
                word.isin(sorted(self.anchors)),
                self._chain(word, content_words, index - num_preceding_stops),
            )

        stop_indices = F.transform(
            words,
            lambda word, index: F.when(
                word.isin(sorted(self.anchors | self.stop_words)), index
            ),
        )
        return F.array_compact(F.transform(F.array_compact(stop_indices), build_chain))

    def _chain(
        self, anchor: Column, content_words: Column, start_index: Column
    ) -> Column:
        chain_words = (
            F.get(content_words, start_index + (step * self.distance - 1))
            for step in range(1, self.chain_length + 1)
        )
        return _truncate_hash(F.xxhash64(anchor, *chain_words))


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add the ``signatures`` of each full text and their hex encoding as ``fingerprint``.

    Identical texts have identical fingerprints, and null texts are treated as empty. No shuffle is required. All rows
    are preserved, empty input gives empty output, and existing output columns are overwritten.
    """
    passthrough = PassthroughFrame(
        docs, signatures=config.signatures(sanitize_text(text_col))
    )
    fingerprint = F.array_join(F.transform("signatures", F.hex), " ")
    return passthrough.restore(
        passthrough.rows, signatures=F.col("signatures"), fingerprint=fingerprint
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if their size ratio is below ``at_least``."""
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = given(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(min_size / max_size >= at_least, jaccard).otherwise(0.0)


def cluster_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DuplicateClusters:
    """Cluster rows of ``doc_id`` and ``text`` that are connected by a Jaccard similarity of at least ``threshold``.

    The result is exact. Signature sets are partitioned by size, and a candidate pair is pruned when its maximum
    possible overlap cannot reach the threshold; see ``build_prefix_entries``.

    Null texts are treated as empty, and identical texts and duplicate rows share a cluster. Ids may be null or
    duplicated, other columns are ignored, and empty input produces no clusters.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with scratch_scope() as retain, frugally(docs.sparkSession):
        texts = deduplicate_texts(docs, config.signatures(sanitize_text()))
        signature_sets = texts.selectExpr("node", "sketch AS elements")
        prefix_entries = materialize(build_prefix_entries(signature_sets, threshold))
        candidates = lookup_join(
            signature_sets, prefix_entries.select("node").distinct(), ["node"], "inner"
        )
        candidates = Lookup(candidates, ["node"], may_broadcast=False)
        cluster_lookup = build_cluster_lookup(
            texts, find_cluster_roots(prefix_entries, candidates, threshold)
        )
        retain(cluster_lookup.table)
    return DuplicateClusters(cluster_lookup)


def _truncate_hash(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - _SIGNATURE_BITS)
