"""Exact substring deduplication using distributed prefix doubling on a sparse suffix array.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by increasingly long prefixes. Ranking a suffix at every byte
would shuffle hundreds of times the corpus size, so suffixes are sampled at content-defined anchors, about eight per
window, and prefixes are measured in phrases (the chunks between anchors). See ``phrases`` for terminology.

1. Sort the phrases by their bytes to assign the initial ranks.
2. Pair each position's rank with the rank 1, 2, 4, ... phrases ahead, then sort and rerank the pairs. A position is
   discarded once its rank is unique (Dementiev et al., 2008) or its prefix exceeds the length threshold.
3. Remove repeated prefixes that exceed the threshold. When a repeat ends inside a phrase, the ranks identify the
   candidate suffixes, and their flanking bytes are compared to find the exact boundary.

A rank is the lowest address at which the prefix occurs. Hashes are only used to select anchors and deduplicate
identical texts. All other comparisons use the bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.lake.scratch import (
    limit_partitions,
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from tillhouse.llm.frames import (
    PassthroughFrame,
    text_digest,
    frugally,
    with_group_aggregates,
)
from tillhouse.llm.phrases import SuffixSampler, find_repeated_offsets
from tillhouse.operators.lookup import Lookup

# Maximum number of equal cores compared in one task. Larger groups split their windows into about _SPLIT_FACTOR parts.
CORES_PER_TASK = 2_000
_SPLIT_FACTOR = 5
# Each task assigns byte addresses from its own range, which keeps them globally unique.
_ADDRESS_BITS_PER_TASK = 40

_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CORE_KEY_FIELDS = {"head": pa.int64(), "tail": pa.int64(), "phrases": pa.int32()}
_CORE_POSITION_FIELDS = {"anchor": pa.int32(), "near": pa.int32(), "far": pa.int32()}
_CORE = pa.struct(
    {
        **_CORE_KEY_FIELDS,
        **_CORE_POSITION_FIELDS,
        "open": pa.bool_(),
        "flanks": pa.binary(),
    }
)
_SPANS_AND_CORES_SCHEMA = pa.schema(
    {"base": pa.int64(), "spans": pa.list_(_SPAN), "cores": pa.list_(_CORE)}
)


def with_repeats_removed(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Texts are processed in full as UTF-8. Matches may be in the same text and may overlap, but never span two texts.
    All occurrences are removed, including the first. Duplicates are detected in the input, not in the remaining text.

    Adds ``removed_spans`` (maximal removed ranges as ``start`` and ``end`` byte offsets), ``kept_bytes`` (the remaining
    bytes, concatenated) and ``kept_text`` (those bytes decoded, with U+FFFD where a character was split). Null texts
    are treated as empty, and texts shorter than the window are unchanged. All rows are preserved and ids are ignored,
    so duplicate rows match each other. Empty input gives empty output, and existing output columns are overwritten.
    """
    if window < 4:
        raise ValueError("the window must be at least 4 bytes long")
    passthrough = PassthroughFrame(
        docs,
        digest=text_digest(),
        bytes=F.expr("CAST(coalesce(CAST(text AS STRING), '') AS BINARY)"),
    )
    with scratch_scope() as retain, frugally(docs.sparkSession):
        span_lookup = Lookup(
            _spans_by_text(
                passthrough.rows.select("digest", "bytes"), SuffixSampler(window)
            ),
            ["digest"],
        )
        retain(span_lookup.table)

    rows = span_lookup.attach(passthrough.rows).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("starts", "ends")}
    )
    segment_sql = "CAST(substring(bytes, after + 1, before - after) AS STRING)"
    segments_sql = f"zip_with(array_prepend(ends, 0), array_append(starts, length(bytes)), (after, before) -> {segment_sql})"
    return passthrough.restore(
        rows.withColumn("kept", F.array_join(F.expr(segments_sql), "")),
        removed_spans=F.expr(
            "zip_with(starts, ends, (low, high) -> named_struct('start', low, 'end', high))"
        ),
        kept_bytes=F.col("kept").cast("binary"),
        kept_text=F.make_valid_utf8("kept"),
    )


def _spans_by_text(rows: DataFrame, phrasing: SuffixSampler) -> DataFrame:
    """Return the ``digest`` of each text containing a repeat, with the ``starts`` and ``ends`` of spans to remove."""
    eligible_rows = rows.where(F.length("bytes") >= phrasing.window)
    distinct_texts = eligible_rows.groupBy("digest").agg(
        F.first("bytes").alias("bytes"), (F.count("*") > 1).alias("copied")
    )
    anchored_schema = f"{distinct_texts.schema.toDDL()}, base bigint, anchors array<int>, since array<int>"
    texts = materialize(
        distinct_texts.mapInArrow(partial(_add_anchors, phrasing), anchored_schema)
    )

    runs = (
        _find_repeated_runs(texts, phrasing)
        .groupBy("base")
        .agg(
            F.flatten(
                F.collect_list(F.array("level", "start", "length", "rank"))
            ).alias("runs"),
            F.max("length").alias("longest"),
        )
    )
    # A core is keyed by two runs that cover it, so one of them must be at least half its length.
    candidates = texts.join(
        runs.where(2 * F.col("longest") >= phrasing.shortest_core).hint("merge"), "base"
    )
    candidates = candidates.select("bytes", "base", "anchors", "since", "runs")
    spans_and_cores = materialize(
        candidates.mapInArrow(
            partial(_extract_spans_and_cores, phrasing),
            from_arrow_schema(_SPANS_AND_CORES_SCHEMA),
        )
    )

    full_text_spans = texts.where("copied").selectExpr(
        "base", "0 AS start", "length(bytes) AS end"
    )
    confirmed_spans = spans_and_cores.selectExpr("base", "inline(spans)")
    boundary_spans = _find_repeated_windows(
        spans_and_cores.selectExpr("base", "inline(cores)"), phrasing
    )
    merged_spans = _merge_spans(
        full_text_spans.union(confirmed_spans).union(boundary_spans)
    )
    return (
        texts.select("base", "digest")
        .join(merged_spans.hint("merge"), "base")
        .drop("base")
    )


def _find_repeated_runs(texts: DataFrame, phrasing: SuffixSampler) -> DataFrame:
    """Return the ``base``, ``start``, ``length`` and ``rank`` of the repeated runs of ``2 ** level`` phrases."""
    bounds_sql = "arrays_zip(slice(anchors, 1, size(anchors) - 1), slice(anchors, 2, size(anchors)))"
    phrases = texts.selectExpr(
        "base", "bytes", f"inline({bounds_sql}) AS (start, stop)"
    )
    phrases = phrases.selectExpr(
        "base", "start", "substring(bytes, start + 1, stop - start) AS phrase"
    )
    # Many phrases share a prefix, so sorting by hash first avoids most byte comparisons.
    ranked = _rerank_duplicates(
        phrases.withColumn("hashed", F.hash("phrase")),
        ["hashed", "phrase"],
        F.count("*"),
    )
    runs, run_metrics = materialize_with_metrics(
        ranked.select("base", "start", F.length("phrase").alias("length"), "rank")
    )

    single_phrases, levels = runs, []
    while run_metrics["rows"] or not levels:
        pairs, pair_metrics = materialize_with_metrics(
            _pair_adjacent_runs(
                limit_partitions(runs, run_metrics["rows"]), 1 << len(levels), phrasing
            )
        )
        occurrence_count = F.sum(F.size("starts"))
        ranked = _rerank_duplicates(
            limit_partitions(pairs, run_metrics["rows"]),
            ["front", "back"],
            occurrence_count,
            pair_metrics["rows"],
        )
        runs, run_metrics = materialize_with_metrics(
            ranked.selectExpr("base", "explode(starts) AS start", "length", "rank")
        )
        release(pairs)
        levels.append(runs.withColumn("level", F.lit(len(levels) + 1)))
    release(single_phrases)
    return reduce(DataFrame.union, levels)


def _pair_adjacent_runs(
    runs: DataFrame, offset: int, phrasing: SuffixSampler
) -> DataFrame:
    """Pair the rank of each run of ``offset`` phrases with the rank of the next adjacent run.

    A missing intermediate run was unique, so the pair is unique too. A run is no longer extended once it covers every
    window that starts in its first phrase. Duplicate pairs within a text, which are very common in periodic text, are
    aggregated into one row with all their ``starts`` to reduce shuffle size.
    """
    next_run = F.lead(F.struct("start", "length", "rank"), offset).over(
        Window.partitionBy("base").orderBy("start")
    )
    can_extend = (
        f"next.start = start + length AND length < {phrasing.window + phrasing.stretch}"
    )
    pairs = runs.withColumn("next", next_run).where(can_extend)
    pairs = pairs.selectExpr(
        "base",
        "start",
        "length + next.length AS length",
        "rank AS front",
        "next.rank AS back",
    )
    start_aggs = F.min("start").alias("start"), F.collect_list("start").alias("starts")
    return pairs.groupBy("base", "front", "back", "length").agg(*start_aggs)


def _rerank_duplicates(
    positions: DataFrame, keys: list[str], times: Column, max_rows: int | None = None
) -> DataFrame:
    """Assign one ``rank`` per key and drop keys that occur only once, as counted by the ``times`` aggregate."""
    ranked = with_group_aggregates(
        positions,
        keys,
        max_rows,
        rank=F.min(F.col("base") + F.col("start")),
        times=times,
    )
    return ranked.where("times > 1")


def _find_repeated_windows(cores: DataFrame, phrasing: SuffixSampler) -> DataFrame:
    """Return the ``base``, ``start`` and ``end`` of the unresolved (``open``) windows that have a duplicate.

    Small groups of equal cores are compared in one task. Skewed groups are split repeatedly until each subgroup is
    small or has only identical members, which is guaranteed once each member represents a single window.
    """
    windows = F.struct("near", "far", "flanks")
    aggregates = {
        "times": F.count("*"),
        "contested": F.bool_or("open"),
        "least": F.min(windows),
        "most": F.max(windows),
    }
    members = F.collect_list(
        F.struct("base", "anchor", "near", "far", "open", "flanks")
    ).alias("members")
    full_span_exprs = (
        "anchor - far AS start",
        f"anchor - near + {phrasing.window} AS end",
    )
    flag_exprs = (
        "least = most AS alike",
        f"least < most AND times > {CORES_PER_TASK} AS crowded",
    )

    group_keys = [*_CORE_KEY_FIELDS]
    offsets_per_part = phrasing.stretch
    max_rows = None
    spans = []
    while True:
        candidates = with_group_aggregates(
            cores, group_keys, max_rows, **aggregates
        ).where("times > 1 AND contested")
        cores, skew_metrics = materialize_with_metrics(
            candidates.selectExpr(*cores.columns, *flag_exprs),
            crowded=F.count_if("crowded"),
        )
        spans.append(cores.where("alike AND open").selectExpr("base", *full_span_exprs))
        small_groups = (
            cores.where("NOT alike AND NOT crowded")
            .groupBy(*group_keys)
            .agg(members)
            .select("members")
        )
        spans.append(
            small_groups.mapInArrow(
                partial(_compare_flanks, phrasing.window),
                "base bigint, start int, end int",
            )
        )
        if not skew_metrics["crowded"]:
            return reduce(DataFrame.union, spans)

        group_keys = [*_CORE_KEY_FIELDS, "part", "shared"]
        offsets_per_part = max(offsets_per_part // _SPLIT_FACTOR, 1)
        cores, split_metrics = materialize_with_metrics(
            _split_core_windows(cores.where("crowded"), offsets_per_part)
        )
        cores = limit_partitions(cores, split_metrics["rows"])
        max_rows = split_metrics["rows"]


def _split_core_windows(cores: DataFrame, offsets_per_part: int) -> DataFrame:
    """Split each core's windows into parts by offset, adding the bytes ``shared`` by all windows in a part."""
    parts = cores.drop("part", "shared").selectExpr(
        "*",
        "length(flanks) - far + near AS outside",
        f"explode(sequence(INT(near / {offsets_per_part}), INT(far / {offsets_per_part}))) AS part",
    )
    parts = parts.selectExpr(
        "*",
        f"part * {offsets_per_part} AS low",
        f"(part + 1) * {offsets_per_part} - 1 AS high",
    )
    return parts.selectExpr(
        *_CORE_KEY_FIELDS,
        "part",
        "substring(flanks, far - low + 1, low + greatest(outside - high, 0)) AS shared",
        "substring(flanks, greatest(far - high, 0) + 1, outside + least(far, high) - greatest(near, low)) AS flanks",
        "greatest(near, low) AS near",
        "least(far, high) AS far",
        "base",
        "anchor",
        "open",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into sorted ``starts`` and ``ends`` arrays."""
    window_spec = Window.partitionBy("base").orderBy("start", "end")
    prev_max_end = F.coalesce(
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(-1),
    )
    runs = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    runs = runs.groupBy("base", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    boundary_aggs = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    return runs.groupBy("base").agg(*boundary_aggs)


def _add_anchors(
    phrasing: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each text's base address (the address of its first byte) and anchors."""
    address = TaskContext.get().partitionId() << _ADDRESS_BITS_PER_TASK
    for batch in batches:
        base_addresses, anchor_results = [], []
        for text in map(pa.BinaryScalar.as_py, batch["bytes"]):
            base_addresses.append(address)
            anchor_results.append(phrasing.anchors(text))
            address += len(text)
        new_columns = pa.array(base_addresses, pa.int64()), *(
            pa.array(column, pa.list_(pa.int32())) for column in zip(*anchor_results)
        )
        yield pa.record_batch(
            [*batch.columns, *new_columns],
            [*batch.schema.names, "base", "anchors", "since"],
        )


def _extract_spans_and_cores(
    phrasing: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, base, *arrays in zip(*batch.columns):
            anchors, since, runs = (array.values.to_numpy() for array in arrays)
            spans_and_cores = phrasing.examine(
                text.as_py(), base.as_py(), anchors, since, runs.reshape(-1, 4).T
            )
            rows.append((base.as_py(), *spans_and_cores))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SPANS_AND_CORES_SCHEMA))
        )


def _compare_flanks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *numeric_columns, flanks = batch["members"].flatten().flatten()
        base, anchor, near, far, is_open = (
            column.to_numpy(zero_copy_only=False) for column in numeric_columns
        )
        group_ids = batch["members"].value_parent_indices().to_numpy()
        min_offset, max_offset = find_repeated_offsets(
            group_ids, near, far, flanks.to_pylist()
        ).astype(np.int32)
        spans = pa.record_batch(
            {
                "base": base,
                "start": anchor - max_offset,
                "end": anchor - min_offset + window,
            }
        )
        yield spans.filter(is_open & (min_offset >= 0))
