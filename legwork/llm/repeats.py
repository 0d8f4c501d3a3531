"""Exact substring deduplication: remove long repeated byte strings with a sparse, distributed suffix array.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is its
short substring with the smallest hash, so equal windows have equal anchors at equal offsets. A *segment*
is the bytes of consecutive windows that share an anchor. Only segments whose anchor occurs more than once
are shuffled, partitioned by anchor. Each task sorts the suffixes that run forwards and backwards from each
anchor. Two windows are equal if and only if they match far enough in both directions, which can be read
from adjacent entries in the two suffix arrays.

A skewed anchor, with too many segments for one task, is salted into sub-groups called *lanes*. Each lane
deduplicates its segments. The remaining segments are split into parts with fewer windows each, and regrouped
by all the bytes that those windows share. In the worst case this continues until a group is a single window,
at which point all of its segments are equal.

Passages of short words can contain many words and still fall below the minimum length in bytes. The same
search finds them after each word is encoded as a fixed-width code.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    to_binary_array,
    flat_bytes,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_batches,
    rebatch_by_group,
    tokenize_words,
)
from legwork.llm.corpus import (
    select_keyed_texts,
    limit_text_batches,
    skew_join,
    get_column_type,
)
from legwork.llm.suffix_sort import sort_suffixes
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_across_tasks

_WINDOWS_PER_BATCH = 2**16
_MAX_CACHED_SEGMENTS = 50_000
_NARROWING_FACTOR = 8
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WORD_CODE = np.dtype("<u4")


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = tokenize_words(texts)
    return (
        hash_strings(words).astype(_WORD_CODE).view(np.uint8),
        lengths_to_offsets(counts) * _WORD_CODE.itemsize,
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of `length` bytes over encoded texts. `spell` encodes texts as concatenated bytes and offsets."""

    length: int
    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = flat_bytes

    @property
    def anchor_length(self) -> int:
        return 2 ** int(math.log2(max(1, self.length / 4)))

    @property
    def anchor_places(self) -> int:
        return self.length - self.anchor_length + 1

    def _anchors(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor position in `block` (leftmost on ties) and the hash at every position."""
        hashes = block.astype(np.uint64)
        for level, factor in enumerate(
            mix64(np.arange(1, self.anchor_length.bit_length(), dtype=np.uint64)) | 1
        ):
            hashes = hashes[: -(2**level)] * factor + hashes[2**level :]
        hashes = mix64(hashes)
        minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.anchor_places - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & _LOW_32_BITS_MASK).view(np.int64), hashes.view(np.int64)

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of segments for the texts at `offsets`. `lead` is the anchor's offset within a segment."""
        boundaries = np.concatenate([offsets, offsets - self.length + 1])
        for begin in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            positions, hashes = self._anchors(
                data[begin : begin + _WINDOWS_PER_BATCH + self.length - 1]
            )
            local_boundaries = (
                boundaries[
                    (boundaries >= begin) & (boundaries < begin + len(positions))
                ]
                - begin
            )
            starts = np.union1d(run_starts(positions), local_boundaries)
            rows = np.searchsorted(offsets, begin + starts, "right") - 1
            columns = {
                "row": rows,
                "start": begin + starts - offsets[rows],
                "length": np.diff(starts, append=len(positions)) + self.length - 1,
                "lead": positions[starts] - starts,
                "group": hashes[positions[starts]],
            }
            yield _take_rows(columns, begin + starts + self.length <= offsets[rows + 1])


def _take_rows(
    columns: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: column[rows] for name, column in columns.items()}


def _count_anchors(
    batches: Iterator[pa.RecordBatch], windows: _Windows
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        anchor_counts = [
            pa.table(segments)
            .group_by(["row", "group"], use_threads=False)
            .aggregate([([], "count_all")])
            for segments in windows.segments(*windows.spell(batch["text"]))
        ]
        for part in (
            pa.concat_tables(anchor_counts).combine_chunks().to_batches()
            if anchor_counts
            else []
        ):
            yield pa.record_batch(
                {
                    "document": batch["document"].take(part["row"]),
                    "group": part["group"],
                    "times": part["count_all"],
                }
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], windows: _Windows
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of the anchors listed in the `group` column.

    From its third occurrence in a task, a segment is a known duplicate and is shuffled without its content.
    """
    seen = Counter()

    def null_if_known_duplicate(segment: bytes) -> bytes | None:
        if len(seen) > _MAX_CACHED_SEGMENTS:
            seen.clear()
        seen[segment] += 1
        return segment if seen[segment] < 3 else None

    for batch in split_batches(batches):
        data, offsets = windows.spell(batch["text"])
        anchors, first_indices = np.unique(batch["group"].flatten(), return_index=True)
        text, salt_counts = (
            data.tobytes(),
            batch["lanes"].flatten().to_numpy()[first_indices],
        )
        for segments in windows.segments(data, offsets):
            indices = np.searchsorted(anchors, segments["group"]) % len(anchors)
            segments = _take_rows(
                segments | {"lanes": salt_counts[indices]},
                anchors[indices] == segments["group"],
            )
            spans = zip(
                (offsets[segments["row"]] + segments["start"]).tolist(),
                segments["length"].tolist(),
            )
            contents = pa.array(
                [
                    null_if_known_duplicate(text[start : start + length])
                    for start, length in spans
                ],
                pa.binary(),
            )
            # Periodic text yields one segment per period, so merge overlapping known duplicates into one range.
            is_duplicate = contents.is_null().to_numpy(zero_copy_only=False)
            ends = segments["start"] + segments["length"]
            is_range_start = np.ones(len(ends) + 1, bool)
            overlaps = (np.diff(segments["row"]) == 0) & (
                segments["start"][1:] <= ends[:-1]
            )
            is_range_start[1:-1] = ~(is_duplicate[1:] & is_duplicate[:-1] & overlaps)
            merged = _take_rows(segments, is_range_start[:-1])
            merged["length"] = ends[is_range_start[1:]] - merged["start"]
            documents = batch["document"].take(merged.pop("row"))
            yield pa.record_batch(
                {
                    "document": documents,
                    **merged,
                    "content": contents.filter(is_range_start[:-1]),
                }
            )


def _find_repeated_windows(
    contents: pa.Array,
    anchor_offsets: np.ndarray,
    groups: np.ndarray,
    window_length: int,
) -> np.ndarray:
    """Return the start and end of the repeated windows in each distinct segment, or an empty range if it has none."""
    data, offsets = flat_bytes(contents)
    anchors = offsets[:-1] + anchor_offsets
    forward_order, forward_lcp = sort_suffixes(
        data, anchors, offsets[1:] - anchors, groups
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, groups
    )
    ranges = np.zeros((2, len(anchor_offsets)), np.int64)
    class_ids = np.empty(len(anchor_offsets), np.int64)
    for lookback in range(anchor_offsets.max() + 1):
        class_ids[forward_order] = np.cumsum(forward_lcp < window_length - lookback) * (
            len(anchor_offsets) + 1
        )
        class_ids[backward_order] += np.cumsum(backward_lcp < lookback)
        order = np.argsort(class_ids)
        matches = np.flatnonzero(class_ids[order[1:]] == class_ids[order[:-1]])
        repeated = order[np.concatenate([matches, matches + 1])]
        ranges[0, repeated] = anchor_offsets[repeated] - lookback
        ranges[1, repeated] = np.maximum(
            ranges[1, repeated], anchor_offsets[repeated] - lookback + window_length
        )
    return ranges


def _sort_salted_groups(
    batches: Iterator[pa.RecordBatch], windows: _Windows
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated range of each segment.

    In a salted group, one copy of each distinct segment per lane keeps its `content` for the next pass.
    """
    for batch, offsets in rebatch_by_group(batches, "group", "lane"):
        starts, lengths, anchor_offsets, salt_counts = (
            batch[name].to_numpy() for name in ("start", "length", "lead", "lanes")
        )
        encoded = batch["content"].dictionary_encode()
        content_ids, first_indices, counts = np.unique(
            encoded.indices.fill_null(-1), return_index=True, return_counts=True
        )
        first_indices = first_indices[content_ids >= 0]
        is_unique = counts[content_ids >= 0] == 1
        ranges = np.stack([np.zeros_like(lengths), lengths])
        if is_unique.any():
            groups = np.searchsorted(offsets, first_indices, "right")
            repeated = _find_repeated_windows(
                encoded.dictionary,
                anchor_offsets[first_indices],
                groups,
                windows.length,
            )
            ranges[:, first_indices[is_unique]] = repeated[:, is_unique]
        needs_regroup = np.zeros(len(starts), bool)
        needs_regroup[first_indices] = salt_counts[first_indices] > 1
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("document", "start", "length", "lead")
                },
                "content": batch["content"].take(
                    pa.array(np.arange(len(starts)), mask=~needs_regroup)
                ),
                "cut_start": starts + ranges[0],
                "cut_end": starts + ranges[1],
            }
        ).filter(needs_regroup | (ranges[0] < ranges[1]))


def _regroup(
    segments: DataFrame, windows: _Windows, level: int, lane_segments: int
) -> DataFrame:
    """Split segments by the anchor's offset in their windows, and regroup by the bytes each part's windows share."""
    width = math.ceil(windows.anchor_places / _NARROWING_FACTOR**level)
    common_length = (
        f"{windows.length} - least({width - 1}, {windows.anchor_places - 1} - nearest)"
    )
    parts = (
        segments.selectExpr("*", f"lead + {windows.length} - length AS last_lead")
        .selectExpr(
            "*",
            f"explode(sequence(last_lead - last_lead % {width}, lead, {width})) AS nearest",
        )
        .selectExpr("*", f"least(nearest + {width - 1}, lead) AS own_lead")
        .selectExpr(
            "*",
            f"{windows.length} + own_lead - greatest(nearest, last_lead) AS own_length",
        )
        .selectExpr(
            "document",
            "start + lead - own_lead AS start",
            "own_length AS length",
            "own_lead AS lead",
            f"xxhash64({level}, nearest, substring(content, int(lead - nearest + 1), int({common_length}))) AS group",
            "substring(content, int(lead - own_lead + 1), int(own_length)) AS content",
        )
    )
    skewed_groups = (
        parts.groupBy("group")
        .agg(F.ceil(F.count("*") / lane_segments).alias("lanes"))
        .filter("lanes > 1")
    )
    return parts.join(
        broadcast_if_small(materialize(skewed_groups)), "group", "left"
    ).fillna({"lanes": 1})


def _find_repeated_ranges(
    texts: DataFrame, windows: _Windows, lane_segments: int
) -> DataFrame:
    """Return `document, cut_start, cut_end`: possibly overlapping ranges whose union is the repeated bytes."""
    document_field = f"document {get_column_type(texts, 'document')}"
    anchors = materialize(
        texts.mapInArrow(
            partial(_count_anchors, windows=windows),
            f"{document_field}, group long, times long",
        )
    )
    repeated_anchors = materialize(
        anchors.groupBy("group").agg(F.sum("times").alias("size")).filter("size > 1")
    )
    anchors_by_document = materialize(
        skew_join(anchors.drop("times"), repeated_anchors, "group")
        .groupBy("document")
        .agg(
            F.collect_set(
                F.struct("group", F.ceil(F.col("size") / lane_segments).alias("lanes"))
            ).alias("wanted")
        )
        .select("document", "wanted.group", "wanted.lanes")
    )
    position_fields = f"{document_field}, start long, length long, lead long"
    segments = texts.join(
        broadcast_if_small(anchors_by_document), "document"
    ).mapInArrow(
        partial(_extract_segments, windows=windows),
        f"{position_fields}, group long, lanes long, content binary",
    )
    position_hash = F.xxhash64("document", "start")
    salt = F.when(F.isnull("content"), position_hash).otherwise(
        F.pmod(position_hash, "lanes")
    )
    ranges = None
    for level in count(1):
        result = materialize(
            repartition_across_tasks(segments.withColumn("lane", salt), "group", "lane")
            .sortWithinPartitions("group", "lane")
            .mapInArrow(
                partial(_sort_salted_groups, windows=windows),
                f"{position_fields}, content binary, cut_start long, cut_end long",
            )
        )
        new_ranges = result.filter("cut_start < cut_end").select(
            "document", "cut_start", "cut_end"
        )
        ranges = new_ranges if ranges is None else ranges.union(new_ranges)
        if (pending := result.filter("content IS NOT NULL")).isEmpty():
            return ranges
        segments = _regroup(pending, windows, level, lane_segments)


def _count_repeated_words(
    texts: DataFrame, min_words: int, lane_segments: int
) -> DataFrame:
    """Count the words that lie in a repeated run of `min_words` words.

    Returns a materialized `document, repeated_words`, omitting documents without repeats.
    """
    width = _WORD_CODE.itemsize
    ranges = _find_repeated_ranges(
        texts, _Windows(min_words * width, _word_codes), lane_segments
    )
    word_range_expr = f"struct((cut_start + {width - 1}) DIV {width} AS first, cut_end DIV {width} AS end)"
    runs_expr = f"sort_array(collect_set({word_range_expr}))"
    merge_expr = "struct(done.total + greatest(run.end - greatest(run.first, done.end), 0), greatest(run.end, done.end))"
    count_expr = f"aggregate({runs_expr}, struct(0L AS total, 0L AS end), (done, run) -> {merge_expr}).total AS repeated_words"
    return materialize(ranges.groupBy("document").agg(F.expr(count_expr)))


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flat_bytes(batch["text"])
        # Leave a one-byte gap between texts so that ranges from adjacent texts are never merged.
        padded_offsets = offsets + np.arange(len(offsets))
        shifts = np.repeat(
            padded_offsets[:-1], batch["cuts"].value_lengths().fill_null(0)
        )
        starts, ends = (
            np.sort(bounds.to_numpy() + shifts)
            for bounds in batch["cuts"].flatten().flatten()
        )
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )
        remaining_bytes = np.delete(data, concat_ranges(starts - rows, ends - starts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    remaining_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                **{name: batch[name] for name in batch.schema.names[3:]},
            }
        )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    lane_segments: int = 4096,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings and return `doc_id, n_bytes, removed, kept` for every row, even with a null id.

    A byte of the full UTF-8 text is removed if it lies in a substring of `min_length` bytes that also occurs
    at another position, in the same text or another. All occurrences are removed, so duplicate rows are
    emptied unless they are shorter than `min_length`. `removed` lists the maximal ranges as `start, end`, and
    `kept` holds the remaining bytes, which may not be valid UTF-8. Null text is treated as empty.
    `lane_segments` is the approximate maximum number of segments sorted together; it never affects the result.
    Other columns are ignored, and empty input returns no rows.

    If `min_words` is set, an extra `repeated_words` column counts the words that lie in a repeated run of that
    many words, regardless of its length in bytes. Words are lower-cased, split on whitespace, and compared by
    a 32-bit hash. They are only counted, not removed.
    """
    limit_text_batches(documents.sparkSession)
    texts = select_keyed_texts(documents)
    ranges = _find_repeated_ranges(texts, _Windows(min_length), lane_segments)
    ranges = materialize(
        ranges.groupBy("document").agg(
            F.collect_set(F.struct("cut_start", "cut_end")).alias("cuts")
        )
    )
    annotated = texts.join(broadcast_if_small(ranges), "document", "left")
    columns = ["document.doc_id", "text", "cuts"]
    output_fields = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    if min_words:
        annotated = annotated.join(
            broadcast_if_small(_count_repeated_words(texts, min_words, lane_segments)),
            "document",
            "left",
        )
        columns = [*columns, "coalesce(repeated_words, 0) AS repeated_words"]
        output_fields = f"{output_fields}, repeated_words long"
    annotated = annotated.selectExpr(*columns)
    return annotated.mapInArrow(
        _remove_ranges,
        f"doc_id {get_column_type(annotated, 'doc_id')}, {output_fields}",
    )
