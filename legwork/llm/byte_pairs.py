"""Byte-level BPE that encodes each distinct word of a corpus once and produces the same ids as `tiktoken`.

Texts are exploded into words (the pre-tokens of `SPLIT_PATTERN`) with their positions. Words are
shuffled so that duplicates are co-located and encoded once. The token ids are then joined back, and each
text is reassembled by position. Decoding looks up the ids in a table of token bytes.

A few words make up most of any corpus and would skew that join. Their occurrences are therefore not
shuffled: only their counts are, and their token ids are broadcast, up to a size limit in bytes.
"""

import base64
import heapq
import os
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    encode_varints,
    row_slices,
    split_batches,
    decode_varints,
)
from legwork.llm.corpus import select_keyed_texts, limit_text_batches, get_column_type
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import repartition_across_tasks

# Pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = 1
_SLICE_BYTES = 2**21
_WORDS_PER_COUNT_FLUSH = 2**20
_LONG_WORD_BYTES = 64
_MIN_COMMON_WORD_COUNT = 4

Ranks = dict[bytes, int]


def load_ranks(name: str, folder: str | None = None) -> Ranks:
    """Load the rank file `name` from `folder` (default `$TOKENIZER_DIR`). The file is only needed on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def merge_byte_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """Return the token ids of one word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap of candidate pairs keeps this O(n log n) in the word length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not start < middle < end or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle] = end, 0
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size:
            prev_starts[end] = start
            if (rank := ranks.get(word[start : token_ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, token_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point: 1 for whitespace, 2 for a letter, 3 for a number, otherwise 0.

    The classes are derived from `tiktoken` because other regex engines use different Unicode versions.
    """
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, pattern in enumerate([r"\s", r"\p{L}", r"\p{N}"], _WHITE_SPACE):
        encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = class_id
    return classes


def _code_points(utf8: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), np.uint32)


def split_words(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in all `texts` as a flat array, and each text's offset into it."""
    data, offsets = flat_bytes(texts)
    code_points = _code_points(data)
    char_classes = classes[code_points]
    size = len(code_points)
    is_text_boundary = np.zeros(size + 1, bool)
    is_text_boundary[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] = True
    is_word_start = is_text_boundary.copy()
    # A word is a run of one character class with an optional leading space.
    is_word_start[1:size] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run that precedes a word.
    is_word_start[:size][:-1] |= (
        (char_classes[:-1] == _WHITE_SPACE)
        & (char_classes[1:] != _WHITE_SPACE)
        & ~is_text_boundary[1:size]
    )
    apostrophes = np.flatnonzero(is_word_start[:size] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    is_split_byte = np.append(data & 0xC0 != 0x80, True)
    is_split_byte[is_split_byte.copy()] = is_word_start
    word_offsets = np.flatnonzero(is_split_byte)
    return to_binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Broadcast variables shared by tasks. `common` holds `word, ids` for the common words, most frequent first."""

    ranks: Broadcast
    classes: Broadcast
    common: Broadcast | None = None

    def numbered(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Like `split_words`, but also return each word's 1-based index in `common`, or 0 for a rare word."""
        words, offsets = split_words(texts, self.classes.value)
        dictionary_indices = pc.index_in(self.common.value["word"], words.dictionary)
        word_indices = np.zeros(len(words.dictionary), np.uint32)
        word_indices[dictionary_indices.drop_null().to_numpy()] = (
            pc.indices_nonzero(dictionary_indices.is_valid()).to_numpy() + 1
        )
        return words, offsets, word_indices[words.indices.to_numpy()]


def _aggregate_repeated_words(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    is_short_repeated = (pc.field("count") > 1) & (
        pc.binary_length(pc.field("word")) <= _LONG_WORD_BYTES
    )
    return (
        totals.rename_columns({"count_sum": "count"})
        .filter(is_short_repeated)
        .to_batches()
    )


def _count_words(
    batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield partial `word, count` aggregates for short words that occur more than once between flushes."""
    partial_counts = []
    for batch in split_batches(batches, _SLICE_BYTES):
        words, _ = split_words(batch["text"], vocabulary.classes.value)
        partial_counts.append(
            pa.table(
                {
                    "word": words.dictionary,
                    "count": np.bincount(words.indices.to_numpy()),
                }
            )
        )
        if sum(map(len, partial_counts)) >= _WORDS_PER_COUNT_FLUSH:
            yield from _aggregate_repeated_words(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _aggregate_repeated_words(partial_counts)


def _encode_words(
    batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace `word` with its varint-encoded `ids`. Duplicate words are adjacent, so each is encoded once."""
    cached_ids = {}
    for batch in batches:
        words = batch["word"].dictionary_encode()
        ids_by_word = {
            word: cached_ids.get(word) or merge_byte_pairs(word, vocabulary.ranks.value)
            for word in words.dictionary.to_pylist()
        }
        ids, cached_ids = (
            pa.array(ids_by_word.values(), pa.list_(pa.uint32())),
            ids_by_word,
        )
        packed_ids = encode_varints(ids.values.to_numpy(), ids.offsets.to_numpy()).take(
            words.indices
        )
        yield batch.drop_columns("word").append_column("ids", packed_ids)


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    token_ids, offsets = decode_varints(packed_ids)
    return to_binary_array(token_ids.astype(TOKEN_ID), offsets)


def _collect_common_words(
    texts: DataFrame, vocabulary: _Vocabulary, max_bytes: int
) -> pa.RecordBatch:
    """Collect `word, ids` for the most frequent words that fit in `max_bytes`, in descending order of frequency."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, vocabulary=vocabulary), "word binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= _MIN_COMMON_WORD_COUNT)
        .withColumn("level", F.floor(8 * F.log2("count")))
    )
    # A word has at most one token id per byte.
    row_bytes = F.length("word") * (1 + TOKEN_ID.itemsize) + 8
    level_sizes = np.array(
        sorted(counts.groupBy("level").agg(F.sum(row_bytes)).collect(), reverse=True)
    ).reshape(-1, 2)
    selected_levels = level_sizes[np.cumsum(level_sizes[:, 1]) <= max_bytes, 0].tolist()
    common_words = (
        counts.filter(F.col("level").isin(selected_levels))
        .selectExpr("count", "word AS spelling", "word")
        .mapInArrow(
            partial(_encode_words, vocabulary=vocabulary),
            "count long, spelling binary, ids binary",
        )
        .toArrow()
        .sort_by([("count", "descending"), ("spelling", "ascending")])
    )
    words, ids = (common_words[name].combine_chunks() for name in ("spelling", "ids"))
    return pa.record_batch(
        {"word": words.cast(pa.binary()), "ids": _unpack_token_ids(ids)}
    )


def _extract_rare_words(
    batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, offsets, word_indices = vocabulary.numbered(batch["text"])
        rare_positions = np.flatnonzero(word_indices == 0)
        row_indices = np.searchsorted(offsets, rare_positions, "right") - 1
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "position": (rare_positions - offsets[row_indices]).astype(np.int32),
                "word": words.take(rare_positions).dictionary_decode(),
            }
        )


def _encode_word_indices(
    batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each text as varint word indices, which take about a third of its original size."""
    for batch in split_batches(batches, _SLICE_BYTES):
        _, offsets, word_indices = vocabulary.numbered(batch["text"])
        yield pa.record_batch(
            {
                "document": batch["document"],
                "outline": encode_varints(word_indices, offsets),
            }
        )


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    common_ids = vocabulary.common.value["ids"]
    for batch in batches:
        for row_slice in row_slices(batch["outline"]):
            word_indices, offsets = decode_varints(batch["outline"][row_slice])
            rare_words = batch["rare"][row_slice]
            positions, rare_ids = rare_words.flatten().flatten()
            flat_positions = (
                np.repeat(offsets[:-1], rare_words.value_lengths().fill_null(0))
                + positions.to_numpy()
            )
            word_indices[flat_positions] = (
                len(common_ids) + 1 + np.arange(len(flat_positions))
            )
            data, word_offsets = flat_bytes(
                pa.concat_arrays([common_ids, _unpack_token_ids(rare_ids)]).take(
                    word_indices - 1
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": to_binary_array(data, word_offsets[offsets]),
                }
            )
        pa.default_memory_pool().release_unused()


def encode(
    documents: DataFrame, ranks: Ranks, max_common_bytes: int = 2**25
) -> DataFrame:
    """Return `doc_id, ids` for every row, including duplicates and rows with a null id. Scans `documents` three times.

    `ids` holds the token ids of the full, untruncated text as little-endian uint32 values. A null or empty
    text has no tokens. No special tokens are used. Identical pairs within a word are merged leftmost first.
    Other columns are ignored, and empty input gives an empty result. `max_common_bytes` limits the size of
    the broadcast words and ids; it does not affect the result.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    limit_text_batches(documents.sparkSession)
    broadcast = documents.sparkSession.sparkContext.broadcast
    texts = select_keyed_texts(documents)
    vocabulary = _Vocabulary(broadcast(ranks), broadcast(character_classes()))
    vocabulary = replace(
        vocabulary,
        common=broadcast(_collect_common_words(texts, vocabulary, max_common_bytes)),
    )

    def map_batches(df: DataFrame, func, columns: str) -> DataFrame:
        schema = f"document {get_column_type(texts, 'document')}, {columns}"
        return df.mapInArrow(partial(func, vocabulary=vocabulary), schema)

    # A short word that isn't common can't be a hot key. A long one can, so it is salted by document.
    salt = F.when(F.length("word") > _LONG_WORD_BYTES, F.xxhash64("document"))
    by_word = repartition_across_tasks(
        map_batches(texts, _extract_rare_words, "position int, word binary"),
        "word",
        salt,
    )
    encoded_words = map_batches(
        by_word.sortWithinPartitions("word"), _encode_words, "position int, ids binary"
    ).repartition("document")
    rare_words = encoded_words.groupBy("document").agg(
        F.collect_set(F.struct("position", "ids")).alias("rare")
    )
    joined = map_batches(texts, _encode_word_indices, "outline binary").join(
        rare_words.hint("merge"), "document", "left"
    )
    return joined.select("document.doc_id", "outline", "rare").mapInArrow(
        partial(_assemble_token_ids, vocabulary=vocabulary),
        f"doc_id {get_column_type(documents, 'doc_id')}, ids binary",
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return `doc_id, ids, decoded` for every `doc_id, ids` row. The token table is broadcast to avoid a shuffle.

    `decoded` is binary because a token sequence may end mid-character. It is null if `ids` is null, has a
    length that is not a multiple of the id width, or contains an out-of-vocabulary id.
    """
    token_table = pa.record_batch(
        {
            "id": pa.array(ranks.values(), pa.uint32()),
            "token": pa.array(ranks, pa.large_binary()),
        }
    )
    tokens = encoded.sparkSession.sparkContext.broadcast(token_table)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in (
                input_batch[row_slice]
                for row_slice in row_slices(input_batch["ids"], _SLICE_BYTES)
            ):
                is_valid = (
                    pc.binary_length(batch["ids"]).fill_null(1).to_numpy()
                    % TOKEN_ID.itemsize
                    == 0
                )
                data, offsets = flat_bytes(pc.if_else(is_valid, batch["ids"], b""))
                token_indices = pc.index_in(data.view(TOKEN_ID), tokens.value["id"])
                offsets = offsets // TOKEN_ID.itemsize
                is_valid[
                    np.searchsorted(
                        offsets, pc.indices_nonzero(token_indices.is_null()), "right"
                    )
                    - 1
                ] = False
                text, token_offsets = flat_bytes(
                    tokens.value["token"].take(token_indices.fill_null(0))
                )
                yield batch.append_column(
                    "decoded",
                    pc.if_else(
                        is_valid, to_binary_array(text, token_offsets[offsets]), None
                    ),
                )
            pa.default_memory_pool().release_unused()

    limit_text_batches(encoded.sparkSession)
    schema = f"doc_id {get_column_type(encoded, 'doc_id')}, ids binary, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)
