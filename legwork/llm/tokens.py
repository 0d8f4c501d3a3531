"""BPE token counting and tokenization that match the output of the `tokenizers` library.

A corpus consists mostly of repeated words, so texts are split into chunks at boundaries that no
token can span, and each Python worker caches the result for each chunk.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from legwork.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from legwork.llm.corpus import limit_text_batches, get_column_type, text_or_empty

TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 2**22
_MAX_CACHE_ENTRIES = 2**20
_MAX_CACHED_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 512
_CHUNK_SEPARATOR = " \x01"
_PROBE_TEXT = "It's  one test,\n\nof 1234 cuts.\nDéjà vu \n !\n"


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer JSON file from `directory` (default `$TOKENIZER_DIR`). Only the driver needs the file."""
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each whitespace run that starts with a space or a line feed.

    Returns the distinct chunks, the concatenated texts as chunk indices, and each text's offset into the indices.
    """
    data, offsets = flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary.cast(pa.string()),
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _get_or_compute(
    cache: list[pa.RecordBatch],
    chunks: pa.Array,
    compute: Callable[[tuple[str, ...]], Iterable],
    value_type: pa.DataType,
) -> pa.Array:
    """Return the value of each distinct chunk, computing cache misses. Short chunks are cached until `cache` is full."""
    cached = pa.Table.from_batches(
        cache, pa.schema({"chunk": chunks.type, "value": value_type})
    )
    indices = pc.index_in(cached["chunk"], chunks)
    hit_indices = indices.drop_null().to_numpy()
    hit_values = cached["value"].filter(indices.is_valid())
    miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
    uncached = chunks.take(miss_indices)
    batches = batched(uncached.to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL)
    computed = pa.array(
        [value for batch in batches for value in compute(batch)], value_type
    )
    if len(uncached) and len(cached) < _MAX_CACHE_ENTRIES:
        is_short = pc.less_equal(pc.binary_length(uncached), _MAX_CACHED_CHUNK_BYTES)
        cache[:] = [
            pa.concat_batches(
                [
                    *cache,
                    pa.record_batch([uncached, computed], cached.schema).filter(
                        is_short
                    ),
                ]
            )
        ]
    take_indices = np.empty(len(chunks), np.int64)
    take_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(len(chunks))
    return pa.concat_arrays([*hit_values.chunks, computed]).take(take_indices)


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to a single token, verified by running the BPE merges on each.

    Vocabulary membership is not enough: an earlier merge may segment the string differently.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )


def _special_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Build a regex matching the added tokens. Raises `ValueError` unless the tokenizer is a plain byte-level BPE."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if config["normalizer"] or not is_byte_level or is_context_sensitive:
        raise ValueError(
            "the whole-token shortcut needs a byte-level BPE without a normalizer or a prefix space"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens, n_whole_tokens` for every row, including duplicates and null ids.

    A pre-token in the `find_whole_tokens` set counts as one token and skips the BPE merges; `n_whole_tokens`
    counts these. All other pre-tokens are merged. Texts are not truncated, and null or empty texts count as 0.
    No special tokens are added, and a special token within a text counts as one token. Requires no shuffle.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    special_pattern = _special_token_pattern(tokenizer)
    # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, find_whole_tokens(tokenizer), [])
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer, whole_tokens, cache = broadcast_state.value
        pre_tokenize = worker_tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = worker_tokenizer.model.tokenize

        def count_chunk(chunk: str) -> int:
            """Pack the token count (low 32 bits) and whole-token count (high bits) so one sum aggregates both."""
            parts = special_pattern.split(chunk)
            packed_count = len(parts) - 1
            for part in parts:
                for pre_token, _ in pre_tokenize(part):
                    packed_count += (
                        1 + 2**32
                        if pre_token in whole_tokens
                        else len(tokenize(pre_token))
                    )
            return packed_count

        for batch in split_batches(batches, _SLICE_BYTES):
            chunks, indices, offsets = _split_chunks(batch["text"])
            counts = _get_or_compute(
                cache, chunks, partial(map, count_chunk), pa.int64()
            ).to_numpy()
            n_whole_tokens, n_tokens = np.divmod(
                np.diff(lengths_to_offsets(counts[indices])[offsets]), 2**32
            )
            n_bytes = np.diff(flat_bytes(batch["text"])[1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "n_whole_tokens": n_whole_tokens,
                }
            )

    limit_text_batches(documents.sparkSession)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_partition,
        f"doc_id {get_column_type(texts, 'doc_id')}, n_bytes long, n_tokens long, n_whole_tokens long",
    )


def _encode(tokenizer: Tokenizer, chunks: tuple[str, ...]) -> list[bytes]:
    """Return the packed token ids of each chunk.

    Per-call overhead exceeds the cost of encoding a word, so chunks that can appear anywhere in a text are
    joined with a separator and encoded in one call. The ids are then split on that separator.
    """

    def encode_text(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID,
        )

    batchable = [
        chunk for chunk in chunks if chunk[0] in " \n" and not chunk[-1].isspace()
    ]
    ids, separator_ids, encoded = (
        encode_text(_CHUNK_SEPARATOR.join([*batchable, ""])),
        encode_text(_CHUNK_SEPARATOR),
        {},
    )
    ends = (
        (np.flatnonzero(np.isin(ids, separator_ids[-1:])) + 1) * TOKEN_ID.itemsize
    ).tolist()
    if len(ends) == len(batchable):
        packed = ids.tobytes()
        separator_size = separator_ids.nbytes
        encoded = {
            chunk: packed[start : end - separator_size]
            for chunk, start, end in zip(batchable, [0, *ends], ends)
        }
    return [
        encoded[chunk] if chunk in encoded else encode_text(chunk).tobytes()
        for chunk in chunks
    ]


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, cache: list[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of `texts` and each text's offset into them."""
    chunks, indices, offsets = _split_chunks(texts)
    packed = _get_or_compute(
        cache, chunks, partial(_encode, tokenizer), pa.large_binary()
    )
    data, chunk_offsets = flat_bytes(packed.take(indices))
    return data.view(TOKEN_ID), chunk_offsets[offsets] // TOKEN_ID.itemsize


def token_pieces(
    documents: DataFrame, tokenizer: Tokenizer, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces of at most `max_length`.

    Returns `doc_id, start, length, doc_tokens, ids`, with `ids` packed as little-endian uint32. A null or
    empty text yields only `eos_id`. Duplicates and rows with null ids are processed normally. The tokenizer
    must never merge a word with trailing whitespace; raises `ValueError` if it does so on a probe text.
    """
    if (
        _encode_texts(pa.array([_PROBE_TEXT]), tokenizer, [])[0].tolist()
        != tokenizer.encode(_PROBE_TEXT, None, False, False).ids
    ):
        raise ValueError("this tokenizer does not encode a text word by word")
    broadcast_state = documents.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            ids, offsets = _encode_texts(batch["text"], *broadcast_state.value)
            token_counts = np.diff(offsets) + 1
            n_pieces = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            starts = concat_ranges(0, n_pieces) * max_length
            lengths = np.minimum(max_length, token_counts[row_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices],
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    limit_text_batches(documents.sparkSession)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {get_column_type(texts, 'doc_id')}, start long, length long, doc_tokens long, ids binary",
    )
