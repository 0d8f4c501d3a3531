"""Helpers for processing Arrow batches on executors in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**19
SLICE_ROWS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. All key arrays must have the same length."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary array with one element per slice between `offsets`, or per matrix row if they are omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each slice between `offsets` as one binary value. Seven bits per byte keeps small numbers short."""
    numbers, lengths = numbers.astype(np.uint32), np.ones(len(numbers), np.uint8)
    for shift in (7, 14, 21, 28):
        lengths += numbers >> shift > 0
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        has_continuation = numbers > 127
        data[positions] = (
            numbers.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        numbers = numbers[has_continuation] >> 7
        positions = positions[has_continuation] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into a flat array of numbers and their offsets."""
    data, offsets = flat_bytes(values)
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.uint32)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending_indices = np.flatnonzero(lengths > offset_from_end)
        numbers[pending_indices] = (
            numbers[pending_indices] << 7
            | data[ends[pending_indices] - offset_from_end] & 127
        )
    return numbers, np.searchsorted(ends, offsets)


def row_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly `target_bytes` and at most `SLICE_ROWS` rows. Oversized values are never split."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    starts = run_starts(
        lengths_to_offsets(lengths)[:-1] // target_bytes,
        np.arange(len(values)) // SLICE_ROWS,
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in row_slices(batch["text"], target_bytes):
            yield batch[row_slice]
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yield each batch with its group offsets."""
    carryover = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([*carryover, batch])
        starts = run_starts(*(batch[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        carryover = [batch[starts[-1] :]]
    for batch in carryover:
        yield batch, np.array([0, batch.num_rows])


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase `texts` and split on whitespace. Return the flattened words and the word count per text."""
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    words = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return (
        words.flatten().dictionary_encode(),
        pc.list_value_length(words).fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    distinct = strings.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[strings.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
