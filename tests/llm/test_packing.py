import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm import packing, queries, tokens
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows


def get_sequence_lengths(placements_df) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    totals = []
    for _, chunks in groupby(
        collect_rows(placements_df, "sequence_id", "offset", "length"),
        lambda chunk: chunk[0],
    ):
        _, offsets, lengths = zip(*chunks)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        totals.append(sum(lengths))
    return totals


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=70),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=150, derandomize=True)
def test_plan_assigns_every_chunk_exactly_once(counts, depth):
    assigned_counts = Counter()
    for layout in packing.plan_layouts(np.array([0, *counts]), depth, bins=24):
        assert (
            0
            <= layout.free
            == len(counts) - sum(length * count for length, count in layout.runs)
        )
        for length, count in layout.runs:
            assigned_counts[length] += count * layout.repeats
    assert [assigned_counts[length + 1] for length in range(len(counts))] == counts


@cache
def fewest_sequences(lengths: tuple[int, ...], window: int, free: int = 0) -> int:
    """Return the minimum number of sequences by running next-fit packing on every permutation of the chunks."""
    sequence_counts = [0] if not lengths else []
    for i, length in enumerate(lengths):
        remaining = lengths[:i] + lengths[i + 1 :]
        overflows = length > free
        sequence_counts.append(
            overflows
            + fewest_sequences(
                remaining, window, (window if overflows else free) - length
            )
        )
    return min(sequence_counts)


def test_small_packings_are_within_one_sequence_of_brute_force_optimum():
    rng, excess = np.random.default_rng(1), []
    for _ in range(150):
        lengths = np.sort(rng.integers(1, rng.choice([7, 10, 17]), 10))
        sequence_count = sum(
            layout.repeats
            for layout in packing.plan_layouts(np.bincount(lengths, minlength=17))
        )
        excess.append(sequence_count - fewest_sequences(tuple(lengths.tolist()), 16))
    assert set(excess) <= {0, 1} and np.mean(excess) < 0.1


def test_least_squares_repeats_satisfy_kkt_conditions():
    combinations = np.array(
        [
            bins
            for bins in combinations_with_replacement(range(33), 3)
            if sum(bins) == 32
        ]
    )
    counts = np.append(0.0, np.random.default_rng(0).integers(0, 1000, 32))
    packing_matrix = np.stack(
        [np.bincount(bins, minlength=33)[1:] for bins in combinations]
    )
    repeats = packing.least_squares_repeats(combinations, counts)
    gradient = packing_matrix @ (repeats @ packing_matrix - counts[1:])
    assert repeats.min() >= 0 and gradient.min() > -1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert sum(layout.repeats for layout in packing.plan_layouts(histogram)) == 600
    assert (
        sum(layout.repeats for layout in packing.plan_layouts(histogram, depth=1))
        == 700
    )


def test_sequences_contain_each_token_once_and_are_padded(spark, as_if_large):
    tokenizer = tokens.load_tokenizer("word_bpe_49k.json")
    corpus = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 40)) for n in range(200)),
        *((n, "the same") for n in range(200, 300)),
    ]
    chunks_df = tokens.token_pieces(documents(spark, corpus), tokenizer, 2, 100)
    placements_df = packing.pack(
        chunks_df.selectExpr("*", "'old' AS offset", "'mine' AS rank"), window=100
    ).cache()
    assert collect_rows(placements_df, *chunks_df.columns) == collect_rows(
        chunks_df
    ) and collect_rows(placements_df.select("rank").distinct()) == [("mine",)]
    lengths = get_sequence_lengths(placements_df)
    sequences = collect_rows(packing.build_sequences(placements_df, 100, pad_id=7))
    for (_, chunk_lengths, ids), length in zip(sequences, lengths, strict=True):
        assert sum(chunk_lengths) == length <= 100
        assert np.frombuffer(ids, "<u4")[length:].tolist() == [7] * (
            0 if length.bit_count() == 1 else 100 - length
        )
    for sequence_id, offset, ids in collect_rows(
        placements_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][2][4 * offset :].startswith(ids)
    placements_df.unpersist()


def test_empty_input_returns_no_sequences_and_oversized_chunks_raise(spark):
    assert queries.packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS start, explode(array(NULL, 8, 9)) AS length"
            ),
            window=8,
        )


def test_query_packs_every_token_with_little_padding(spark, data_dir, stored_documents):
    encodings = tokens.load_tokenizer("word_bpe_49k.json").encode_batch(
        [row["text"] for row in stored_documents]
    )
    expected = []
    for row, encoding in zip(stored_documents, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        chunks = [
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
        expected += [
            (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    placements_df = queries.packed_sequences(spark, data_dir)
    assert (
        collect_rows(
            placements_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
    lengths = get_sequence_lengths(placements_df)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
