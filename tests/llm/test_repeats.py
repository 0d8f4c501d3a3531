import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm import queries, repeats
from legwork.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import collect_rows


def reference_repeats(corpus: list[tuple], length: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in corpus]
    windows = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, *_), text, doc_windows in zip(corpus, texts, windows):
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[start : start + length] = True
        spans = [run.span() for run in re.finditer(b"\x01+", repeat_mask.tobytes())]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return sort_rows(expected)


@given(st.text("ab\x00", min_size=1, max_size=80), st.integers(1, 80))
@settings(deadline=None, derandomize=True)
def test_suffix_sort_recovers_from_hash_collision(text, group_size):
    data, starts = text.encode(), np.arange(len(text))
    # With base 1, all anagrams have the same hash.
    bases, groups = [1, 257], starts // group_size
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, groups, bases
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: (start // group_size, data[start:])
    )
    for rank, start in enumerate(order):
        prefix_length = len(
            os.path.commonprefix([data[start:], data[order[rank - 1] :]])
        )
        assert lcp[rank] == (prefix_length if rank % group_size else -1)


def test_suffix_sort_raises_on_unresolved_hash_collision():
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            np.frombuffer(b"abcbac", np.uint8),
            np.array([0, 3]),
            np.array([3, 3]),
            np.zeros(2),
            [1],
        )


@pytest.mark.parametrize("length, lane_segments", [(1, 4096), (14, 4096), (16, 5)])
def test_removes_only_repeated_spans_from_random_texts(spark, length, lane_segments):
    rng = random.Random(length)
    corpus = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 120))) + "cé"[: n % 3])
        for n in range(150)
    ]
    result_df = repeats.remove_repeats(documents(spark, corpus), length, lane_segments)
    assert collect_rows(result_df) == reference_repeats(corpus, length)


@pytest.mark.parametrize("lane_segments", [4096, 12])
def test_removes_shared_passages_regardless_of_lane_segments(
    spark, as_if_large, lane_segments
):
    passage = generate_text("passage", 200)
    periodic = "tick tock " * 20_000
    corpus = [
        *make_edge_case_rows(),
        *(
            (
                n,
                generate_text(n, n)
                + passage[n % 7 : 650 + n]
                + generate_text(-n, 70 - n),
            )
            for n in range(70)
        ),
        *(
            (100 + size, f"{delimiter}{generate_text(size, 100)[:size]}{delimiter}")
            for size in (399, 400)
            for delimiter in "<>"
        ),
        *enumerate(
            [
                "x" * 400,
                "y" * 401,
                "z" * 150_000,
                periodic,
                generate_text("twice", 90, "dd") * 2,
            ],
            200,
        ),
        *enumerate(
            [
                generate_text("torn", 100)[:250],
                generate_text("torn", 100)[250:500],
                generate_text("torn", 100)[:500],
            ],
            300,
        ),
    ]
    result_df = repeats.remove_repeats(
        documents(spark, corpus), lane_segments=lane_segments
    )
    assert collect_rows(result_df) == reference_repeats(corpus, 400)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def count_words_in_repeated_spans(texts: list[str | None]) -> list[int]:
    tokenized = [(text or "").lower().split() for text in texts]
    ngrams = [
        [hash(tuple(words[start : start + 51])) for start in range(len(words) - 50)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [
        len(
            {
                start + n
                for start, ngram in enumerate(doc_ngrams)
                if counts[ngram] > 1
                for n in range(51)
            }
        )
        for doc_ngrams in ngrams
    ]


def test_query_matches_brute_force_window_counts(spark, data_dir, stored_documents):
    expected = reference_repeats(
        [(row["doc_id"], row["text"]) for row in stored_documents], 400
    )
    word_counts = count_words_in_repeated_spans(
        [row["text"] for row in stored_documents]
    )
    assert collect_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
            word_count,
        )
        for (doc_id, size, spans, deduped_text), word_count in zip(
            expected, word_counts
        )
    ]


def test_counts_repeated_words_in_passages_too_short_to_remove(spark, either_plan):
    short_words = [f"w{number}" for number in range(70)]
    texts = [
        f"{generate_text(n, 30)} {' '.join(short_words[n:][:length])} end{n}"
        for n, length in enumerate([70, 60, 51, 50])
    ]
    texts += ["\n".join(short_words).upper(), "ha " * 52, "ho " * 51]
    texts += [
        f"{generate_text(n, 9)} {generate_text('common', 55)} {generate_text(n // 2, 40 + n)}"
        for n in range(100, 130)
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    counts = count_words_in_repeated_spans([row[1] for row in corpus])
    result_df = repeats.remove_repeats(
        documents(spark, corpus), lane_segments=20, min_words=51
    )
    assert collect_rows(result_df, "doc_id", "repeated_words") == sort_rows(
        (row[0], count) for row, count in zip(corpus, counts)
    )
    assert collect_rows(result_df.filter("doc_id < 7"), "size(removed)") == [(0,)] * 7
