import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from legwork.llm import queries, tokens
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows
from tests.support import get_physical_plan, collect_rows

# Synthetic fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x01\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\ufeff",
    *[
        " ",
        " ",
        "  ",
        "\n\n",
        "the",
        "The",
        "'s",
        "'LL",
        "'",
        "12",
        "٣",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "中文",
    ],
    *["😀", "©", "—", "...", "<|endoftext|>", "<|startoftext|>", "<|", "\U00031350"],
]


def make_tokenizer_edge_cases() -> list[tuple]:
    rng = random.Random(1)
    random_rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12)))) for n in range(6000)
    ]
    return [
        *random_rows,
        (8000, "x" * 100_000),
        (8001, " " * 50_000 + "end"),
        *make_edge_case_rows(),
    ]


def test_token_counts_match_tokenizers_library(spark):
    tokenizer = tokens.load_tokenizer("byte_bpe_50k.json")
    corpus = make_tokenizer_edge_cases()
    expected = [
        (row[0], len((row[1] or "").encode()), len(tokenizer.encode(row[1] or "").ids))
        for row in corpus
    ]
    counts_df = tokens.count_tokens(documents(spark, corpus), tokenizer)
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


def test_fast_path_excludes_vocabulary_entries_unreachable_by_merges(spark):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert tokens.find_whole_tokens(tokenizer) == {"a", "b", "c", "bc", "ab"}
    counts_df = tokens.count_tokens(
        documents(spark, [(1, "abc"), (2, "ab")]), tokenizer
    )
    assert collect_rows(counts_df) == [(1, 3, 2, 0), (2, 2, 1, 1)]


def test_rejects_tokenizers_that_do_not_split_on_spaces(spark):
    tokenizer = tokens.load_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="byte-level"):
        tokens.count_tokens(documents(spark, []), tokenizer)
    with pytest.raises(ValueError, match="word by word"):
        tokens.token_pieces(documents(spark, []), tokenizer, 2, 16)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_token_ids_match_tokenizers_library(spark, name):
    tokenizer = tokens.load_tokenizer(name)
    corpus = make_tokenizer_edge_cases()
    expected = []
    for doc_id, text, *_ in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = [(start, ids[start : start + 20]) for start in range(0, len(ids), 20)]
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    assert collect_rows(
        tokens.token_pieces(documents(spark, corpus), tokenizer, 2, 20)
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        tokens.count_tokens(
            documents(spark, []), tokens.load_tokenizer("byte_bpe_50k.json")
        ).count()
        == 0
    )


def test_query_counts_tokens_for_every_document_without_shuffle(
    spark, data_dir, stored_documents, as_if_large
):
    encodings = tokens.load_tokenizer("byte_bpe_50k.json").encode_batch(
        [row["text"] for row in stored_documents]
    )
    counts_df = queries.token_counts(spark, data_dir)
    expected = [
        (row["doc_id"], len(ids), len(ids) > 512)
        for row, ids in zip(stored_documents, encodings)
    ]
    assert collect_rows(counts_df, "doc_id", "n_tokens", "over_limit") == expected
    assert "Exchange" not in get_physical_plan(counts_df)
