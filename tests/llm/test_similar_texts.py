import random

import duckdb
import pytest

from legwork.llm import queries, similar_texts
from legwork.llm.similar_texts import LshForest
from tests.llm.corpora import (
    documents,
    sort_rows,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def brute_force_clusters(corpus: list[tuple]) -> list[tuple]:
    tokenized = [(row[1] or "").lower().split() for row in corpus]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    adjacency = [
        [(n := len(a & b)) and 5 * n >= 4 * (len(a) + len(b) - n) for b in shingle_sets]
        for a in shingle_sets
    ]
    return find_connected_components([row[0] for row in corpus], adjacency)


NUMBERED_WORDS = [f"w{n}" for n in range(400)]
CORPUS = [
    *make_edge_case_rows(),
    *(
        (n, apply_random_edits(generate_text("cluster", 150), n, n % 4))
        for n in range(90)
    ),
    *(
        (100 + n, apply_random_edits(generate_text(n // 2, 100), n, n % 3))
        for n in range(80)
    ),
    *((200 + n, " ".join(NUMBERED_WORDS[8 * n : 8 * n + 100])) for n in range(25)),
    *enumerate(["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"], 300),
    *enumerate(["Hello World", "hello\n world ", "hello"], 310),
    (400, generate_text("long", 199_000)),
]


def test_similarity_join_matches_brute_force(spark):
    joined_df = similar_texts.join_similar(documents(spark, CORPUS))
    assert collect_rows(
        joined_df, "doc_id", "n_links", "class_id"
    ) == brute_force_clusters(CORPUS)


def test_finds_all_links_with_small_blocks_and_large_input_plan(spark, as_if_large):
    joined_df = similar_texts.join_similar(
        documents(spark, CORPUS), LshForest(block_items=5)
    )
    assert collect_rows(
        joined_df, "doc_id", "n_links", "class_id"
    ) == brute_force_clusters(CORPUS)


def test_uses_shorter_prefixes_for_texts_with_many_near_duplicates(spark):
    def get_prefix_length(corpus: list[tuple]) -> int:
        _, items = similar_texts._build_signature_index(
            documents(spark, corpus), LshForest()
        )
        return similar_texts._find_candidates(items, LshForest())[0]

    assert get_prefix_length([(n, generate_text(n, 100)) for n in range(100)]) == 6
    assert (
        get_prefix_length(
            [
                (n, apply_random_edits(generate_text("one", 300), n, 1))
                for n in range(100)
            ]
        )
        == 4
    )
    with pytest.raises(ValueError, match="too few trees"):
        similar_texts.join_similar(documents(spark, CORPUS[:3]), LshForest(trees=1))


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    corpus = [row for row in CORPUS if row[0] not in (None, 9005)]
    docs_df = documents(spark, corpus)
    deduped_df = similar_texts.drop_similar(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(docs_df))
    assert collect_rows(deduped_df, "doc_id") == sort_rows(
        {row[2:] for row in brute_force_clusters(corpus)}
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_texts.join_similar(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(queries.SIMILAR_DOCUMENTS_SQL).to_arrow_table()
    assert_same_rows(queries.similar_documents(spark, data_dir), expected)


def test_shared_footer_adds_no_comparisons_alongside_unrelated_cluster(
    spark, comparisons
):
    footer_docs = [
        (n, f"{generate_text(n, 60)} {generate_text('footer', 80)}")
        for n in range(3000)
    ]
    cluster = [
        (5000 + n, apply_random_edits(generate_text("one", 300), n, 1))
        for n in range(600)
    ]
    joined_df = similar_texts.join_similar(documents(spark, footer_docs + cluster))
    assert collect_rows(joined_df, "doc_id", "n_links") == [
        (n, 0) for n, _ in footer_docs
    ] + [(n, 599) for n, _ in cluster]
    assert comparisons[0] <= 600**2


def test_uneven_clusters_filter_each_label_once_per_parent_node(spark, monkeypatch):
    original_close_groups = similar_texts.close_groups
    max_node_sizes = []

    def spy_close_groups(entries, radius):
        max_node_sizes.append(
            max(collect_rows(entries.groupBy("node").count(), "count"))[0]
        )
        return original_close_groups(entries, radius)

    monkeypatch.setattr(similar_texts, "close_groups", spy_close_groups)
    corpus = [
        (n, apply_random_edits(generate_text(n < 8, 300), n, 1 + 5 * (n % 10 == 9)))
        for n in range(40)
    ]
    joined_df = similar_texts.join_similar(documents(spark, corpus))
    assert collect_rows(
        joined_df, "doc_id", "n_links", "class_id"
    ) == brute_force_clusters(corpus)
    assert len(max_node_sizes) == 2 and max(max_node_sizes) <= LshForest.trees
