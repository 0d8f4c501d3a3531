import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from legwork.llm import exact_duplicates, queries
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    "a\xa0b",
    "a\x1cb",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
]
CORPUS = [
    *make_edge_case_rows(),
    *((n, generate_text(n % 150, 8)) for n in range(200)),
    *((n, "a third of all rows") for n in range(300, 400)),
    *enumerate(WHITESPACE_VARIANTS, 500),
]


def reference_exact_duplicates(corpus: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(corpus, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("key_bits", [64, 7, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, as_if_large, no_python_in_tasks, key_bits
):
    assert collect_rows(
        exact_duplicates.find_exact_duplicates(
            documents(spark, CORPUS), key_bits=key_bits
        )
    ) == reference_exact_duplicates(CORPUS)


def test_extendible_hash_directory_doubles_until_buckets_fit(spark):
    index = exact_duplicates.build_index(
        documents(spark, [(n, str(n)) for n in range(500)]), bucket_bytes=4 * 64
    )
    slots = collect_rows(index.directory)
    assert [slot for slot, _, _ in slots] == list(range(2**index.depth))
    assert len({local_depth for _, _, local_depth in slots}) > 1
    assert all(
        bucket == slot >> index.depth - depth << index.depth - depth
        for slot, bucket, depth in slots
    )
    for bucket, key in collect_rows(index.entries, "bucket", "key"):
        assert bucket == slots[key % 2**64 >> 64 - index.depth][1]
    assert (
        max(count for _, count in collect_rows(index.entries.groupBy("bucket").count()))
        == 4
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    input_df = documents(spark, CORPUS)
    deduplicated_df = exact_duplicates.drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns and set(
        collect_rows(deduplicated_df)
    ) <= set(collect_rows(input_df))
    assert collect_rows(deduplicated_df, "doc_id") == [
        row[:1] for row in reference_exact_duplicates(CORPUS) if row[3]
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates.find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_same_rows(
        queries.exact_copies(spark, data_dir),
        connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table(),
    )
