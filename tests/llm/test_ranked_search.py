import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from legwork.llm import queries, ranked_search
from legwork.llm.interval_search import RangeMaxima
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(
    corpus: list[tuple], query_rows: list[tuple], top: int, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_terms = [(row[0], Counter(terms(row[1]))) for row in corpus if terms(row[1])]
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    results = []
    for item_id, text in query_rows:
        query_terms, scores = set(terms(text)), []
        for doc_id, tf in doc_terms:
            norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in query_terms & tf.keys()
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        results += [
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(sorted(scores)[:top], 1)
        ]
    return sort_rows(results)


def items(spark, query_rows: list[tuple]):
    return spark.createDataFrame(query_rows, "item_id long, text string").withColumn(
        "query", F.lit("mine")
    )


def make_random_posting_lists(
    rng: np.random.Generator, n_docs: int, impacts: list[int]
) -> tuple[RangeMaxima, np.ndarray]:
    dense = rng.choice(impacts, (8, n_docs)) * (
        rng.random((8, n_docs)) < rng.random((8, 1))
    )
    dense[:, rng.integers(n_docs)] = impacts[-1]
    term_idx, doc_idx = np.nonzero(dense)
    return (
        RangeMaxima(np.bincount(term_idx), doc_idx, dense[term_idx, doc_idx], n_docs),
        dense,
    )


@pytest.mark.parametrize(
    "impacts",
    [[1], [1, 2, 3], list(range(1, 10**11, 10**8))],
    ids=["equal", "ties", "large"],
)
def test_shard_search_matches_exhaustive_scoring(impacts):
    rng = np.random.default_rng(1)
    for n_docs in [1, 2, 3, 9, 64, 65, 500] * 6:
        range_maxima, dense = make_random_posting_lists(rng, n_docs, impacts)
        term_idx, top = np.sort(
            rng.choice(8, rng.integers(1, 9), replace=False)
        ), rng.integers(1, 12)
        scores = dense[term_idx].sum(axis=0)
        min_score = max(1, rng.choice([0, rng.choice(scores)]))
        expected = [
            i
            for i in np.argsort(-scores, kind="stable")[:top]
            if scores[i] >= min_score
        ]
        doc_idx, actual_scores = range_maxima.best(term_idx, top, min_score)
        assert (
            doc_idx.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_upper_bounds_prune_most_documents():
    rng, n_docs = np.random.default_rng(2), 20_000
    rare_term_docs = np.sort(rng.choice(n_docs, 30, replace=False))
    doc_idx = np.append(np.arange(n_docs), rare_term_docs)
    impacts = np.append(rng.integers(1, 100, n_docs), np.full(30, 5000))
    range_maxima = RangeMaxima(np.array([n_docs, 30]), doc_idx, impacts, n_docs)
    assert (
        set(range_maxima.best(np.array([0, 1]), 10)[0]) <= set(rare_term_docs)
        and range_maxima.scored < 100
    )


def test_skips_scoring_most_duplicate_documents():
    range_maxima = RangeMaxima(
        np.array([50_000]), np.arange(50_000), np.full(50_000, 7), 50_000
    )
    assert (
        range_maxima.best(np.array([0]), 10)[0].tolist() == list(range(10))
        and range_maxima.scored < 300
    )


@pytest.mark.parametrize("large", [False, True])
def test_search_matches_brute_force_bm25(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    corpus = [
        (n, generate_text(n, 3 + n % 70, "aabbdd"[n % 3 * 2 :][:2])) for n in range(400)
    ]
    corpus += [(900 - n, "One COPY, of_many") for n in range(60)] + [
        (950, "ÉCOLE école\x7f1\xa02 ..."),
        (951, "?!"),
    ]
    corpus += make_edge_case_rows()
    query_rows = [(n, generate_text(f"query {n}", 1 + n)) for n in range(20)]
    query_rows += [
        (30, "copy copy OF"),
        (30, "copy copy OF"),
        (31, "École 1\xa02"),
        (32, None),
        (33, ""),
        (34, "unknown"),
    ]
    query_rows += [
        (None, generate_text("repeated", 120)),
        (35, generate_text("long", 20_000)),
        (35, generate_text(5, 4, "dd")),
    ]
    index = ranked_search.build_index(
        documents(spark, corpus), shard_postings=500 if large else 2**20
    )
    result_df = ranked_search.search(
        index, items(spark, query_rows), top=7, block_terms=1000 if large else 2**16
    )
    assert collect_rows(result_df) == brute_force_bm25(corpus, query_rows, 7)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result_df))


def test_persisted_index_supports_custom_bm25_parameters(spark, tmp_path):
    corpus = [(n, generate_text(n, 5 + n)) for n in range(50)]
    query_rows = [(1, generate_text("query", 9))]
    ranked_search.build_index(documents(spark, corpus)).lists.write.parquet(
        str(tmp_path / "index")
    )
    index = ranked_search.Index.of(spark.read.parquet(str(tmp_path / "index")))
    result_df = ranked_search.search(
        index, items(spark, query_rows), top=100, scoring=ranked_search.Bm25(12, 75)
    )
    assert collect_rows(result_df) == brute_force_bm25(
        corpus, query_rows, 100, k1=12, b=75
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    corpus = [(n, "same") for n in range(70_000)] + [(70_000, "same other")]
    index = ranked_search.build_index(documents(spark, corpus, partitions=1))
    result_df = ranked_search.search(
        index, items(spark, [(1, "same"), (2, "other same")])
    )
    assert collect_rows(result_df, "item_id", "rank", "doc_id") == [(2, 1, 70_000)]


def test_empty_documents_or_items_return_no_rows(spark):
    empty_index, populated_index = (
        ranked_search.build_index(documents(spark, corpus))
        for corpus in ([], [(1, "a")])
    )
    assert (
        collect_rows(ranked_search.search(empty_index, items(spark, [(1, "a")]))) == []
    )
    assert collect_rows(ranked_search.search(populated_index, items(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir, plain):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    assert_same_rows(
        queries.benchmark_matches(spark, data_dir),
        plain.query(queries.BENCHMARK_MATCHES_SQL, **tables),
    )
