import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legwork.llm import language, queries
from legwork.llm.corpus import deterministic_rand
from legwork.llm.linear import FEATURES, Ftrl, softmax
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.dense import to_dense, fit_dense_ftrl
from tests.support import collect_rows

LANGS = sorted(SYLLABLES)


def make_labelled_rows(doc_ids: range, max_words: int) -> list[tuple]:
    return [
        (n, generate_text(n, 1 + n % max_words, LANGS[n % 4]), LANGS[n % 4])
        for n in doc_ids
    ]


def test_scores_are_calibrated_on_short_unseen_texts(spark):
    model = language.train(
        documents(spark, make_labelled_rows(range(6000), 3)), max_examples=2000
    )
    predictions = collect_rows(
        language.identify(
            documents(spark, make_labelled_rows(range(6000, 9000), 3)), model
        )
    )
    correct, scores = np.array(
        [(lang == LANGS[n % 4], score) for n, lang, score in predictions]
    ).T
    assert correct.mean() > 0.95 and abs(correct.mean() - scores.mean()) < 0.015
    assert correct[scores < 0.8].mean() < 0.8 and correct[scores > 0.99].mean() > 0.99


def test_l1_penalty_makes_model_sparse(spark):
    train_df = documents(spark, make_labelled_rows(range(400), 31))
    dense_nnz, sparse_nnz = (
        np.count_nonzero(language.train(train_df, trainer=Ftrl(l1=l1)).weights)
        for l1 in (0, 0.5)
    )
    assert 0 < sparse_nnz < dense_nnz / 2


def test_edge_case_rows_are_classified_using_full_text(spark):
    mixed_language_text = (
        generate_text(0, 300, "bb") + " " + generate_text(0, 30_000, "cc")
    )
    corpus = [
        *make_edge_case_rows(),
        (1, "12 + 34 = ?", "bb"),
        (2, mixed_language_text),
    ]
    input_df = documents(spark, corpus)
    model = language.train(
        input_df.union(documents(spark, make_labelled_rows(range(100, 500), 31)))
    )
    expected = [
        (row[0], "aa" if row[1] and row[1].strip() else "und") for row in corpus[:-2]
    ] + [(1, "und"), (2, "cc")]
    predictions_df = language.identify(input_df, model)
    assert collect_rows(predictions_df, "doc_id", "lang_pred") == sort_rows(expected)
    assert all(
        (score == 0) == (lang == "und") and score <= 1
        for _, lang, score in collect_rows(predictions_df)
    )
    assert collect_rows(
        language.filter_by_language(input_df, model, languages=["cc"])
    ) == collect_rows(input_df.filter("doc_id = 2"))
    assert language.filter_by_language(input_df, model).count() == sum(
        lang != "und" for _, lang in expected
    )


def test_predicts_undetermined_without_labelled_examples(spark):
    model = language.train(documents(spark, [(1, "no tag")]))
    assert collect_rows(
        language.identify(documents(spark, [(1, "no tag")]), model)
    ) == [(1, "und", 0.0)]
    assert language.identify(documents(spark, []), model).count() == 0


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    input_df = documents(
        spark, [(1, "no tag"), (2, "12 34"), (3, None), (4, "без метки")]
    )
    model = language.train(input_df)
    assert collect_rows(language.filter_by_language(input_df, model)) == collect_rows(
        input_df.filter("doc_id IN (1, 4)")
    )
    assert language.filter_by_language(input_df, model, languages=["aa"]).count() == 0


def test_query_predicts_held_out_documents_without_label_leakage(
    spark, data_dir, stored_documents, tmp_path
):
    actual = collect_rows(queries.languages(spark, data_dir))
    assert [row[1] for row in actual] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in stored_documents
    ]
    assert (
        np.mean(
            [
                row[2] == doc["lang"]
                for row, doc in zip(actual, stored_documents)
                if row[1]
            ]
        )
        > 0.97
    )
    corrupted_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)")
    queries.read_table(spark, data_dir, "documents").withColumn(
        "lang", corrupted_label
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(queries.languages(spark, str(tmp_path))) == actual


def gram_counts_one_by_one(text: str) -> np.ndarray:
    padded = f" {text.lower()} "
    counts = np.zeros(FEATURES)
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + language.MAX_NGRAM_LENGTH]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 16] += 1
    return counts


@pytest.mark.parametrize("window", [1, 7, 2**20])
def test_windowed_ngram_counts_match_reference(monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW", window)
    texts = ["", "Ab", generate_text(1, 40, "dd"), "😀" * 9]
    log_tf = to_dense(language._count_ngrams(pa.array(texts)))
    np.testing.assert_allclose(
        (log_tf > 0) * np.exp(log_tf - 1),
        list(map(gram_counts_one_by_one, texts)),
        rtol=1e-5,
    )


def test_ngram_counting_peak_memory_is_under_four_times_text_size():
    text = pa.array(["many words " * 3_000_000])
    tracemalloc.start()
    language._count_ngrams(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * text.nbytes


def test_model_matches_dense_reference(spark):
    corpus = make_labelled_rows(range(40), 5)
    unseen = make_labelled_rows(range(40, 70), 3)
    train_df = documents(spark, corpus)
    shuffled_rows = [
        corpus[n]
        for _, n in collect_rows(
            train_df.select(deterministic_rand("doc_id", "text"), "doc_id")
        )
    ]
    counts = np.array(
        [gram_counts_one_by_one(row[1]) for row in shuffled_rows + unseen]
    )
    counts = counts[:, counts.any(axis=0)]
    features = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * (1 + np.log(41 / (1 + (counts[:40] > 0).sum(axis=0))))
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    labels = np.array([LANGS.index(row[2]) for row in shuffled_rows])
    is_held_out = np.array(
        [(labels[: n + 1] == label).sum() % 4 == 0 for n, label in enumerate(labels)]
    )
    logits = (
        features
        @ fit_dense_ftrl(features[:40][~is_held_out], labels[~is_held_out], 4, Ftrl()).T
    )
    targets = (np.eye(4)[labels[is_held_out]] * is_held_out.sum() + 0.25) / (
        is_held_out.sum() + 1
    )
    held_out_logits = logits[:40][is_held_out]
    temperature = max(
        np.geomspace(0.05, 20, 121),
        key=lambda t: (targets * np.log(softmax(held_out_logits / t))).sum(),
    )
    probabilities = softmax(logits[40:] / temperature)
    expected = [
        (n, LANGS[p.argmax()], pytest.approx(p.max(), abs=2e-3))
        for n, p in enumerate(probabilities, 40)
    ]
    assert (
        collect_rows(
            language.identify(documents(spark, unseen), language.train(train_df))
        )
        == expected
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    input_df = documents(spark, [(1, "same", "bb"), (2, "same", "aa")])
    assert collect_rows(language.identify(input_df, language.train(input_df))) == [
        (1, "aa", 0.5),
        (2, "aa", 0.5),
    ]
    with pytest.raises(ValueError, match="max_languages"):
        language.train(input_df, max_languages=1)
