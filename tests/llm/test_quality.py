import numpy as np
from pyspark.sql import functions as F

from legwork.llm import quality, queries
from legwork.llm.corpus import deterministic_rand
from legwork.llm.linear import Ftrl
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.llm.dense import to_dense, fit_dense_ftrl
from tests.support import collect_rows


def make_labels_df(spark, pairs: list[tuple]):
    return spark.createDataFrame(pairs, "doc_id long, quality int").selectExpr(
        "*", "'x' AS label", "'x' AS text"
    )


def test_co_training_generalizes_content_view_to_unlabelled_vocabulary(spark):
    def make_page(n: int, lang: str) -> tuple:
        # Synthetic low-quality pages are uppercase, end in exclamation marks and share one source.
        text = generate_text(n, 60, lang)
        return (
            (n, text, None, "books")
            if n % 2
            else (n, text.upper() + "!" * 30, None, "ads")
        )

    labelled = [make_page(n, "aa" if n % 2 else "bb") for n in range(200)]
    unlabelled = [make_page(n, "cc" if n % 2 else "dd") for n in range(200, 600)]
    docs_df = documents(spark, labelled + unlabelled)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])

    def compute_confident_accuracy(exchanges: int) -> float:
        scored_df = quality.score(docs_df, labels_df, exchanges=exchanges)
        scores = collect_rows(
            scored_df.filter("label IS NULL"), "doc_id", "content_score"
        )
        return np.mean([abs(score - n % 2) < 0.2 for n, score in scores])

    assert compute_confident_accuracy(0) <= 0.5 and compute_confident_accuracy(2) > 0.98


def test_predicts_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = quality.score(
        queries.read_table(spark, data_dir, "documents"),
        labels_df.filter("doc_id % 3 != 0"),
        250,
    )
    labels, kept = np.array(
        collect_rows(
            scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"),
            "quality",
            "kept",
        )
    ).T
    assert kept[labels == 1].mean() > 0.97 and kept[labels == 0].mean() < 0.2


def test_handles_edge_case_rows_and_labels(spark):
    votes = [
        (9000, 0),
        (9001, None),
        (9002, 0),
        (9002, 1),
        (9004, 1),
        (9004, 1),
        (9004, 0),
        (None, 1),
    ]
    labels_df = make_labels_df(spark, votes)
    scored_df = quality.score(
        documents(spark, make_edge_case_rows()), labels_df, exchanges=1
    )
    assert collect_rows(scored_df, "doc_id", "label") == sort_rows(
        (row[0], {9000: 0, 9004: 1}.get(row[0])) for row in make_edge_case_rows()
    )
    assert all(
        0 <= score <= 1 and kept == (score >= 0.5)
        for score, kept in collect_rows(scored_df, "score", "kept")
    )
    assert scored_df.filter("doc_id = 9004").distinct().count() == 1


def test_scores_are_neutral_without_labels(spark):
    assert collect_rows(
        quality.score(documents(spark, [(1, "text")]), make_labels_df(spark, []))
    ) == [(1, None, 0.5, 0.5, 0.5, True)]
    assert (
        quality.score(documents(spark, []), make_labels_df(spark, [(1, 1)])).count()
        == 0
    )


def test_query_scores_every_document(spark, data_dir, stored_documents):
    assert collect_rows(queries.quality_scores(spark, data_dir), "doc_id") == [
        (row["doc_id"],) for row in stored_documents
    ]


def fit_reference_platt(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    inputs = np.column_stack([logits, np.ones(len(labels))])
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    weights = prior = np.append(np.full(logits.shape[1], 1 / logits.shape[1]), 0)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(len(prior))
        weights = (
            weights
            - np.linalg.solve(hessian, inputs.T @ (probs - targets) + weights - prior)
            / 4
        )
    return weights


def test_scores_match_dense_co_training_reference(spark):
    # Synthetic low-quality documents are in a different language and mostly share one source.
    sources = ["books" if n % 2 or n % 10 == 0 else "ads" for n in range(64)]
    corpus = [
        (n, generate_text(n, 40, "aa" if n % 2 else "bb"), "aa", source)
        for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, corpus)
    hashed_cols = (F.xxhash64(column).alias(column) for column in ("source", "lang"))
    pages = (
        docs_df.select("doc_id", "text", *hashed_cols)
        .orderBy(deterministic_rand("doc_id", "text"))
        .toArrow()
        .combine_chunks()
    )
    views = [
        to_dense(view(*pages.to_batches()).unit_rows())
        for view in (quality._content_view, quality._page_view)
    ]
    views = [
        view[:, view.any(axis=0)].astype(np.float16).astype(float) for view in views
    ]
    ids = pages["doc_id"].to_numpy()
    labelled_idx = np.flatnonzero(ids < 40)
    labels = ids % 2
    holdout_idx = labelled_idx[3::4]
    train_idx = np.delete(labelled_idx, np.s_[3::4])

    def compute_calibrated_logits(
        view: np.ndarray, pseudo_idx: np.ndarray, pseudo_labels: np.ndarray
    ) -> np.ndarray:
        features = view[np.append(train_idx, pseudo_idx)]
        targets = np.append(labels[train_idx], pseudo_labels)
        margins = view @ np.diff(fit_dense_ftrl(features, targets, 2, Ftrl()), axis=0).T
        slope, intercept = fit_reference_platt(
            margins[holdout_idx], labels[holdout_idx]
        )
        return slope * margins[:, 0] + intercept

    logits = [
        compute_calibrated_logits(view, train_idx[:0], labels[:0]) for view in views
    ]
    for _ in range(2):
        confident_idx = [
            np.flatnonzero((ids >= 40) & (np.abs(teacher_logits) >= np.log(4)))
            for teacher_logits in logits
        ]
        assert 0 < min(map(len, confident_idx)) < 24
        logits = [
            compute_calibrated_logits(
                views[student],
                confident_idx[1 - student],
                logits[1 - student][confident_idx[1 - student]] > 0,
            )
            for student in (0, 1)
        ]
    stacked_logits = np.column_stack(logits)
    *weights, intercept = fit_reference_platt(
        stacked_logits[holdout_idx], labels[holdout_idx]
    )
    expected = 1 / (
        1
        + np.exp(
            -np.column_stack([stacked_logits, stacked_logits @ weights + intercept])
        )
    )
    scored_df = quality.score(
        docs_df,
        make_labels_df(spark, [(n, n % 2) for n in range(40)]),
        exchanges=2,
        confidence=0.8,
    )
    actual = np.array(
        collect_rows(scored_df, "doc_id", "content_score", "page_score", "score")
    )
    np.testing.assert_allclose(actual[ids, 1:], expected, atol=1e-3)
