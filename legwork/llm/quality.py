"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses bag-of-words features. The other uses only page metadata: source, language,
size and layout. In each round both score all unlabelled documents, and each is retrained on the
other's high-confidence pseudo-labels. Their calibrated outputs are then combined into one score.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    flat_bytes,
    hash_strings,
    row_slices,
    mix64,
    split_batches,
    tokenize_words,
)
from legwork.llm.corpus import (
    collect_bounded_sample,
    limit_text_batches,
    deterministic_rand,
    get_column_type,
    text_or_empty,
)
from legwork.llm.linear import Ftrl, SparseRows
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small

VIEWS = ("content", "page")
_CALIBRATION_EVERY = 4

# Byte classes whose relative frequencies are used as layout features.
_BYTE_KINDS = (b"\n", b" \t", b".?", b",;:", b"!", b"#$%&*+<=>@^_|~", b"0123456789")


def _layout_features(texts: pa.Array) -> np.ndarray:
    """Compute each page's size, compression ratio, uppercase ratio and byte class ratios."""
    data, offsets = flat_bytes(texts)
    pages = np.split(data, offsets[1:-1])
    sizes = np.diff(offsets) + 1
    byte_counts = np.stack([np.bincount(page, minlength=256) for page in pages])
    byte_ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / sizes
        for byte_class in _BYTE_KINDS
    ]
    compressed_sizes = np.array([len(zlib.compress(page, 1)) for page in pages])
    uppercase_ratios = pc.count_substring_regex(texts, r"\p{Lu}").to_numpy() / (
        pc.utf8_length(texts).to_numpy() + 1
    )
    return np.column_stack(
        [sizes, compressed_sizes / sizes, uppercase_ratios, *byte_ratios]
    )


def _page_view(batch: pa.RecordBatch) -> SparseRows:
    """Build hashed features from the source, the language, and a coarse and a fine bucket of each layout metric."""
    log_layout = np.log2(_layout_features(batch["text"]) + 2**-9)
    values = np.column_stack(
        [
            batch["source"],
            batch["lang"],
            np.floor(log_layout / 2).astype(np.int64),
            np.floor(log_layout * 2).astype(np.int64),
        ]
    )
    feature_hashes = mix64(
        mix64(values.view(np.uint64)) + np.arange(values.shape[1], dtype=np.uint64)
    )
    return SparseRows.count(
        np.repeat(np.arange(len(values)), values.shape[1]),
        feature_hashes.ravel(),
        len(values),
    )


def _content_view(batch: pa.RecordBatch) -> SparseRows:
    words, counts = tokenize_words(batch["text"])
    return SparseRows.count(
        np.repeat(np.arange(len(counts)), counts), hash_strings(words), len(counts)
    )


def _with_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        content, page = (
            view(batch).unit_rows().to_arrow() for view in (_content_view, _page_view)
        )
        yield batch.select(["doc_id", "lot"]).append_column(
            "content", content
        ).append_column("page", page)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: a slope per column of `logits`, then an intercept. With no labels, the fit averages the logits."""
    inputs = np.column_stack([logits, np.ones(len(labels))])
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    prior = np.append(np.full(logits.shape[1], 1 / logits.shape[1]), 0)
    # Using an upper bound on the Hessian converges more slowly than Newton's method, but never overshoots.
    inverse_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(len(prior)))
    params = prior.copy()
    for _ in range(500):
        params -= inverse_hessian_bound @ (
            inputs.T @ (_sigmoid(inputs @ params) - targets) + params - prior
        )
    return params


@dataclass(frozen=True)
class _Classifier:
    weights: np.ndarray
    intercept: float

    @staticmethod
    def fit(
        view: str, examples: pa.Table, calibration_set: pa.Table, trainer: Ftrl
    ) -> "_Classifier":
        neg_weights, pos_weights = trainer.fit(
            partial(SparseRows.picked, examples[view]), examples["label"].to_numpy(), 2
        )
        margins = _Classifier(pos_weights - neg_weights, 0.0).logits(
            calibration_set[view]
        )
        slope, intercept = _calibrate(
            margins[:, None], calibration_set["label"].to_numpy()
        )
        return _Classifier((pos_weights - neg_weights) * float(slope), intercept)

    def logits(self, features: pa.Array) -> np.ndarray:
        return (
            SparseRows.from_arrow(features).times(self.weights[None])[:, 0]
            + self.intercept
        )

    def column(self, view: str) -> Column:
        @F.arrow_udf("double")
        def predict_logits(features: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.logits(features[rows]) for rows in row_slices(features)]
                )
            )

        return predict_logits(view)


def _sigmoid_column(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    teacher_prob: Column,
    student_view: str,
    confidence: float,
    quotas: list[int],
) -> pa.Table:
    """Sample about `quotas[label]` high-confidence teacher predictions per label, with their `student_view` features."""
    pseudo_label = F.when(teacher_prob >= confidence, 1).when(
        teacher_prob <= 1 - confidence, 0
    )
    predictions = materialize(
        unlabelled.select("lot", pseudo_label.alias("label"))
    ).filter("label IS NOT NULL")
    counts = dict(predictions.groupBy("label").count().collect())
    fractions = F.array(
        *(F.lit(quota / counts.get(label, 1)) for label, quota in enumerate(quotas))
    )
    sampled = (
        predictions.filter(F.col("lot") < fractions[F.col("label")])
        .orderBy("lot")
        .limit(sum(quotas))
        .distinct()
    )
    return collect_bounded_sample(
        unlabelled.select("lot", student_view).join(F.broadcast(sampled), "lot"),
        sum(quotas),
    )


def _co_train(
    train_set: pa.Table,
    calibration_set: pa.Table,
    unlabelled: DataFrame,
    sample_sizes: list[int],
    confidence: float,
    trainer: Ftrl,
) -> dict[str, _Classifier]:
    """Train one classifier per view. Pseudo-labels are resampled every round, so early errors can be corrected."""
    positive_rate = (train_set["label"].to_numpy().sum() + 1) / (len(train_set) + 2)
    classifiers = {
        view: _Classifier.fit(view, train_set, calibration_set, trainer)
        for view in VIEWS
    }
    for sample_size in sample_sizes:
        quotas = [
            round(sample_size * (1 - positive_rate)),
            round(sample_size * positive_rate),
        ]
        probabilities = {
            view: _sigmoid_column(classifier.column(view))
            for view, classifier in classifiers.items()
        }
        for teacher, student in (VIEWS, VIEWS[::-1]):
            pseudo_labelled = _sample_pseudo_labels(
                unlabelled, probabilities[teacher], student, confidence, quotas
            )
            train_tables = [
                table.select([student, "label"])
                for table in (train_set, pseudo_labelled)
            ]
            examples = pa.concat_tables(train_tables, promote_options="default")
            classifiers[student] = _Classifier.fit(
                student, examples, calibration_set, trainer
            )
    return classifiers


def score(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    exchanges: int = 3,
    labels_per_exchange: int = 1_500,
    confidence: float = 0.9,
    min_score: float = 0.5,
    trainer: Ftrl = Ftrl(),
) -> DataFrame:
    """Return `doc_id, label, content_score, page_score, score, kept` for every row of `documents`.

    `documents` must also have `source` and `lang`, where null is its own category. `labels` has
    `doc_id` and `quality` (0 or 1). Multiple labels for one id are resolved by majority vote; a tie, a null
    label or a null id leaves the document unlabelled. At most `max_labelled` labelled rows are collected,
    with a quarter held out for calibration. In each of the `exchanges` co-training rounds, each view gets up to
    `labels_per_exchange` more pseudo-labels that meet the `confidence` threshold.

    Scores are probabilities of high quality, and `kept` is `score >= min_score`. Texts are not truncated, null
    text is treated as empty, and duplicate rows get the same score. With no labels, every score is 0.5. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    limit_text_batches(documents.sparkSession)
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("vote"))
        .filter("vote != 0.5")
    )
    majority_labels = materialize(
        votes.selectExpr("doc_id", "int(vote > 0.5) AS label")
    )
    pages = documents.select(
        "doc_id",
        deterministic_rand("doc_id", text_or_empty()).alias("lot"),
        text_or_empty().alias("text"),
        *(F.xxhash64(column).alias(column) for column in ("source", "lang")),
    )
    features = pages.mapInArrow(
        _with_views,
        f"doc_id {get_column_type(pages, 'doc_id')}, lot double, content binary, page binary",
    )
    features = materialize(
        features.join(broadcast_if_small(majority_labels), "doc_id", "left")
    )

    labelled = features.filter("label IS NOT NULL")
    sample = collect_bounded_sample(
        labelled.filter(F.col("lot") < max_labelled / max(labelled.count(), 1)),
        max_labelled,
    )
    is_held_out = np.arange(1, len(sample) + 1) % _CALIBRATION_EVERY == 0
    train_set = sample.filter(~is_held_out)
    calibration_set = sample.filter(is_held_out)
    sample_sizes = [
        labels_per_exchange * (i + 1) for i in range(exchanges if len(train_set) else 0)
    ]
    classifiers = _co_train(
        train_set,
        calibration_set,
        features.filter("label IS NULL"),
        sample_sizes,
        confidence,
        trainer,
    )

    calibration_logits = np.column_stack(
        [classifiers[view].logits(calibration_set[view]) for view in VIEWS]
    )
    content_weight, page_weight, intercept = _calibrate(
        calibration_logits, calibration_set["label"].to_numpy()
    ).tolist()
    logits = features.select(
        "doc_id",
        "label",
        *(classifiers[view].column(view).alias(view) for view in VIEWS),
    )
    return logits.select(
        "doc_id",
        "label",
        *(_sigmoid_column(F.col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid_column(
            content_weight * F.col("content") + page_weight * F.col("page") + intercept
        ).alias("score"),
    ).withColumn("kept", F.col("score") >= min_score)
