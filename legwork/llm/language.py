"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    row_slices,
    split_batches,
)
from legwork.llm.corpus import limit_text_batches, deterministic_rand, text_or_empty
from legwork.llm.linear import FEATURE_BITS, FEATURES, Ftrl, SparseRows, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
_WINDOW = 2**20
_LETTER = r"\p{L}"
_CALIBRATION_EVERY = 4
_TEMPERATURES = np.geomspace(0.05, 20, 121)


def _hash_ngrams(
    joined_text: str, offsets: np.ndarray, window_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram that starts in one window. `offsets` delimits the texts."""
    code_points = np.frombuffer(
        joined_text[
            window_start : window_start + _WINDOW + MAX_NGRAM_LENGTH - 1
        ].encode("utf-32-le"),
        np.uint32,
    )
    lengths = np.diff(offsets.clip(window_start, window_start + len(code_points)))
    text_indices = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    rows = []
    columns = []
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[char_offset:]
        ) * 0x9E3779B1
        in_bounds = text_indices[char_offset:] == text_indices[: len(hashes)]
        in_bounds[_WINDOW:] = False
        rows.append(text_indices[char_offset:][in_bounds])
        columns.append((hashes >> 32 - FEATURE_BITS).astype(np.uint16)[in_bounds])
    return np.concatenate(rows), np.concatenate(columns)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each full text, lowercased and padded with a space at both ends.

    Counting uses overlapping windows, so a very long text needs little memory beyond the text itself.
    """
    lowercased = pc.utf8_lower(texts)
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 2)
    joined_text = f" {'  '.join(lowercased.to_pylist())} "
    windows = (
        _hash_ngrams(joined_text, offsets, window_start)
        for window_start in range(0, offsets[-1], _WINDOW)
    )
    return SparseRows.count_in_parts(windows, len(texts))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of `weights` per language. `log_priors` corrects for class-balanced sampling."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    log_priors: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            logits = (
                _count_ngrams(texts.filter(has_letter))
                .unit_rows(self.idf)
                .times(self.weights)
            )
            probabilities = softmax(logits / self.temperature + self.log_priors)
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def _inverse_document_frequencies(examples: DataFrame, count: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES, np.int64)
        for batch in split_batches(batches):
            doc_counts += np.bincount(
                _count_ngrams(batch["text"]).columns, minlength=FEATURES
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_document_frequencies, "gram long, texts long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.bincount(
        totals["gram"].to_numpy(), totals["texts"].to_numpy(), FEATURES
    )
    return (1 + np.log((1 + count) / (1 + frequencies))).astype(np.float32)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy. Label smoothing avoids overfitting a small calibration set."""
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (
                targets * np.log(softmax(logits / temperature) + 1e-300)
            ).sum(),
        )
    )


def _with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "grams", _count_ngrams(batch["text"]).to_arrow()
        )


def _fit(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, classes: int, trainer: Ftrl
) -> Iterator[pa.RecordBatch]:
    """Fit and calibrate the model from the full sample, and yield one `weights, temperature` row per class."""
    sample = pa.Table.from_batches(batches)
    labels = sample["label"].to_numpy()
    is_holdout = np.zeros(len(sample), bool)
    for label in range(classes):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True

    def get_features(indices: np.ndarray) -> SparseRows:
        return SparseRows.picked(sample["grams"], indices).unit_rows(idf)

    train_indices = np.flatnonzero(~is_holdout)
    weights = trainer.fit(
        lambda indices: get_features(train_indices[indices]),
        labels[train_indices],
        classes,
    )
    holdout_batches = np.array_split(
        np.flatnonzero(is_holdout), is_holdout.sum() // trainer.batch_rows + 1
    )
    temperature = _fit_temperature(
        np.vstack(
            [get_features(indices).times(weights) for indices in holdout_batches]
        ),
        labels[is_holdout],
    )
    yield pa.record_batch(
        {"weights": to_binary_array(weights), "temperature": [temperature] * classes}
    )


def train(
    documents: DataFrame,
    max_examples: int = 12_000,
    trainer: Ftrl = Ftrl(),
    max_languages: int = 512,
) -> LanguageModel:
    """Train a classifier on the labels in `lang`. Rows with a null `lang` or no letters in their text are ignored.

    Document frequencies are computed over all examples, including duplicates. The weights are fitted
    on at most `max_examples` full texts, with an equal quota per language; a quarter of those are
    held out to calibrate the temperature. A model trained on no examples always predicts `und`.

    Each language takes 1 MiB during fitting and 256 KiB per task afterwards, so more than
    `max_languages` languages raises a `ValueError`.
    """
    limit_text_batches(documents.sparkSession)
    examples = documents.select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        deterministic_rand("doc_id", text_or_empty()).alias("lot"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"there are more than max_languages = {max_languages} languages"
        )
    if not counts:
        return LanguageModel(
            [], np.ones(FEATURES), np.zeros((0, FEATURES)), 1.0, np.zeros(0)
        )
    idf = _inverse_document_frequencies(examples, sum(counts.values()))

    sample_fractions = np.minimum(
        1, max_examples / len(counts) / np.array(list(counts.values()))
    )
    quotas = pa.table(
        {
            "lang": list(counts),
            "label": np.arange(len(counts)),
            "share": sample_fractions,
        }
    )
    sampled_examples = (
        examples.join(
            F.broadcast(documents.sparkSession.createDataFrame(quotas)), "lang"
        )
        .filter("lot < share")
        .selectExpr("label", "lot / share AS lot", "text")
    )
    sample = (
        sampled_examples.mapInArrow(
            _with_ngrams, "label long, lot double, grams binary"
        )
        .orderBy("lot")
        .limit(max_examples)
    )
    fit = partial(_fit, idf=idf, classes=len(counts), trainer=trainer)
    model_rows = (
        sample.coalesce(1)
        .mapInArrow(fit, "weights binary, temperature double")
        .collect()
    )
    if not model_rows:
        raise ValueError("max_examples is too small to draw any example")
    weights = np.stack([np.frombuffer(row.weights, np.float32) for row in model_rows])
    return LanguageModel(
        list(counts), idf, weights, model_rows[0].temperature, -np.log(sample_fractions)
    )


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[row_slice]) for row_slice in row_slices(texts)]
        )

    return predict(text_or_empty())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, lang_pred, score` from the full text of every row, including duplicates and rows with a null id.

    `score` is the calibrated probability that `lang_pred` is correct. Ties go to the first language in
    alphabetical order. Text that is null, empty or has no letters gets `und` with score 0. Other
    columns are ignored, and empty input gives an empty result.
    """
    limit_text_batches(documents.sparkSession)
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all the model's languages) with at least `min_score`.

    A model trained on no examples can't rule out any language, so by default it keeps every text containing a letter.
    """
    if not model.languages and languages is None:
        return documents.filter(text_or_empty().rlike(_LETTER))
    limit_text_batches(documents.sparkSession)
    predictions = documents.select(
        F.struct("*").alias("row"), _predict_language(model).alias("found")
    )
    is_target_language = F.col("found.lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.filter(
        is_target_language & (F.col("found.score") >= min_score)
    ).select("row.*")
