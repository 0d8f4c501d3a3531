"""Turn raw documents into packed training sequences: language ID, exact and near deduplication, mixing, packing.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the last
return a subset of their input rows unchanged, preserving extra columns. Empty input gives empty output.
Every stage processes texts without truncation, and accepts duplicate rows and nulls in any column.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.llm import exact_duplicates, language, mixing, queries, similar_texts
from legwork.runtime.scratch import materialize_with_cleanup
from legwork.runtime.sizing import repartition_if_small


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents; drop texts that are null, lack letters or are ambiguous."""
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id. Null is treated as empty."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return similar_texts.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality text and dominant sources and languages. Never upsample, as that would undo deduplication.

    Null sources form their own group, null texts have no tokens, and duplicate rows are kept or dropped together.
    """
    classifier = queries.train_domain_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return mixing.mix(
        docs, classifier, domain_ceilings=queries.DOMAIN_CEILINGS, max_rate=1
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. A null or empty text yields only its end-of-document token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = repartition_if_small(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
