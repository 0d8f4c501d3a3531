"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import (
    byte_pairs,
    exact_duplicates,
    language,
    mixing,
    packing,
    personal_data,
    quality,
    ranked_search,
    repeats,
    similar_texts,
    similar_vectors,
    tokens,
    whitening,
)
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_if_small

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
PASSAGE_WORDS = 51
LOW_QUALITY = "low_quality"
DOMAIN_CEILINGS = {LOW_QUALITY: 0.02}
LATTICE_STEPS = 64
LATTICE_ORIGIN = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95) and connected component."""
    return similar_vectors.link_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    tokenizer = tokens.load_tokenizer("word_bpe_49k.json")
    chunks = tokens.token_pieces(documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(checksummed_chunks, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, returning one row per chunk."""
    return packing_manifest(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality by co-training on `labels` and the unlabelled documents."""
    return quality.score(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame
) -> mixing.DomainClassifier:
    """Train on labelled documents, with one domain per language for high-quality text and one for all low-quality text."""
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    labelled = documents.select("doc_id", "text", "lang").join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    return mixing.train_classifier(labelled.withColumn("domain", domain))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that cap low-quality text at 2% and upweight rare languages and sources."""
    documents = _read_documents(spark, data_dir)
    classifier = train_domain_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    return mixing.fit_rates(documents, classifier, domain_ceilings=DOMAIN_CEILINGS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    counts = tokens.count_tokens(
        _read_documents(spark, data_dir), tokens.load_tokenizer("byte_bpe_50k.json")
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return personal_data.find_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_rule_spans, personal_data.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    duplicates = exact_duplicates.find_exact_duplicates(
        _read_documents(spark, data_dir)
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 400+ bytes, hash the rest, and count its words in repeats of 51+ words."""
    return repeats.remove_repeats(
        _read_documents(spark, data_dir), min_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "repeated_words AS n_repeated_words",
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\p{Z}]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster, using Jaccard similarity >= 0.8 on five-word shingles."""
    return similar_texts.join_similar(_read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify(
        documents, language.train(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id, point`: vectors quantised to integers and padded to equal length. Drop any that overflow 64 bits."""
    in_range = F.forall(
        "embedding", lambda x: F.abs(x.cast("double")) < 2.0**62 / LATTICE_STEPS
    )
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(in_range)
    dimension = valid_embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    quantised = F.transform(
        "embedding",
        lambda x: F.floor(LATTICE_STEPS * x.cast("double")) + LATTICE_ORIGIN,
    )
    padding = F.array_repeat(
        F.lit(LATTICE_ORIGIN).cast("long"), dimension - F.size("embedding")
    )
    return valid_embeddings.select(
        "vec_id", F.concat(quantised, padding).alias("point")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding and whiten it along the top 16 principal components of the distinct points.

    `deviation` is a point's exact squared distance from their mean, times n^2, or null on 64-bit overflow.
    """
    points = materialize(
        _quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    distinct_points = materialize(points.select("point").distinct())
    model = whitening.fit(distinct_points, column="point")
    count = F.lit(distinct_points.count()).cast("long")
    axis_totals = (
        distinct_points.select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in sorted(axis_totals)]).cast("array<long>")
    offsets = F.zip_with(
        "point", sums, lambda x, total: F.try_subtract(F.try_multiply(count, x), total)
    )
    deviation = F.aggregate(
        offsets,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    variance_ratios = F.lit(
        [variance / model.total_variance for variance in model.variances.tolist()]
    ).cast("array<double>")
    return (
        points.select(
            "vec_id",
            deviation.alias("deviation"),
            whitening.whitened("point", model).alias("coordinates"),
        )
        .select(
            "vec_id", "deviation", F.posexplode("coordinates").alias("axis", "whitened")
        )
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            F.get(variance_ratios, "axis").alias("explained"),
            F.lit(whitening.identity_error(distinct_points, model, "point")).alias(
                "identity_error"
            ),
        )
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded bytes."""
    ranks = byte_pairs.load_ranks("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.decode(
        byte_pairs.encode(_read_documents(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {byte_pairs.TOKEN_ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), impacts AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * documents // sum(tf) OVER () AS norm
    FROM (SELECT *, count(DISTINCT doc_id) OVER () AS documents FROM postings)
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN impacts USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for each benchmark item as candidates for contamination checks."""
    index = ranked_search.build_index(_read_documents(spark, data_dir))
    matches = ranked_search.search(index, read_table(spark, data_dir, "benchmark"))
    return matches.withColumn("doc_id", F.col("doc_id").cast("long"))
