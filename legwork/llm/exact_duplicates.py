"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame operations.

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to a
bucket. Overflowing buckets are split, doubling the directory when its depth is insufficient.
Each task owns a range of buckets. It compares texts with the same key byte for byte, chains hash
collisions, and writes its range of the index to shared storage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.corpus import filter_kept_rows, select_keyed_texts, skew_join, numbered
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, shuffle_partitions

MAX_DEPTH = 20
_ENTRY_BYTES = 64
_BUCKETS_PER_PARTITION = 4
_NUM_SALTS = 16

# Matches every run of ASCII whitespace except single spaces, which need no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index, materialized as three tables in shared storage.

    `fingerprints`: `document, row, key, sha256, n_bytes` for each input row.
    `directory`: `slot, bucket, local_depth` for each `depth`-bit key prefix.
    `entries`: `bucket, key, chain_place, size, first, text` for each distinct text. `first` is the row
    to keep. `text` is stored only for keys with hash collisions, and is null otherwise.
    """

    depth: int
    fingerprints: DataFrame
    directory: DataFrame
    entries: DataFrame


def _normalise_whitespace() -> Column:
    return F.regexp_replace("text", _IRREGULAR_SPACE, " ")


def _leading_bits(num_bits: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - num_bits)
        if num_bits
        else F.lit(0).cast("long")
    )


def _build_directory(key_stats: DataFrame, bucket_bytes: int) -> tuple[int, DataFrame]:
    """Return the directory's global depth and slots. A bucket is identified by its first slot.

    The loads of all possible buckets are aggregated at once, so doubling needs no extra pass over the
    keys. A bucket with a single key can't be split, and no bucket is split beyond `MAX_DEPTH` bits.
    """
    spark = key_stats.sparkSession
    total_load = key_stats.agg(F.sum("load")).first()[0] or 0
    capacity = min(
        bucket_bytes, total_load // (_BUCKETS_PER_PARTITION * shuffle_partitions(spark))
    )
    overflowing = materialize(
        key_stats.groupBy(_leading_bits(MAX_DEPTH).alias("finest"))
        .agg(F.sum("load").alias("load"), F.count("*").alias("keys"))
        .selectExpr("*", f"explode(sequence(0, {MAX_DEPTH - 1})) AS level")
        .groupBy("level", F.expr(f"shiftright(finest, {MAX_DEPTH} - level) AS prefix"))
        .agg(
            F.sum("load").alias("load"),
            F.sum("keys").alias("keys"),
            F.max("load").alias("heaviest"),
        )
        .filter(f"load - heaviest > {capacity} OR load > {bucket_bytes} AND keys > 1")
        .select("level", "prefix")
    )
    depth = overflowing.agg(F.max("level") + 1).first()[0] or 0
    children = overflowing.selectExpr(
        "level + 1 AS level", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    root = spark.range(1).selectExpr("0 AS level", "id AS prefix")
    buckets = root.union(children).join(overflowing, ["level", "prefix"], "left_anti")
    slots = buckets.selectExpr(
        f"shiftleft(prefix, {depth} - level) AS bucket",
        f"shiftleft(1L, {depth} - level) AS width",
        "level",
    ).selectExpr(
        "explode(sequence(bucket, bucket + width - 1)) AS slot",
        "bucket",
        "level AS local_depth",
    )
    return depth, materialize(slots)


def _build_candidate_entries(
    documents: DataFrame, fingerprints: DataFrame, key_stats: DataFrame
) -> DataFrame:
    """Build the `key, text, size, first` rows to shuffle to the tasks that own the buckets.

    A key with a single row needs no comparison, so its text is omitted. Duplicates are pre-aggregated
    by salt, so a task receives each text at most `_NUM_SALTS` times, however often it occurs.
    """
    duplicate_candidates = materialize(
        skew_join(
            fingerprints.select("key", "document", "row"),
            key_stats.filter("size > 1").select("key", "size"),
            "key",
        )
        .groupBy("document", "key")
        .agg(F.min("row").alias("row"))
    )
    with_texts = (
        select_keyed_texts(documents)
        .join(broadcast_if_small(duplicate_candidates), "document")
        .groupBy(
            "key",
            F.pmod(F.xxhash64("document"), F.lit(_NUM_SALTS)).alias("lane"),
            _normalise_whitespace().alias("text"),
        )
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("document", "row")).alias("first"),
        )
        .drop("lane")
    )
    return with_texts.unionByName(
        key_stats.filter("size = 1").drop("load"), allowMissingColumns=True
    )


def build_index(
    documents: DataFrame, bucket_bytes: int = 64 * 2**20, key_bits: int = 64
) -> HashIndex:
    """Index the normalised texts. Neither `bucket_bytes` nor `key_bits` affects which texts count as duplicates."""
    unused_bits = 64 - key_bits
    fingerprints = numbered(
        select_keyed_texts(documents)
        .withColumn("text", _normalise_whitespace())
        .select(
            "document",
            F.shiftleft(
                F.shiftright(F.xxhash64("text"), unused_bits), unused_bits
            ).alias("key"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.octet_length("text").alias("n_bytes"),
        ),
        "row",
    )
    key_stats = materialize(
        fingerprints.groupBy("key").agg(
            F.count("*").alias("size"),
            F.min(F.struct("document", "row")).alias("first"),
            F.expr(
                f"{_ENTRY_BYTES} + if(count(*) > 1, max(n_bytes) * least(count(*), {_NUM_SALTS}), 0) AS load"
            ),
        )
    )
    depth, directory = _build_directory(key_stats, bucket_bytes)
    num_partitions = shuffle_partitions(documents.sparkSession)
    chain_window = Window.partitionBy("owner", "bucket", "key")
    entries = (
        _build_candidate_entries(documents, fingerprints, key_stats)
        .withColumn("slot", _leading_bits(depth))
        .join(F.broadcast(directory), "slot")
        .withColumn(
            "owner", F.shiftright(F.col("bucket") * num_partitions, depth).cast("int")
        )
        .repartitionById(num_partitions, "owner")
        .groupBy("owner", "bucket", "key", "text")
        .agg(F.sum("size").alias("size"), F.min("first").alias("first"))
        .select(
            "bucket",
            "key",
            F.row_number().over(chain_window.orderBy("text")).alias("chain_place"),
            "size",
            "first",
            F.when(F.count("*").over(chain_window) > 1, F.col("text")).alias("text"),
        )
    )
    return HashIndex(depth, fingerprints, directory, materialize(entries))


def _match_index_entries(documents: DataFrame, index: HashIndex) -> DataFrame:
    """Join each row to its index entry, resolving hash collisions by comparing the normalised text."""
    matched = skew_join(
        index.fingerprints,
        index.entries.filter("text IS NULL").select("key", "size", "first"),
        "key",
    )
    if not (collision_entries := index.entries.filter("text IS NOT NULL")).isEmpty():
        collision_keys = broadcast_if_small(
            collision_entries.filter("chain_place = 1").select("key")
        )
        unresolved = materialize(index.fingerprints.join(collision_keys, "key"))
        resolved = (
            select_keyed_texts(documents)
            .join(broadcast_if_small(unresolved), "document", "left_semi")
            .select("document", _normalise_whitespace().alias("text"))
            .distinct()
            .join(collision_entries, "text")
        )
        matched = matched.unionByName(
            unresolved.join(resolved.select("document", "size", "first"), "document")
        )
    return matched.withColumn("kept", F.col("row") == F.col("first.row"))


def find_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, sha256` for every row. `sha256` is the digest of the normalised text.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    Null text is treated as empty. Each group keeps the row with the smallest `doc_id`, nulls last.
    Identical rows are all counted, and exactly one row per group is `kept`. Other columns are
    ignored regardless of name, and empty input gives an empty result.
    """
    return _match_index_entries(
        documents, build_index(documents, **index_options)
    ).selectExpr(
        "document.doc_id",
        "first.document.doc_id AS keep_id",
        "size AS group_size",
        "kept",
        "sha256",
    )


def drop_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    return filter_kept_rows(
        documents,
        _match_index_entries(documents, build_index(documents, **index_options)),
    )
