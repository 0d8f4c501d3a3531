"""A Jaccard similarity self-join on word n-grams using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a string of MinHash digits. A tree's sorted labels form an implicit prefix
trie, in which texts under the same node are adjacent. For each text, the prefix that must match is shortened
until the target recall is reached. The texts under a node are filtered by their full signatures, and only
the remaining candidates are fetched and compared exactly.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    to_binary_array,
    flat_bytes,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_batches,
    tokenize_words,
)
from legwork.llm.close_codes import close_groups, compute_hamming_radius
from legwork.llm.corpus import (
    filter_kept_rows,
    select_keyed_texts,
    limit_text_batches,
    skew_join,
    numbered,
    get_column_type,
)
from legwork.llm.links import BLOCK_ITEMS, group_sizes, link_duplicates
from legwork.operators.joins import balanced_join
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import shuffle_partitions

_DIGIT = np.dtype(">u2")
_SHINGLES_PER_PRODUCT = 4096
_CODE_BITS_PER_DIGIT = 4


@dataclass(frozen=True)
class LshForest:
    """Configuration of the MinHash LSH forest.

    Two texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`.

    `target_recall` is the fraction of texts for which *all* links should be found, even if every link is
    exactly at the threshold. The more near-duplicates a text has, the shorter its prefixes become.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    depth: int = 8
    target_recall: float = 0.9999
    block_items: int = BLOCK_ITEMS

    def miss_chance(self, prefix: int) -> float:
        """Return the probability that two texts at the threshold do not share `prefix` digits in any tree."""
        return (1 - self.threshold**prefix) ** self.trees

    def code_radius(self, miss_probability: float) -> int:
        """Return the Hamming radius that codes of two texts at the threshold exceed with at most `miss_probability`."""
        bits = _CODE_BITS_PER_DIGIT
        distance_pmf = (
            (1 - self.threshold)
            * np.array([math.comb(bits, flipped) for flipped in range(bits + 1)])
            / 2**bits
        )
        distance_pmf[0] += self.threshold
        return compute_hamming_radius(
            distance_pmf, self.trees * self.depth, miss_probability
        )


def _shingle_words(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the shingles as one array per word position, and the number of shingles in each text.

    A non-empty text with fewer than `width` words yields a single zero-padded shingle.
    """
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    padded_starts = lengths_to_offsets(counts + width)
    padded = np.zeros(padded_starts[-1], values.dtype)
    padded[concat_ranges(padded_starts[:-1], counts)] = values
    shingle_starts = concat_ranges(padded_starts[:-1], shingle_counts)
    return (
        padded[shingle_starts + position] for position in range(width)
    ), shingle_counts


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Compute each text's digest (null if it has no words), its labels in all trees, and a b-bit MinHash `code`."""
    multipliers = (
        mix64(np.arange(1, forest.trees * forest.depth + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for batch in split_batches(batches):
        words, word_counts = tokenize_words(batch["text"])
        columns, counts = _shingle_words(
            hash_strings(words), word_counts, forest.shingle_words
        )
        shingles = np.zeros(counts.sum(), np.uint64)
        for column in columns:
            shingles = mix64(shingles + column)
        shingles, starts = (
            shingles.astype(np.uint32),
            lengths_to_offsets(counts)[:-1][counts > 0],
        )
        digits = np.zeros((len(counts), len(multipliers)), _DIGIT)
        digits[counts > 0] = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        mixed = mix64(digits + multipliers.astype(np.uint64)).astype(np.uint8)[
            :, :, None
        ]
        bits = np.unpackbits(mixed, axis=2, count=_CODE_BITS_PER_DIGIT).reshape(
            len(digits), -1
        )
        data, offsets = flat_bytes(batch["text"])
        digests = [
            hashlib.sha256(text).digest() for text in np.split(data, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "key": batch["document"],
                "digest": pa.array(digests, pa.binary(), mask=counts == 0),
                "n_bytes": np.diff(offsets),
                "labels": to_binary_array(digits),
                "code": to_binary_array(
                    np.packbits(
                        np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1
                    )
                ),
            }
        )


def _overlaps(
    set_ids: np.ndarray,
    elements: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the intersection size of each `left` set with each different `right` set.

    The input must be sorted by element.
    """
    frequencies = np.diff(run_starts(elements), append=len(elements))
    set_ids = set_ids[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    offsets = lengths_to_offsets(frequencies)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(frequencies), _SHINGLES_PER_PRODUCT):
        chunk = frequencies[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((count, len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _verify_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, forest: LshForest
) -> np.ndarray:
    """Check exact Jaccard similarity against the threshold, comparing shingles by their words rather than hashes."""
    words, word_counts = tokenize_words(texts)
    columns, counts = _shingle_words(
        words.indices.to_numpy() + 1, word_counts, forest.shingle_words
    )
    shingles = (
        to_binary_array(np.stack(list(columns), axis=1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    pairs = np.sort(
        shingles.astype(np.int64) * len(texts)
        + np.repeat(np.arange(len(texts)), counts)
    )
    shingles, text_ids = np.divmod(pairs[run_starts(pairs)], len(texts))
    sizes = np.bincount(text_ids, minlength=len(texts))
    intersections = _overlaps(text_ids, shingles, left, right, len(texts))
    return (
        intersections / (sizes[left, None] + sizes[right] - intersections)
        >= forest.threshold
    )


def _filter_shared_prefixes(
    batches: Iterator[pa.RecordBatch], depth: int, min_prefix: int
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted labels that share at least `min_prefix` digits with an adjacent label.

    Adds the length of the longest common prefix as `matched`.
    """
    for batch in batches:
        digits = flat_bytes(batch["label"])[0].view(_DIGIT).reshape(-1, 1 + depth)
        lcp = (
            np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1) - 1
        )
        # The first and last labels have a neighbour outside this batch, so assume it is a full match.
        matched = np.maximum(np.append(depth, lcp), np.append(lcp, depth))
        yield batch.append_column("matched", pa.array(matched)).filter(
            matched >= min_prefix
        )


def _build_tries(items: DataFrame, forest: LshForest, min_prefix: int) -> DataFrame:
    """Return `label, node, matched` in trie order.

    Each label starts with its tree index, and a skewed trie node spans several partitions.
    """
    width = forest.depth * _DIGIT.itemsize
    tree_digit = f"unhex(lpad(hex(tree), {2 * _DIGIT.itemsize}, '0'))"
    labels = items.selectExpr(
        "node", "labels", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    ).selectExpr(
        f"concat({tree_digit}, substring(labels, tree * {width} + 1, {width})) AS label",
        "node",
    )
    partitioned = labels.repartitionByRange(
        shuffle_partitions(items.sparkSession), "label", "node"
    )
    return materialize(
        partitioned.sortWithinPartitions("label").mapInArrow(
            lambda batches: _filter_shared_prefixes(batches, forest.depth, min_prefix),
            "label binary, node long, matched long",
        )
    )


def _label_prefix(prefix: int | str) -> str:
    """Return a SQL expression for the trie node that contains `label` at depth `prefix`."""
    return f"substring(label, 1, (1 + {prefix}) * {_DIGIT.itemsize})"


def _assign_prefix_buckets(tries: DataFrame) -> DataFrame:
    """Return `bucket, node`, bucketing each label by its trie node at depth `prefix` and skipping singletons."""
    return tries.filter("matched >= prefix").selectExpr(
        f"xxhash64({_label_prefix('prefix')}) AS bucket", "node"
    )


def _topmost_nodes(tries: DataFrame, prefixes: list[int]) -> DataFrame:
    """Return the `bucket` of each trie node selected by a label's `prefix`, unless an ancestor is also selected."""
    nodes = (
        tries.filter("matched >= prefix")
        .selectExpr("prefix", f"{_label_prefix('prefix')} AS label")
        .distinct()
    )
    for prefix in sorted(prefixes)[:-1]:
        nodes = materialize(nodes)
        ancestors = nodes.filter(f"prefix = {prefix}").selectExpr("label AS ancestor")
        nodes = nodes.join(
            ancestors,
            F.expr(f"prefix > {prefix} AND {_label_prefix(prefix)} = ancestor"),
            "left_anti",
        )
    return materialize(nodes.selectExpr("xxhash64(label) AS bucket"))


def _find_candidates(
    items: DataFrame, forest: LshForest
) -> tuple[int, DataFrame, DataFrame]:
    """Return the shortest prefix any text needs for the target recall, the candidate groups, and their sizes.

    All texts are first matched at the longest prefix that suffices for a single near-duplicate. At that prefix, a
    linked pair collides in each tree with probability at least `threshold ** prefix`. A text's match count therefore
    bounds how many near-duplicates it can have, and hence miss. Only texts with too many are matched again at
    shorter prefixes, so a large cluster adds no cost for other texts.
    """
    count = max(items.count(), 1)
    max_miss_rate = 1 - forest.target_recall
    prefixes = [
        prefix
        for prefix in range(forest.depth, 0, -1)
        if forest.miss_chance(prefix) <= max_miss_rate
    ]
    min_prefix = next(
        (
            prefix
            for prefix in prefixes
            if forest.miss_chance(prefix) * count <= max_miss_rate
        ),
        None,
    )
    if min_prefix is None:
        raise ValueError("the forest has too few trees for this threshold and recall")
    tries = _build_tries(items, forest, min_prefix)
    max_prefix = prefixes[0]

    def filter_by_hamming(entries: DataFrame) -> DataFrame:
        with_codes = materialize(entries.join(items.select("node", "code"), "node"))
        return close_groups(with_codes, forest.code_radius(max_miss_rate / count))

    candidates = filter_by_hamming(
        _assign_prefix_buckets(tries.withColumn("prefix", F.lit(max_prefix)))
    )
    groups = group_sizes(candidates)
    max_neighbours = F.sum(F.col("times") * (F.col("size") - 1)) / (
        forest.trees * forest.threshold**max_prefix
    )
    valid_prefixes = (
        F.when(max_neighbours * forest.miss_chance(prefix) <= max_miss_rate, prefix)
        for prefix in prefixes
    )
    required_prefix = F.greatest(*valid_prefixes, F.lit(min_prefix)).alias("prefix")
    to_rematch = materialize(
        skew_join(candidates, groups, "group")
        .groupBy("node")
        .agg(required_prefix)
        .filter(f"prefix < {max_prefix}")
    )
    if not (shorter_prefixes := to_rematch.agg(F.collect_set("prefix")).first()[0]):
        return max_prefix, candidates.drop("times"), groups
    target_buckets = _topmost_nodes(tries.join(to_rematch, "node"), shorter_prefixes)
    ancestor_entries = _assign_prefix_buckets(
        tries.withColumn("prefix", F.explode(F.lit(shorter_prefixes)))
    )
    combined = candidates.join(to_rematch, "node", "left_anti").unionByName(
        filter_by_hamming(balanced_join(ancestor_entries, target_buckets, ["bucket"]))
    )
    candidates = materialize(combined.select("group", "node").distinct())
    return min(shorter_prefixes), candidates, group_sizes(candidates)


def _build_signature_index(
    documents: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its digest, and one item with its signature per distinct text."""
    limit_text_batches(documents.sparkSession)
    texts = select_keyed_texts(documents)
    schema = f"key {get_column_type(texts, 'document')}, digest binary, n_bytes long, labels binary, code binary"
    members = numbered(
        texts.mapInArrow(lambda batches: _compute_signatures(batches, forest), schema),
        "row",
    )
    items = (
        members.filter("digest IS NOT NULL")
        .groupBy("digest", "n_bytes", "labels", "code")
        .agg(F.count("*").alias("size"), F.min(F.struct("key", "row")).alias("first"))
    )
    return members.select("key", "row", "digest"), numbered(items, "node")


def _link_similar_texts(documents: DataFrame, forest: LshForest) -> DataFrame:
    members, items = _build_signature_index(documents, forest)
    _, candidates, groups = _find_candidates(items, forest)

    def fetch_texts(requested: DataFrame) -> DataFrame:
        texts = select_keyed_texts(documents).toDF("key", "content")
        return (
            texts.join(requested, "key")
            .select("node", "content")
            .dropDuplicates(["node"])
        )

    return link_duplicates(
        members,
        items,
        candidates,
        groups,
        fetch_texts,
        partial(_verify_jaccard, forest=forest),
        forest.block_items,
    )


def join_similar(documents: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Cluster near-duplicate texts and return `doc_id, class_id, n_links, kept` for every row.

    The full text is lower-cased and split into words on whitespace, and a text shorter than a shingle
    counts as one shingle. `n_links` counts the other rows that meet the similarity threshold, including
    exact copies and duplicate rows. `class_id` is the smallest `doc_id` in the connected component, null
    only if all its ids are null, and exactly one row per component is `kept`. Null, empty and blank texts
    are never linked. Other columns are ignored, and empty input returns no rows.
    """
    return _link_similar_texts(documents, forest).selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "n_links", "kept"
    )


def drop_similar(documents: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Drop near-duplicates, returning the rows that `join_similar` marks as `kept`, unchanged."""
    return filter_kept_rows(
        documents,
        _link_similar_texts(documents, forest).selectExpr("key AS document", "kept"),
    )
