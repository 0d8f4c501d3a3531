"""Ranked lexical search with BM25, using integer arithmetic so that scores and ties are reproducible.

The corpus is indexed once into document-partitioned shards of bounded size, which keeps posting lists
short even for the most frequent terms. Queries run against the shards in blocks: each shard finds its
top-k documents per query with `interval_search`, and the results are merged into a global top-k.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    SLICE_ROWS,
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    encode_varints,
    run_starts,
    split_batches,
    decode_varints,
    rebatch_by_group,
)
from legwork.llm.corpus import (
    limit_text_batches,
    skew_join,
    numbered,
    get_column_type,
    text_or_empty,
)
from legwork.llm.interval_search import POSITION_BITS, RangeMaxima
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import fits_broadcast, repartition_across_tasks

# A term is a run of ASCII alphanumeric or non-ASCII bytes. All other bytes are mapped to zero.
_TERM_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    value if value in _TERM_BYTES else 0 for value in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90


@dataclass(frozen=True)
class Index:
    """An inverted index. `documents` counts texts with at least one term, and `terms` counts all term occurrences.

    `lists` has one row per `shard` and `term`, with the posting list's `size`, the varint-encoded `gaps`
    between shard-local document positions, and the varint-encoded term frequencies in `counts`. Each shard
    also has a metadata row with a null term, holding its ascending `doc_ids`, the document lengths in `counts`,
    and their sum in `total`.
    """

    lists: DataFrame
    documents: int
    terms: int

    @classmethod
    def of(cls, posting_lists: DataFrame) -> "Index":
        """Create an index from a stored table, such as the `lists` of an earlier run."""
        totals = (
            posting_lists.filter("term IS NULL")
            .agg(F.sum("size"), F.sum("total"))
            .first()
        )
        return cls(posting_lists, *(total or 0 for total in totals))


def _count_terms(texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return `row, term, count` for each distinct term of each text, and each text's length in terms."""
    data, offsets = flat_bytes(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = case_folded > 0
    after_boundary = np.append(True, ~in_term)
    after_boundary[offsets] = True
    is_start = in_term & after_boundary[:-1]
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    terms = to_binary_array(
        case_folded[in_term], np.flatnonzero(np.append(is_start[in_term], True))
    ).dictionary_encode()
    pairs, counts = np.unique(
        np.repeat(np.arange(len(texts)), lengths) << 32 | terms.indices,
        return_counts=True,
    )
    distinct_terms = pa.DictionaryArray.from_arrays(
        pairs.astype(np.int32), terms.dictionary
    )
    return (
        pa.record_batch({"row": pairs >> 32, "term": distinct_terms, "count": counts}),
        lengths,
    )


def _build_shard(
    shard_id: int, doc_ids: pa.Array, lengths: np.ndarray, postings: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the `Index.lists` rows for one shard, skipping documents without terms."""
    doc_order = pc.sort_indices(doc_ids).to_numpy()
    doc_order = doc_order[lengths[doc_order] > 0]
    row_to_position = np.zeros(len(lengths), np.int64)
    row_to_position[doc_order] = np.arange(len(doc_order))
    terms = postings["term"].unify_dictionaries().combine_chunks()
    keys = (
        terms.indices.to_numpy().astype(np.int64) << POSITION_BITS
        | row_to_position[postings["row"].to_numpy()]
    )
    term_order = np.argsort(keys)
    term_ids, positions = np.divmod(keys[term_order], 2**POSITION_BITS)
    starts = run_starts(term_ids)
    offsets = np.append(starts, len(positions))
    gaps = np.diff(positions, prepend=0)
    gaps[starts] = positions[starts]
    metadata = pa.record_batch(
        {
            "shard": [shard_id],
            "term": pa.nulls(1, pa.binary()),
            "size": [len(doc_order)],
            "gaps": pa.nulls(1, pa.binary()),
            "counts": encode_varints(lengths[doc_order], np.array([0, len(doc_order)])),
            "total": [lengths.sum()],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(doc_order)], doc_ids.take(doc_order)
            ),
        }
    )
    posting_columns = [
        np.full(len(starts), shard_id),
        terms.dictionary.take(term_ids[starts]),
        np.diff(offsets),
        encode_varints(gaps, offsets),
        encode_varints(postings["count"].to_numpy()[term_order], offsets),
        *(pa.nulls(len(starts), metadata[name].type) for name in ("total", "doc_ids")),
    ]
    yield metadata
    yield pa.record_batch(posting_columns, metadata.schema)


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    shard_id, doc_ids, lengths, postings = None, [], [], []

    def flush_shard() -> Iterator[pa.RecordBatch]:
        if sum(map(len, postings)):
            yield from _build_shard(
                shard_id,
                pa.concat_arrays(doc_ids),
                np.hstack(lengths),
                pa.Table.from_batches(postings),
            )

    for batch in split_batches(batches):
        if not doc_ids:
            shard_id = batch["row"][0].as_py()
        term_counts, batch_doc_lengths = _count_terms(batch["text"])
        postings.append(
            term_counts.set_column(
                0, "row", pc.add(term_counts["row"], sum(map(len, doc_ids)))
            )
        )
        doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
        lengths.append(batch_doc_lengths)
        if (
            sum(map(len, postings)) >= shard_postings
            or sum(map(len, doc_ids)) + SLICE_ROWS >= 2**POSITION_BITS
        ):
            yield from flush_shard()
            doc_ids, lengths, postings = [], [], []
    yield from flush_shard()


def build_index(documents: DataFrame, shard_postings: int = 2**20) -> Index:
    """Build a full-text inverted index without a shuffle. Shards are flushed soon after `shard_postings` postings.

    Terms are runs of ASCII alphanumeric or non-ASCII characters, with only A to Z lowercased. Texts
    without terms, including null and empty ones, are excluded from corpus statistics and search results.
    Duplicate rows and rows with a null id are indexed as separate documents. Other columns are ignored.
    """
    limit_text_batches(documents.sparkSession)
    texts = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_ids_field = f"doc_ids array<{get_column_type(texts, 'doc_id')}>"
    schema = f"shard long, term binary, size long, gaps binary, counts binary, total long, {doc_ids_field}"
    return Index.of(
        materialize(
            texts.mapInArrow(
                partial(_build_shards, shard_postings=shard_postings), schema
            )
        )
    )


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms, _ = _count_terms(batch["text"])
        yield pa.record_batch(
            {
                "query": batch["query"].take(terms["row"]),
                "term": terms["term"].dictionary_decode(),
            }
        )


def _build_range_maxima(
    shard: pa.RecordBatch, documents: int, terms: int, scoring: Bm25
) -> RangeMaxima:
    """Build range-maximum tables from a shard's metadata row followed by its posting lists, each with a `weight`."""
    postings = shard[1:]
    # Use Python integers because the product may overflow 64 bits in a large corpus.
    lengths = decode_varints(shard["counts"][:1])[0].astype(object)
    norms = (
        100 - scoring.b_percent + scoring.b_percent * lengths * documents // terms
    ).astype(np.int64)
    (gaps, offsets), counts = decode_varints(postings["gaps"]), decode_varints(
        postings["counts"]
    )[0].astype(np.int64)
    sizes = np.diff(offsets)
    prefix_sums = lengths_to_offsets(gaps)
    positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes)
    saturated_tf = (
        10**9 * counts // (1000 * counts + scoring.k1_tenths * norms[positions])
    )
    return RangeMaxima(
        sizes,
        positions,
        np.repeat(postings["weight"].to_numpy(), sizes) * saturated_tf,
        len(lengths),
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], top: int, **corpus
) -> Iterator[pa.RecordBatch]:
    """Yield `query, doc_id, score`. A query's top scores in a task's earlier shards set its pruning threshold."""
    block, top_scores = None, {}
    for batch, offsets in rebatch_by_group(batches, "block", "shard"):
        for shard in (
            batch[start:end]
            for start, end in zip(offsets, offsets[1:])
            if end - start > 1
        ):
            if block != shard["block"][0]:
                block = shard["block"][0]
                top_scores = defaultdict(lambda: np.ones(top, np.int64))
            range_maxima = _build_range_maxima(shard, **corpus)
            term_queries = shard["queries"][1:]
            queries = term_queries.flatten().to_numpy()
            list_ids = np.repeat(
                np.arange(len(term_queries)), term_queries.value_lengths()
            )
            query_order = np.argsort(queries, kind="stable")
            starts = run_starts(queries[query_order])
            hits = []
            for query, query_list_ids in zip(
                queries[query_order][starts].tolist(),
                np.split(list_ids[query_order], starts[1:]),
            ):
                positions, scores = range_maxima.best(
                    query_list_ids, top, floor=top_scores[query][0]
                )
                top_scores[query] = np.sort(np.append(top_scores[query], scores))[-top:]
                hits.append(
                    np.stack([np.full(len(positions), query), positions, scores])
                )
            queries, positions, scores = np.hstack(hits)
            doc_ids = shard["doc_ids"][0].values.take(positions)
            yield pa.record_batch(
                {"query": queries, "doc_id": doc_ids, "score": scores}
            )


def search(
    index: Index,
    items: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 2**16,
) -> DataFrame:
    """Return `item_id, rank, doc_id, score` for the `top` positive-scoring documents per `item_id, text` row.

    Given N documents of total length L, a term with document frequency df has weight
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm m = 100 - b + floor(bnN / L).
    Each distinct query term with term frequency tf adds w * floor(10^9 tf / (1000 tf + k1 m)) to the
    document's score. The result is exact.

    Ranks start at 1. Ties are broken by ascending `doc_id`, nulls last. Every row of `items` is a separate
    query, including duplicates and rows with a null id. A query returns no rows if none of its terms are
    indexed or the index is empty. Queries run against the shards in blocks of about `block_terms` terms.
    """
    if top < 1:
        raise ValueError("at least one document must be asked for")
    queries = numbered(items.select("item_id", text_or_empty().alias("text")), "query")
    query_terms = materialize(
        queries.select("query", "text").mapInArrow(
            _extract_query_terms, "query long, term binary"
        )
    )
    num_blocks = math.ceil(query_terms.count() / block_terms) or 1
    can_broadcast = fits_broadcast(query_terms)

    doc_frequencies = (
        index.lists.join(F.broadcast(query_terms), "term", "left_semi")
        if can_broadcast
        else index.lists
    )
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.sum("size") + 1))
    )
    weights = doc_frequencies.groupBy("term").agg(
        idf.alias("weight"), F.count("*").alias("size")
    )
    grouped_terms = query_terms.groupBy(
        "term", F.pmod(F.xxhash64("query"), F.lit(num_blocks)).alias("block")
    )
    weighted_terms = materialize(
        grouped_terms.agg(F.collect_list("query").alias("queries")).join(
            weights, "term"
        )
    )

    postings = index.lists.select("shard", "term", "gaps", "counts")
    postings = (
        postings.join(F.broadcast(weighted_terms), "term")
        if can_broadcast
        else skew_join(postings, weighted_terms, "term")
    )
    metadata = index.lists.filter("term IS NULL").selectExpr(
        "shard",
        "counts",
        "doc_ids",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    search_partition = partial(
        _search_shards,
        top=top,
        documents=index.documents,
        terms=index.terms,
        scoring=scoring,
    )
    hits = (
        repartition_across_tasks(
            metadata.unionByName(
                postings.drop("term", "size"), allowMissingColumns=True
            ),
            "block",
            "shard",
        )
        .sortWithinPartitions("block", "shard", F.asc_nulls_first("weight"))
        .mapInArrow(
            search_partition,
            f"query long, doc_id {get_column_type(metadata, 'doc_ids')[len('array<') : -1]}, score long",
        )
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )
    return ranked.join(queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
