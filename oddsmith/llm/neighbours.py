"""Cosine nearest-neighbour search using one-bit quantisation, with error bounds to select candidates for reranking.

The index is split into *pages*, with codes and vectors stored separately. A search scans the codes twice:

1. The top estimates give each query a few seed candidates. Their k-th best exact score is its threshold (``bar``).
2. Every vector whose upper bound reaches the threshold is shortlisted.

Only the codes are replicated per query block. After each scan, queries and their shortlists are cogrouped with the
vector pages, so an indexed vector is shuffled twice regardless of query count, and candidates are never exploded
into rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    desc,
    explode,
    isnull,
    length,
    lit,
    nvl,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from oddsmith.llm.bit_codes import MAX_CHUNK_ELEMENTS, Quantiser
from oddsmith.llm.frames import get_shuffle_partitions
from oddsmith.runtime import collect_bounded, materialize

MAX_CENTROID_COMPONENTS = 1_000_000
# Estimates are single precision, so allow this much rounding error when comparing them with a threshold.
ROUNDING_TOLERANCE = 1e-5

_ID, _PLACE = np.dtype("<i8"), np.dtype("<u2")
_PAGE_SCHEMA = "page long, dimensions long, ids binary, copies binary, codes binary, vectors binary"
_SHORTLIST_SCHEMA = (
    "query_id long, page long, shortlist binary, size long, promise float"
)
_SCORE_SCHEMA = "query_id long, vec_id long, score double"

PageProcessor = Callable[[dict, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Index:
    """Quantised ``codes`` and original ``vectors`` for ``size`` valid rows, each stored as one row per ``page``.

    A page is keyed by the first of its ascending ``ids``. For each vector, ``copies`` counts the identical vectors
    that precede it in the page.
    """

    codes: DataFrame
    vectors: DataFrame
    size: int
    quantiser: Quantiser


def _l2_norm(vector: Column) -> Column:
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    has_valid_norm = _l2_norm(col("embedding")).between(
        float(np.finfo(float).tiny), float(np.finfo(float).max)
    )
    return vectors.select(col("vec_id").cast("long"), embedding).filter(
        col("vec_id").isNotNull() & has_valid_norm
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    return materialize(
        deduplicated.withColumn("dimensions", F.size("embedding").cast("long"))
    )


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(batch.num_rows, -1)


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    with_norms = vectors.withColumn("norm", explode(array(_l2_norm(col("embedding")))))
    components = with_norms.select("dimensions", "norm", posexplode("embedding"))
    means = components.groupBy("dimensions", "pos").agg(
        F.round(avg(col("col") / col("norm")), 6)
    )
    centroids = defaultdict(list)
    for dimensions, _, mean in sorted(
        collect_bounded(means, MAX_CENTROID_COMPONENTS, "centroid components")
    ):
        centroids[dimensions].append(mean)
    return {dimensions: np.array(means) for dimensions, means in centroids.items()}


def _encode_page(batch: pa.RecordBatch, quantiser: Quantiser) -> pa.RecordBatch:
    ids = batch["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(batch)
    counters = defaultdict(count)
    duplicate_ranks = np.array(
        [next(counters[vector.tobytes()]) for vector in vectors], _PLACE
    )
    arrays = {
        "ids": ids,
        "copies": duplicate_ranks,
        "codes": quantiser.encode(vectors),
        "vectors": vectors,
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.record_batch(
        {"page": ids[:1], "dimensions": [vectors.shape[1]], **packed}
    )


def build_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 0, page_bytes: int = 4 << 20
) -> Index:
    """Index ``vec_id`` and ``embedding`` rows using one bit per dimension, and at least ``min_bits`` per vector.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep their greatest vector. Other columns are ignored. Rows are partitioned by id into pages with
    at most ``page_bytes`` of vectors, so identical vectors do not cause skew.
    """
    valid_vectors = _deduplicate_by_id(vectors)
    quantiser = Quantiser(_compute_centroids(valid_vectors), min_bits, seed)

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in pc.unique(batch["dimensions"]):
                rows = batch.filter(pc.equal(batch["dimensions"], dimensions)).sort_by(
                    "vec_id"
                )
                page_size = min(
                    max(page_bytes // _to_embedding_matrix(rows)[0].nbytes, 1),
                    np.iinfo(_PLACE).max,
                )
                yield from (
                    _encode_page(rows.slice(start, page_size), quantiser)
                    for start in range(0, rows.num_rows, page_size)
                )

    pages = materialize(valid_vectors.mapInArrow(build_pages, _PAGE_SCHEMA))
    return Index(
        materialize(pages.drop("vectors")),
        pages.select("page", "ids", "vectors"),
        valid_vectors.count(),
        quantiser,
    )


def _pack_shortlist(chosen: np.ndarray) -> bytes:
    """Encode a page's selection mask as a bitmap or a list of positions, whichever is smaller (bitmap on ties)."""
    return min(
        np.packbits(chosen).tobytes(),
        np.flatnonzero(chosen).astype(_PLACE).tobytes(),
        key=len,
    )


def _unpack_shortlist(shortlist: bytes, page_size: int) -> np.ndarray:
    if 8 * len(shortlist) >= page_size:
        return np.flatnonzero(np.unpackbits(np.frombuffer(shortlist, np.uint8)))
    return np.frombuffer(shortlist, _PLACE)


def _cogroup_with_pages(
    pages: DataFrame, requests: DataFrame, process_page: PageProcessor, schema: str
) -> DataFrame:
    """Cogroup by ``cell`` and process all requests against each page. Tasks buffer pages and stream requests."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_cell, buffered_pages = None, []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            is_page = batch["held"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = (
                np.flatnonzero(
                    (cells[1:] != cells[:-1]) | (is_page[1:] != is_page[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                rows = batch.slice(start, end - start)
                if cells[start] != current_cell:
                    current_cell, buffered_pages = cells[start], []
                if is_page[start]:
                    buffered_pages += rows["held"].to_pylist()
                else:
                    for page in buffered_pages:
                        yield from process_page(page, rows)

    combined = pages.select("cell", struct("*").alias("held")).unionByName(
        requests, allowMissingColumns=True
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(combined), "cell"
    ).sortWithinPartitions("cell", isnull("held"))
    return partitioned.mapInArrow(process_partition, schema)


def _shortlist_candidates(
    index: Index,
    asked: DataFrame,
    k: int,
    confidence: float,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Return a ``shortlist`` per query and page, with its ``size`` and highest upper bound (``promise``).

    A vector is shortlisted if its upper bound reaches the query's threshold, ``bar``. If ``asked`` has no such
    column, the top ``k`` vectors of each page are shortlisted.
    """
    quantiser = index.quantiser
    has_thresholds = "bar" in asked.columns

    def shortlist_page(page: dict, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_ids = queries["query_id"].to_numpy()
        ids = np.frombuffer(page["ids"], _ID)
        codes = np.frombuffer(page["codes"], quantiser.layout(page["dimensions"]))
        kth = -min(k, len(ids))
        # Identical vectors tie, so one with k earlier duplicates (excluding the query itself) cannot be in the top k.
        can_reach_top_k = np.frombuffer(page["copies"], _PLACE) <= k
        for rows, estimate, error in quantiser.estimates(
            _to_embedding_matrix(queries), codes
        ):
            eligible = can_reach_top_k & (query_ids[rows, None] != ids)
            upper_bounds = np.where(eligible, estimate + confidence * error, -np.inf)
            thresholds = (
                queries["bar"].to_numpy()[rows]
                if has_thresholds
                else np.partition(upper_bounds, kth, axis=1)[:, kth]
            )
            selected = eligible & (upper_bounds >= thresholds[:, None])
            sizes = np.count_nonzero(selected, axis=1)
            shortlists = list(map(_pack_shortlist, selected))
            columns = [
                query_ids[rows],
                np.full(len(rows), page["page"]),
                shortlists,
                sizes,
                upper_bounds.max(axis=1),
            ]
            yield pa.record_batch(
                columns, names=["query_id", "page", "shortlist", "size", "promise"]
            ).filter(sizes > 0)

    def assign_cells(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(bucket_col, pmod(xxhash64(key), lit(num_buckets)))
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.selectExpr(
            *df.columns,
            f"(dimensions * {num_blocks} + block) * {num_shards} + shard AS cell",
        )

    codes = assign_cells(index.codes, "page", "shard", num_shards, "block", num_blocks)
    return _cogroup_with_pages(
        codes,
        assign_cells(asked, "query_id", "block", num_blocks, "shard", num_shards),
        shortlist_page,
        _SHORTLIST_SCHEMA,
    )


def _cosine_similarities(
    queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Compute the exact cosine similarity of each pair of row indices in ``query`` and ``vector``.

    Identical vectors get identical scores, regardless of where they are compared.
    """
    scores = np.empty(len(query))
    chunk_size = max(MAX_CHUNK_ELEMENTS // queries.shape[1], 1)
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = np.asarray(queries[query[chunk]], float)
        right = np.asarray(vectors[vector[chunk]], float)
        norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        scores[chunk] = (left * right).sum(axis=1) / norms
    return scores


def _top_k_per_query(
    df: DataFrame, limit: int, score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return each query's top rows by ``score_col``, with a ``rank``. Spark pushes the limit down into each task."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc(score_col), tiebreak_col)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _rerank(index: Index, asked: DataFrame, shortlists: DataFrame, k: int) -> DataFrame:
    """Rerank each query's shortlisted vectors by exact ``score`` and return the top ``k``."""

    def score_page(page: dict, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_ids = requests["query_id"].to_numpy()
        queries = _to_embedding_matrix(requests)
        ids = np.frombuffer(page["ids"], _ID)
        dtype = f"<f{len(page['vectors']) // (len(ids) * queries.shape[1])}"
        vectors = np.frombuffer(page["vectors"], dtype).reshape(len(ids), -1)
        chunk_size = MAX_CHUNK_ELEMENTS // len(ids)
        for start in range(0, requests.num_rows, chunk_size):
            positions = [
                _unpack_shortlist(packed, len(ids))
                for packed in requests["shortlist"].slice(start, chunk_size).to_pylist()
            ]
            query_idx = start + np.repeat(
                np.arange(len(positions)), list(map(len, positions))
            )
            vector_idx = np.concatenate(positions)
            scores = _cosine_similarities(queries, query_idx, vectors, vector_idx)
            top_k = np.lexsort((ids[vector_idx], -scores, query_idx))[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            columns = [
                query_ids[query_idx[top_k]],
                ids[vector_idx[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    cell = col("page").alias("cell")
    requests = shortlists.join(asked, "query_id").select(
        cell, "query_id", "embedding", "shortlist"
    )
    scores = _cogroup_with_pages(
        index.vectors.select(cell, "ids", "vectors"),
        requests,
        score_page,
        _SCORE_SCHEMA,
    )
    return _top_k_per_query(scores, k, "score", "vec_id")


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's ``k`` nearest neighbours.

    Queries use the same schema and validation rules as :func:`build_index`. Each query is compared with all vectors
    of the same dimensionality, except the one with its own id. Ties go to the smaller id. A true neighbour is missed
    only if its score is underestimated by more than ``confidence`` standard errors. If the index or the queries are
    empty, so is the result.

    Queries and codes are partitioned into blocks of about ``block_bytes``, and every query block is compared with
    every code block, so nothing is broadcast.
    """
    valid_queries = _deduplicate_by_id(queries).withColumnRenamed("vec_id", "query_id")
    (num_components,) = valid_queries.agg(zeroifnull(F.sum("dimensions"))).first()
    num_pages, code_bytes = index.codes.agg(
        F.count("*"), zeroifnull(F.sum(length("codes")))
    ).first()
    num_blocks = 8 * num_components // block_bytes + 1
    num_shards = max(
        code_bytes // block_bytes + 1,
        min(
            get_shuffle_partitions(valid_queries) // num_blocks,
            num_pages,
            index.size // (32 * k),
        ),
    )

    seed_shortlists = _top_k_per_query(
        _shortlist_candidates(index, valid_queries, k, 0.0, num_shards, num_blocks),
        2 * k,
        "promise",
        "page",
    )
    seeds = materialize(_rerank(index, valid_queries, seed_shortlists, k))
    with_kth_score = valid_queries.join(
        seeds.filter(col("rank") == k), "query_id", "left"
    )
    with_thresholds = with_kth_score.select(
        *valid_queries.columns,
        nvl(col("score") - ROUNDING_TOLERANCE, lit(-np.inf)).cast("float").alias("bar"),
    )
    candidates = _rerank(
        index,
        valid_queries,
        _shortlist_candidates(
            index, with_thresholds, k, confidence, num_shards, num_blocks
        ),
        k,
    ).union(seeds)
    scores = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _top_k_per_query(scores, k, "score", "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )
