"""Test nearest-neighbour search over binary-quantised vectors against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from oddsmith.llm import bit_codes, neighbours, queries
from oddsmith.runtime import create_local_df

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall(results, vectors: np.ndarray, query_stride: int) -> float:
    exact_scores = cosine_similarities(vectors)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    np.fill_diagonal(exact_scores, -2)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), query_stride)
        for vec_id in np.argsort(-exact_scores[query_id])[:5]
    }
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_estimates_are_unbiased_and_standard_errors_are_calibrated():
    vectors = np.random.default_rng(0).normal(0.5, 1, (600, 48))
    quantiser = bit_codes.Quantiser({48: np.full(48, 0.06)}, min_bits=128, seed=1)
    codes = quantiser.encode(vectors[100:])
    ((_, estimate, std_error),) = quantiser.estimates(vectors[:100], codes)
    z_scores = (estimate - cosine_similarities(vectors)[:100, 100:]) / std_error
    assert codes["bits"].shape == (500, 16)
    assert abs(z_scores.mean()) < 0.05 and 0.8 < z_scores.std() < 1.1


@pytest.mark.parametrize("bits", [64, 1024])
def test_packed_inner_products_match_unpacked_signs(bits):
    weights = np.vstack(
        [
            np.random.default_rng(0).normal(size=(20, bits)),
            np.zeros(bits),
            np.ones(bits),
        ]
    )
    # Each row's own signs and their negation produce its largest-magnitude inner products.
    is_positive = np.vstack([weights > 0, weights <= 0])
    actual = bit_codes.packed_inner_products(weights, np.packbits(is_positive, axis=1))
    assert actual == pytest.approx(
        weights @ np.where(is_positive, 1, -1).T, abs=bits / 1000
    )


@pytest.fixture
def shortlists(monkeypatch) -> list:
    """Capture the shortlists a search reranks: first the seed candidates, then all that meet the score thresholds."""
    captured, original_rerank = [], neighbours._rerank

    def rerank_spy(index, queries_df, shortlists_df, k):
        captured.append(shortlists_df)
        return original_rerank(index, queries_df, shortlists_df, k)

    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    return captured


def test_reranks_few_vectors_and_results_are_independent_of_block_size(
    spark, shortlists
):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(8000, 64))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    index = neighbours.build_index(vectors_df, page_bytes=100_000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results = sorted(neighbours.search(index, queries_df, 5).collect())
    assert recall(results, vectors, 50) > 0.99
    assert (
        sum(shortlists_df.agg(F.sum("size")).first()[0] for shortlists_df in shortlists)
        < 0.04 * 160 * 8000
    )
    assert (
        sorted(neighbours.search(index, queries_df, 5, block_bytes=20_000).collect())
        == results
    )
    replicated_bytes_per_block = sum(
        len(field) for page in index.codes.collect() for field in page[2:]
    )
    assert replicated_bytes_per_block < 8000 * 64 * 4 / 4


@pytest.mark.parametrize("noise", [0, 1e-3], ids=["equal", "nearly equal"])
def test_many_duplicate_vectors_give_exact_results_and_small_shortlists(
    spark, shortlists, noise
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0] + noise * rng.normal(size=(1000, 16))
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = neighbours.build_index(vectors_df, page_bytes=64_000)
    results = (
        neighbours.search(index, vectors_df.filter("vec_id % 30 = 0"), 5)
        .orderBy("query_id", "rank")
        .collect()
    )
    exact_scores = cosine_similarities(vectors).round(13)
    np.fill_diagonal(exact_scores, -2)
    assert [row.vec_id for row in results] == np.argsort(
        -exact_scores[::30], kind="stable"
    )[:, :5].ravel().tolist()
    max_size, max_bytes = (
        shortlists[-1].agg(F.max("size"), F.max(length("shortlist"))).first()
    )
    assert max_bytes <= 63 and (noise or max_size <= 6)


def test_recall_over_many_blocks_of_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
        + rng.normal(2, 0.5, (3000, 40))
    ) * 7
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    results_df = neighbours.search(
        neighbours.build_index(vectors_df, 64),
        vectors_df.filter("vec_id % 4 = 0"),
        5,
        block_bytes=100_000,
    )
    assert recall(results_df.collect(), vectors, 4) > 0.99


def test_recall_on_sample_embeddings(spark, corpus_dir):
    vectors = np.array(
        pq.read_table(f"{corpus_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(queries.nearest_neighbours(spark, corpus_dir).collect(), vectors, 50)
        > 0.99
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(0, [3.0, 4.0]), *enumerate(invalid_vectors, start=1), (None, [3.0, 4.0])]
    rows += [(vec_id, [6.0, 8.0]) for vec_id in (14, 11, 11, 13, 12)] + [
        (20, [1.0]),
        (21, [-2.0]),
        (30, [1.0, 1.0, 1.0]),
    ]
    vectors_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "'extra' AS score", "'extra' AS dimensions"
    )
    results_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id IN (0, 1, 3, 4, 5, 20, 30)"),
        3,
    )
    assert sorted(results_df.collect()) == [
        (0, 1, 11, 1.0),
        (0, 2, 12, 1.0),
        (0, 3, 13, 1.0),
        (20, 1, 21, -1.0),
    ]
