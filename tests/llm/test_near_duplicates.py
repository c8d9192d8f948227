"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import near_duplicates, queries, shingles
from oddsmith.llm.components import connected_components
from oddsmith.llm.near_duplicates import SimilarityConfig
from oddsmith.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, words


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(text, lower=True)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_groups(rows) -> Counter:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        min_size, max_size = sorted([len(left_set), len(right_set)])
        if 4 * min_size >= 3 * max_size and 7 * len(left_set & right_set) >= 3 * (
            min_size + max_size
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, num_choices: int = 10**6
) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(num_choices)}"
    return " ".join(tokens)


def edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_text = random_text(10, 150)
    texts = (
        [base_text] * 40
        + [base_text.upper()]
        + [apply_random_edits(base_text, rng.randrange(1, 9), rng) for _ in range(120)]
    )
    # Add pairs and chains of near-duplicates that share buckets with the large cluster but do not match it.
    for _ in range(25):
        texts.append(apply_random_edits(base_text, 7, rng))
        texts += [
            apply_random_edits(texts[-1], 3, rng) for _ in range(rng.randrange(1, 3))
        ]
    sliding_window_words = random_text(11, 400).split()
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [
        f"{random_text(12, 30)} {random_text(seed, seed % 12)}"
        for seed in range(100, 180)
    ]
    threshold_words = [f"w{number}" for number in range(104)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    texts += ["Two words", "two\nWORDS", "two words more", "École", "école"]
    rng.shuffle(texts)
    return (
        EDGE_CASE_ROWS
        + list(enumerate(texts, start=100))
        + [(7, random_text(13)), (9000, random_text(13)), (None, base_text)]
    )


@pytest.mark.parametrize("chunk_documents", [400, 4])
def test_groups_match_brute_force_regardless_of_canopy_chunk_size(
    spark, chunk_documents
):
    rows = edge_case_corpus()
    groups_df = near_duplicates.find_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(chunk_documents=chunk_documents),
    )
    assert Counter(map(tuple, groups_df.collect())) == reference_groups(rows)


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, given_texts):
    actual = queries.group_near_duplicates(spark, corpus_dir).collect()
    assert Counter(map(tuple, actual)) == reference_groups(given_texts.items())


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(400)
        for size in (104, 79)
    ]
    keys = shingles.half_keys(
        shingles.compute_shingle_sets(pa.array(texts), 5), count=32, hashes_each=2
    )
    collisions = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(32 * 0.75**2, rel=0.03)
    assert np.var(collisions) == pytest.approx(32 * 0.75**2 * (1 - 0.75**2), rel=0.25)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
        (1000, 2000),
    ]
    roots_df = connected_components(
        create_local_df(spark, edges, "one long, other long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, random_text(1)),
        (1, random_text(1) + " more"),
        (1, random_text(1) + " more"),
        (3, None),
        (4, None),
        (None, random_text(1)),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, None]
    )


def templated_pages(num_pages: int, pool: int, header_words: int = 100) -> list[tuple]:
    """Generate pages with a shared header and four 25-word paragraphs sampled from a pool."""
    rng = random.Random(num_pages)
    header = random_text(0, header_words)
    paragraphs = [random_text(seed + 1, 25) for seed in range(pool)]
    return [
        (doc_id, " ".join([header, *rng.sample(paragraphs, 4)]))
        for doc_id in range(num_pages)
    ]


def test_templated_pages_near_threshold_match_brute_force(spark):
    rows = templated_pages(400, pool=150, header_words=290)
    actual = near_duplicates.find_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(chunk_documents=20)
    ).collect()
    assert (
        Counter(map(tuple, actual)) == reference_groups(rows)
        and 20 < sum(row.kept for row in actual) < 390
    )


def test_comparison_work_scales_linearly_on_templated_pages(spark, monkeypatch):
    original_links = near_duplicates._links
    tile_row_counts = Counter()

    def links_spy(tiles_df, similarity):
        tile_row_counts[num_pages] += tiles_df.count()
        return original_links(tiles_df, similarity)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    for num_pages in (3000, 6000):
        near_duplicates.find_duplicate_groups(
            make_documents_df(spark, templated_pages(num_pages, pool=num_pages // 4))
        )
    assert (
        tile_row_counts[6000] < 2.5 * tile_row_counts[3000]
        and tile_row_counts[6000] < 12 * 6000
    )
