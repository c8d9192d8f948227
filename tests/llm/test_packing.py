"""Test tokenisation and sequence packing against the reference tokenizer and exhaustive search."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddsmith.llm import packing, queries, tokenizing
from oddsmith.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> tokenizing.TextEncoder:
    return tokenizing.TextEncoder(tokenizer.to_str(), by_word=True)


def sequence_sizes(chunks) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in map(sorted, sequences.values()):
        assert [offset for offset, _ in spans] == [
            0,
            *accumulate(length for _, length in spans),
        ][:-1]
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("ab'sTtÉß1.,<|> \t\n\xa0̸́Σ😀")
            | st.characters(codec="utf-8")
        )
    )
)
def test_encoding_by_word_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_best_fill_is_optimal_among_subsets_with_longest_chunk(lengths):
    *others, longest = sorted(lengths)
    subset_sums = {
        longest + sum(subset)
        for size in range(len(others) + 1)
        for subset in combinations(others, size)
    }
    best_fill = packing.find_best_fill(Counter(lengths), sorted(set(lengths)), 30)
    assert best_fill <= Counter(lengths)
    assert sum(best_fill.elements()) == max(
        total for total in subset_sums if total <= 30
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_covers_histogram_with_bounded_pattern_count(histogram):
    plan = list(packing.plan_windows(histogram, 64))
    packed_counts = Counter()
    for pattern, num_windows in plan:
        assert sum(pattern.elements()) <= 64
        packed_counts.update(
            {length: count * num_windows for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) <= 8 * len(histogram)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packed_sequences(spark, name, by_word):
    chunks_df = tokenizing.tokenize_into_chunks(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(name), 2, 500, by_word
    )
    packed_df = packing.pack_pieces(chunks_df, 500)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 500, pad_id=7).collect()
    }
    actual = Counter()
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, start, len(ids), tuple(ids[start : start + 500]))
            for start in range(0, len(ids), 500)
        )
    assert actual == expected
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (500 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_sample_corpus_packs_with_minimal_padding(
    spark, corpus_dir, given_texts, tokenizer
):
    chunks = queries.pack_documents(spark, corpus_dir).collect()
    encodings = tokenizer.encode_batch(
        list(given_texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(given_texts, encodings)
    }
    assert all(
        zlib.crc32(ids[row.doc_id][row.start : row.start + row.length]) == row.ids_crc32
        for row in chunks
    )
    sizes = sequence_sizes(chunks)
    assert max(sizes) == 4096 and sum(sizes) == sum(map(len, ids.values()))
    assert len(sizes) <= sum(sizes) // 4096 + 2


def test_skewed_chunk_lengths_pack_without_overlap(spark):
    chunks_df = spark.range(0, 6000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 4, 3) AS length", "'old' AS offset"
    )
    assert sequence_sizes(packing.pack_pieces(chunks_df, 10).collect()) == [10] * 2000


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(create_local_df(spark, [(5,), (length,)], "length int"), 10)
