"""Count all n-grams in a corpus, keyed by 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from oddsmith.llm.batches import split_batches, select_with_text_last
from oddsmith.llm.bloom import COUNT_FIELDS
from oddsmith.llm.bundles import (
    choose_bucket_count,
    bundle_records,
    bundle_schema,
    sum_by_key,
    unbundle_records,
)
from oddsmith.llm.frames import materialize_and_release, get_shuffle_partitions
from oddsmith.llm.words import TokenizedTexts, chain, distinct_keys
from oddsmith.runtime import materialize

# An n-gram is stored as the key of its first n - 1 tokens and an odd 32-bit hash of its last token.
# Unigrams have their token hash in ``context`` and 0 in ``last``.
NGRAM_FIELDS = {"context": np.uint64, "last": np.uint32, "count": np.uint32}
ENCODED_TOKENS_SCHEMA = "vocabulary binary, codes binary, offsets binary"
END_OF_TEXT = np.uint64(1)
NGRAMS_PER_BUCKET = 1_000_000
BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class Tokens:
    """Lowercased word hashes for a batch of texts, with an end-of-text token after each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize an array of non-null texts."""
        words = TokenizedTexts.split(texts)
        return cls(
            np.insert(words.hashes(), words.offsets[1:], END_OF_TEXT),
            words.offsets + np.arange(len(texts) + 1),
        )

    def encode(self) -> tuple[bytes, bytes, bytes]:
        """Dictionary-encode the tokens as ``ENCODED_TOKENS_SCHEMA``: distinct hashes, token indices and offsets."""
        vocabulary, codes = distinct_keys(self.hashes)
        # Grouping bytes of the same significance greatly improves compression.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        return (
            vocabulary.tobytes(),
            pa.compress(byte_planes, "zstd", asbytes=True),
            self.offsets.tobytes(),
        )

    @classmethod
    def decode(cls, vocabulary: bytes, codes: bytes, offsets: bytes) -> Tokens:
        """Rebuild the tokens from the output of :meth:`encode`."""
        text_offsets = np.frombuffer(offsets, np.int64)
        byte_planes = np.frombuffer(
            pa.decompress(codes, 4 * int(text_offsets[-1]), "zstd"), np.uint8
        ).reshape(4, -1)
        return cls(
            np.frombuffer(vocabulary, np.uint64)[
                np.frombuffer(byte_planes.T.tobytes(), np.int32)
            ],
            text_offsets,
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token. The first token of each text wraps around to that text's end token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = values[self.offsets[1:] - 1]
        return shifted

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``context`` and ``last`` for the n-gram ending at each token, for n from 1 to ``order``."""
        context = self.hashes
        last = np.zeros(len(self.hashes), np.uint32)
        for n in range(1, order + 1):
            yield context, last
            context = self.previous(ngram_keys(context, last))
            last = self.hashes.astype(np.uint32) | np.uint32(1)
            if n > 1:
                # Only one end token precedes a text, so longer contexts there get a sentinel key with no count.
                context[self.offsets[:-1]] = n


def ngram_keys(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the lookup key for each n-gram's count."""
    return chain(context, last.astype(np.uint64))


def context_mass_keys(context: np.ndarray) -> np.ndarray:
    """Return the lookup key for each context's mass, the sum of the discounted counts of its continuations."""
    return chain(context, np.uint64(2))


@dataclass(frozen=True)
class NgramCounts:
    """Materialized bundles of ``COUNT_FIELDS`` records for unigrams, higher-order n-grams and context masses."""

    tokens: DataFrame
    longer: DataFrame
    masses: DataFrame


def count_ngrams(documents: DataFrame, order: int, discount: int) -> NgramCounts:
    """Count all n-grams up to ``order``, keeping higher-order ones only if their count exceeds ``discount``.

    Each block of texts pre-aggregates its n-grams and hash-partitions them into buckets, whose number scales with
    the corpus size. Even the most frequent n-gram yields only one record per block, so every bucket fits in a task.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = choose_bucket_count(
        order * total_bytes / BYTES_PER_TOKEN,
        NGRAMS_PER_BUCKET,
        get_shuffle_partitions(documents),
    )

    def assign_buckets(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(24)) % np.uint64(num_buckets)

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, 4 << 20):
            for context, last in Tokens.of(block.columns[-1]).ngrams(order):
                keys = ngram_keys(context, last)
                first_idx, counts = sum_by_key(keys, np.ones(len(keys), np.uint8))
                records = {
                    "context": context[first_idx],
                    "last": last[first_idx],
                    "count": counts.astype(np.uint32),
                }
                yield bundle_records(records, assign_buckets(keys[first_idx]))

    def aggregate_bucket(bundles: pa.Table) -> pa.Table:
        records = unbundle_records(bundles, NGRAM_FIELDS)
        keys = ngram_keys(records["context"], records["last"])
        first_idx, counts = sum_by_key(keys, records["count"])
        keys = keys[first_idx]
        is_unigram = records["last"][first_idx] == 0
        is_frequent = ~is_unigram & (counts > discount)
        context_keys = context_mass_keys(records["context"][first_idx[is_frequent]])
        context_idx, masses = sum_by_key(context_keys, counts[is_frequent] - discount)
        parts = {
            "tokens": (keys[is_unigram], counts[is_unigram]),
            "longer": (keys[is_frequent], counts[is_frequent]),
            "masses": (context_keys[context_idx], masses),
        }
        batches = {
            part: bundle_records({"key": key, "count": count}, assign_buckets(key))
            for part, (key, count) in parts.items()
        }
        return pa.Table.from_batches(
            batch.append_column("part", pa.repeat(part, batch.num_rows))
            for part, batch in batches.items()
        )

    def sum_context_masses(bundles: pa.Table) -> pa.Table:
        records = unbundle_records(bundles, COUNT_FIELDS)
        first_idx, totals = sum_by_key(records["key"], records["count"])
        keys = records["key"][first_idx]
        return pa.table(
            bundle_records({"key": keys, "count": totals}, assign_buckets(keys))
        )

    partial_counts_df = select_with_text_last(documents, ()).mapInArrow(
        count_block_ngrams, bundle_schema(NGRAM_FIELDS)
    )
    counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"{bundle_schema(COUNT_FIELDS)}, part string"
    )
    counts_df = materialize_and_release(counts_df)
    parts = {
        part: counts_df.filter(col("part") == part).drop("part")
        for part in ("tokens", "longer", "masses")
    }
    parts["masses"] = materialize(
        parts["masses"]
        .groupBy("bucket")
        .applyInArrow(sum_context_masses, bundle_schema(COUNT_FIELDS))
    )
    return NgramCounts(**parts)
