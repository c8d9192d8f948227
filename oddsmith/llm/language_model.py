"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The model uses interpolated absolute discounting. Let ``c`` be a count, ``D`` the discount, and ``m(h)`` the sum
of ``c(h w) - D`` over the continuations of context ``h`` whose count exceeds ``D``::

    P(w | h) = max(c(h w) - D, 0) / c(h) + (1 - m(h) / c(h)) * P(w | h without its first token)

An n-gram seen ``D`` times or fewer contributes nothing, so it is pruned from the filter. Unigrams use add-0.5
smoothing. A unigram baseline computed from exact token counts is reported alongside the model's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from oddsmith.llm.batches import (
    BLOCK_BYTES,
    split_batches,
    offsets_to_parent_indices,
    unpack,
    select_with_text_last,
)
from oddsmith.llm.bloom import (
    LOOKUP_FIELDS,
    COUNT_FIELDS,
    LEVEL_COUNTS,
    CountFilter,
    compute_fingerprints,
    lookup_levels,
)
from oddsmith.llm.bundles import (
    bundle_records,
    bundle_schema,
    bucket_sort_order,
    sum_by_key,
    unbundle_records,
)
from oddsmith.llm.frames import ID_COLUMNS, passthrough_columns, materialize_and_release
from oddsmith.llm.ngrams import (
    ENCODED_TOKENS_SCHEMA,
    Tokens,
    count_ngrams,
    context_mass_keys,
    ngram_keys,
)
from oddsmith.llm.words import chain, distinct_keys, lookup_sorted_indices
from oddsmith.runtime import collect_bounded, materialize

RESULT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "perplexity",
)
PARTIAL_SCORE_SCHEMA = "n_tokens long, score double, known long, log_counts double, rare array<long>, rare_repeats array<int>"

# Minimum weight reserved for lower orders, because quantisation can make a context's mass reach its full count.
MIN_BACKOFF = 0.02

BlockScorer = Callable[
    [pa.Array, Tokens, Callable[[np.ndarray], np.ndarray]], pa.RecordBatch
]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram count filter and a vocabulary table with the exact ``count`` for each token ``key``.

    ``common_keys`` and ``common_counts`` hold a copy of the most frequent vocabulary entries, sorted by key.
    """

    order: int
    discount: int
    counts: CountFilter
    vocabulary: DataFrame
    common_keys: np.ndarray
    common_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def smoothed_tokens(self) -> float:
        """The training token count, plus 0.5 for each distinct token and 0.5 for the unknown token."""
        return self.tokens + 0.5 * (self.distinct + 1)


def train_language_model(
    documents: DataFrame, order: int = 2, discount: int = 1, max_common: int = 1_000_000
) -> LanguageModel:
    """Train a model on the n-grams of all texts, collecting at most ``max_common`` exact token counts for broadcast.

    Texts are split on ASCII whitespace, A-Z is lowercased, and each row gets an end token, so a null or empty text
    has one token. Rows are not deduplicated. Tokens are identified by a 64-bit hash.
    """
    counts = count_ngrams(documents, order, discount)

    def unbundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    name: values.view(np.int64)
                    for name, values in unbundle_records(batch, COUNT_FIELDS).items()
                }
            )

    vocabulary_df = counts.tokens.mapInArrow(unbundle_counts, "key long, count long")
    histogram = vocabulary_df.groupBy(floor(8 * log2("count"))).agg(
        F.min("count"), F.count("*"), F.sum("count")
    )
    histogram = np.array(
        sorted(collect_bounded(histogram, 8 * 64, "bands of counts"), reverse=True),
        np.int64,
    ).reshape(-1, 4)
    _, min_counts, distinct_per_bin, tokens_per_bin = histogram.T
    threshold = min_counts[np.cumsum(distinct_per_bin) <= max_common].min(
        initial=np.iinfo(np.int64).max
    )
    common_table = vocabulary_df.filter(col("count") >= int(threshold)).toArrow()
    keys = common_table["key"].to_numpy().view(np.uint64)
    key_order = np.argsort(keys)
    common_tokens = keys[key_order], common_table["count"].to_numpy()[key_order]
    count_filter = CountFilter.build(
        counts.tokens.union(counts.longer).union(counts.masses)
    )
    totals = int(tokens_per_bin.sum()), int(distinct_per_bin.sum())
    return LanguageModel(
        order, discount, count_filter, vocabulary_df, *common_tokens, *totals
    )


def _iter_lookup_keys(tokens: Tokens, order: int) -> Iterator[np.ndarray]:
    """Yield per-token key arrays: unigram keys, then n-gram and context mass keys for each higher order."""
    for n, (context, last_token) in enumerate(tokens.ngrams(order), 1):
        yield ngram_keys(context, last_token)
        if n > 1:
            yield context_mass_keys(context)


def _build_lookup_keys(
    tokens: Tokens, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's keys to look up in the filter, and the index into them of each :func:`_iter_lookup_keys` key."""
    keys, positions = zip(*map(distinct_keys, _iter_lookup_keys(tokens, order)))
    starts = accumulate(map(len, keys), initial=0)
    return np.concatenate(keys), [
        position + start for position, start in zip(positions, starts)
    ]


def _token_probabilities(
    tokens: Tokens, levels: np.ndarray, discount: int, smoothed_tokens: float
) -> np.ndarray:
    lower_order_count, *higher_orders = LEVEL_COUNTS[levels]
    probability = (lower_order_count + 0.5) / smoothed_tokens
    for n, (count, mass) in enumerate(zip(higher_orders[0::2], higher_orders[1::2]), 2):
        context_count = tokens.previous(lower_order_count)
        if n > 2:
            context_count[tokens.offsets[:-1]] = 0
        # An n-gram cannot be more frequent than its prefix or suffix. This cap corrects most false positives.
        count = np.minimum.reduce([count, lower_order_count, context_count])
        mass = np.minimum(mass, np.maximum(context_count - discount, 0))
        total = np.maximum.reduce(
            [context_count, mass / (1 - MIN_BACKOFF), np.ones(len(mass))]
        )
        probability = (
            np.clip(count - discount, 0, mass) + (total - mass) * probability
        ) / total
        lower_order_count = count
    return np.minimum(probability, 1)


def _common_token_stats(
    tokens: Tokens, common_keys: np.ndarray, common_counts: np.ndarray
) -> list[np.ndarray | pa.Array]:
    """Return each text's number of common tokens, their summed log counts, and its rare token keys and frequencies."""
    keys = ngram_keys(*next(tokens.ngrams(1)))
    num_texts = len(tokens.offsets) - 1
    unique_keys, inverse_indices = distinct_keys(keys)
    counts = np.append(common_counts, 0)[
        lookup_sorted_indices(common_keys, unique_keys)
    ]
    is_common = (counts > 0)[inverse_indices]
    log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)[inverse_indices]
    rare_keys = keys[~is_common]
    text_indices = offsets_to_parent_indices(tokens.offsets)[~is_common]
    first_indices, frequencies = sum_by_key(
        chain(rare_keys, text_indices.astype(np.uint64)),
        np.ones(len(rare_keys), np.uint8),
    )
    text_order = np.argsort(first_indices)
    offsets = np.searchsorted(
        text_indices[first_indices[text_order]], np.arange(num_texts + 1)
    ).astype(np.int32)
    return [
        np.add.reduceat(is_common, tokens.offsets[:-1], dtype=np.int64),
        np.add.reduceat(log_counts, tokens.offsets[:-1]),
        pa.ListArray.from_arrays(
            offsets, rare_keys[first_indices[text_order]].view(np.int64)
        ),
        pa.ListArray.from_arrays(offsets, frequencies[text_order].astype(np.int32)),
    ]


def _make_block_scorer(
    texts: DataFrame, model: LanguageModel
) -> tuple[BlockScorer, StructType]:
    """Return a block scoring function and its output schema.

    The function computes the model's score and the common tokens' contribution to the unigram baseline.
    """
    order = model.order
    discount = model.discount
    smoothed_tokens = model.smoothed_tokens
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        (model.common_keys, model.common_counts)
    )
    schema = StructType(
        [texts.schema["row"], *StructType.fromDDL(PARTIAL_SCORE_SCHEMA)]
    )

    def score_block(
        rows: pa.Array, tokens: Tokens, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        keys, positions = _build_lookup_keys(tokens, order)
        log_probs = np.log10(
            _token_probabilities(
                tokens, get_levels(keys)[np.array(positions)], discount, smoothed_tokens
            )
        )
        columns = [
            np.diff(tokens.offsets),
            np.add.reduceat(log_probs, tokens.offsets[:-1]),
        ]
        return pa.record_batch(
            [rows, *columns, *_common_token_stats(tokens, *common_broadcast.value)],
            names=schema.names,
        )

    return score_block, schema


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    score_block, schema = _make_block_scorer(texts, model)
    segments_broadcast = texts.sparkSession.sparkContext.broadcast(model.counts.fetch())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            yield score_block(
                block["row"],
                Tokens.of(block.columns[-1]),
                lambda keys: lookup_levels(segments_broadcast.value, keys),
            )

    return texts.mapInArrow(score_partition, schema)


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Shuffle each block's distinct keys to their filter segments, then score the block with the returned levels.

    The raw texts are read once and never shuffled. Each block is materialized as a single row of token IDs and
    later cogrouped with its lookup results.
    """
    (score_block, schema), order, num_segments = (
        _make_block_scorer(texts, model),
        model.order,
        np.uint64(model.counts.segments),
    )
    token_fields = StructType.fromDDL(ENCODED_TOKENS_SCHEMA)
    encoded_schema = StructType(
        [StructField("rows", ArrayType(schema["row"].dataType)), *token_fields]
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, BLOCK_BYTES):
            rows, tokens = pa.ListArray.from_arrays(
                [0, block.num_rows], block["row"]
            ), Tokens.of(block.columns[-1])
            yield pa.record_batch(
                [rows, *([part] for part in tokens.encode())],
                names=encoded_schema.names,
            )

    def decode_tokens(encoded: pa.RecordBatch | pa.Table, row_index: int) -> Tokens:
        return Tokens.decode(
            *(encoded[name][row_index].as_py() for name in token_fields.names)
        )

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"]):
                keys, _ = _build_lookup_keys(decode_tokens(batch, row_index), order)
                bundles = bundle_records(
                    {"fingerprint": compute_fingerprints(keys)}, keys % num_segments
                )
                yield bundles.append_column(
                    "block", pa.repeat(block_id, bundles.num_rows)
                )

    def score_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        def get_levels(keys: np.ndarray) -> np.ndarray:
            levels = np.empty(len(keys), np.uint8)
            levels[bucket_sort_order(keys % num_segments)] = unpack(
                responses.sort_by("bucket")["levels"], np.uint8
            )
            return levels

        return pa.table(
            score_block(block["rows"][0].values, decode_tokens(block, 0), get_levels)
        )

    blocks_df = materialize(
        texts.mapInArrow(encode_blocks, encoded_schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    requests_df = blocks_df.drop("rows").mapInArrow(
        build_lookup_requests, f"{bundle_schema(LOOKUP_FIELDS)}, block long"
    )
    responses_df = materialize_and_release(
        model.counts.answer(
            requests_df, copies=blocks_df.count() // (4 * int(num_segments)) + 1
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_cogroup, schema)
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    keep: Iterable[str] = ID_COLUMNS,
    max_broadcast_bytes: int = 96 << 20,
) -> DataFrame:
    """Return each text's ``score`` (log10 probability), ``perplexity`` and ``base_score`` (exact unigram baseline).

    The output also has ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. A null or empty
    text is scored as a single end token, and long texts are not truncated. An empty model scores every text as 0.

    The filter is broadcast if its size is at most ``max_broadcast_bytes``. A larger filter stays distributed and
    is probed through a shuffle, with identical results. Exact counts are broadcast for common tokens and joined
    for rare tokens.
    """
    row_struct = struct(
        *passthrough_columns(keep, RESULT_COLUMNS),
        lit(model.tokens).cast("long").alias("train_tokens"),
    )
    texts = select_with_text_last(
        documents.select(row_struct.alias("row"), "text"), ["row"]
    )
    score_fn = (
        _score_by_broadcast
        if model.counts.size <= max_broadcast_bytes
        else _score_by_shuffle
    )
    partial_scores_df = materialize(
        score_fn(texts, model).withColumn("number", monotonically_increasing_id())
    )
    rare_tokens_df = partial_scores_df.select(
        "number", inline(arrays_zip("rare", "rare_repeats"))
    )
    frequency = col("rare_repeats")
    train_count = coalesce("count", lit(0))
    rare_stats_df = (
        rare_tokens_df.join(model.vocabulary, col("rare") == col("key"), "left")
        .groupBy("number")
        .agg(
            F.sum(when(train_count > 0, frequency)).alias("rare_known"),
            F.sum(frequency * log10(train_count + 0.5)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    return partial_scores_df.join(rare_stats_df, "number", "left").select(
        "row.*",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log10(lit(model.smoothed_tokens))).alias(
            "base_score"
        ),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )
