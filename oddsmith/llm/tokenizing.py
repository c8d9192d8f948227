"""Tokenize documents into chunks of token ids no longer than the training context length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from oddsmith.llm.batches import (
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    select_with_text_last,
)
from oddsmith.llm.frames import ID_COLUMNS
from oddsmith.llm.words import TokenizedTexts
from oddsmith.sources import files

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Encoding a batch uses about thirty times its size in memory.
ENCODE_BATCH_SIZE = 1 << 20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 64
WORD_SEPARATOR = " ~ "

# Split off a full stop or comma that follows a letter, so that it does not cause a cache miss for a known word.
_TRAILING_PUNCTUATION_PATTERNS = {
    " .": re.compile(r"\.(?<=[A-Za-z]\.)"),
    " ,": re.compile(",(?<=[A-Za-z],)"),
}


class TextEncoder:
    """Encodes batches of texts. With ``by_word``, each distinct word is encoded once and cached."""

    def __init__(self, definition: str, by_word: bool) -> None:
        # A Spark task has one core, and each tokenizer thread would fill its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._divider = self._ids(WORD_SEPARATOR)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        texts = texts.to_pylist()
        if not self._by_word:
            ids = list(map(self._ids, texts))
            return (
                np.frombuffer(b"".join(ids), TOKEN_ID_DTYPE),
                lengths_to_offsets(list(map(len, ids))) // TOKEN_ID_DTYPE.itemsize,
            )
        for replacement, pattern in _TRAILING_PUNCTUATION_PATTERNS.items():
            texts = [pattern.sub(replacement, text) for text in texts]
        words = TokenizedTexts.split(pa.array(texts, pa.string()), lower=False)
        encodings = list(map(self._remembered.get, words.vocabulary))
        for codes in batched(
            [code for code, encoding in enumerate(encodings) if encoding is None],
            WORDS_PER_CALL,
        ):
            uncached_words = words.vocabulary.take(codes)
            new_encodings = self._spell(uncached_words)
            for code, encoding in zip(codes, new_encodings):
                encodings[code] = encoding
            if len(self._remembered) < MAX_CACHED_WORDS:
                self._remembered.update(
                    pair
                    for pair in zip(uncached_words, new_encodings)
                    if len(pair[0]) <= MAX_CACHED_WORD_LENGTH
                )
        _, offsets_buffer, data_buffer = (
            pa.array(encodings, pa.large_binary()).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(words.codes) + 1)[words.offsets]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(data_buffer, TOKEN_ID_DTYPE, offsets[-1]), offsets

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _spell(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's token ids. Uses a single tokenizer call unless the separator's ids occur within a word's."""
        encodings = self._ids(WORD_SEPARATOR.encode().join(words).decode()).split(
            self._divider
        )
        if len(encodings) == len(words) and not any(
            len(encoding) % TOKEN_ID_DTYPE.itemsize for encoding in encodings
        ):
            return encodings
        return [self._ids(word.decode()) for word in words]


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    chunk_size: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``eos_token_id``, and split the result into chunks of at most ``chunk_size`` tokens.

    ``tokenizer_path`` is the path or URI of a definition for the ``tokenizers`` library. Set ``by_word`` if the tokenizer
    drops whitespace and encodes words and punctuation separately; this gives the same ids several times faster.

    Each chunk has ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids`` (little-endian
    uint32). A null or empty text yields only the EOS token. Each row is treated as a separate document,
    even if its ``doc_id`` is null or duplicated.
    """
    spark = documents.sparkSession
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": files.read_text(spark, tokenizer_path)}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A worker reuses its copy of a broadcast across tasks, so the encoder and its word cache are reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"], by_word
            )
        for batch in split_batches(batches, ENCODE_BATCH_SIZE):
            doc_ids, texts = batch.columns
            ids, offsets = broadcast_state.value["encoder"].encode(texts)
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_offsets = lengths_to_offsets(-(-doc_tokens // chunk_size))
            doc_idx = offsets_to_parent_indices(chunk_offsets)
            start = (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * chunk_size
            length = np.minimum(doc_tokens[doc_idx] - start, chunk_size)
            columns = [
                doc_ids.take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                pack_binary(ids, lengths_to_offsets(length)),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    input_df = documents.select(col("doc_id").cast("long"), "text")
    return select_with_text_last(input_df, ID_COLUMNS).mapInArrow(
        tokenize_partition, TOKEN_CHUNK_SCHEMA
    )
