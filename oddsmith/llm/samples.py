"""Bounded, deterministic samples for training the small classifiers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from oddsmith.llm.batches import select_with_text_last
from oddsmith.llm.frames import deterministic_uniform
from oddsmith.runtime import materialize


def sample_rows(df: DataFrame, sample_size: int, *key: str) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of a unique ``key``. A prefilter avoids a full sort."""
    sample_key = deterministic_uniform("sample", *key)
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 20) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key, *key).limit(sample_size)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, labels other than 0 and 1, and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).select(
        "doc_id", col("label").cast("int")
    )


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample of distinct rows by ``doc_id``, taking the maximum if an id has several texts."""
    joined = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``sample_size`` labelled documents."""
    matched_labels = clean_labels(labels).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return with_texts(
        sample_rows(materialize(matched_labels), sample_size, "doc_id"), documents
    )


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a bounded sample to the driver as an Arrow table sorted by ``doc_id``, with text as the last column.

    Rows are selected in hash order for as long as their untruncated texts fit in ``max_bytes``.
    """
    sample = materialize(
        sample.filter(coalesce(octet_length("text"), lit(0)) <= max_bytes)
    )
    sample_key = deterministic_uniform("fetch", "doc_id")
    keyed_sizes = np.array(
        sorted(
            sample.select(sample_key, coalesce(octet_length("text"), lit(0))).collect()
        )
    ).reshape(-1, 2)
    cutoff = keyed_sizes[np.cumsum(keyed_sizes[:, 1]) > max_bytes, 0].min(initial=1.0)
    other_columns = [name for name in sample.columns if name != "text"]
    return (
        select_with_text_last(sample.filter(sample_key < float(cutoff)), other_columns)
        .toArrow()
        .sort_by("doc_id")
    )
