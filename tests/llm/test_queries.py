"""Tests for every job and pipeline stage on empty tables, edge-case tables and the provided corpus."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

import corpus_pipeline
from oddsmith.llm import batches, queries
from oddsmith.llm.__main__ import main
from oddsmith.llm.frames import stored
from oddsmith.llm.tables import read_table
from oddsmith.runtime import run_concurrently
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, write_tables
from tests.llm.test_credentials import reference_spans
from tests.llm.test_near_duplicates import reference_groups

PER_DOCUMENT_QUERIES = [
    queries.judge_by_rules,
    queries.rate_toxicity,
    queries.scan_secrets,
    queries.scan_personal_data,
    queries.rate_fluency,
    queries.rate_quality,
    queries.group_near_duplicates,
    queries.mix_domains,
    queries.scan_licences,
]
HELD_OUT_FOLDS = {
    queries.rate_toxicity: (2, 4),
    queries.rate_quality: (0, 5),
    queries.rate_fluency: (1, 5),
}
EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, ("en", "de", None)[index % 3])
        for index, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    + [(doc_id, random_text(doc_id), "en") for doc_id in range(60, 80)],
    "labels": [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(-3, 70)]
    + [(None, 1, 1), (70, None, None), (61, 0, 0)],
    "embeddings": [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (50, None),
        (None, [1.0, 1.0]),
        (7, [2.0, 1.0]),
    ],
    "conversations": [
        (index % 3, key, "user", text)
        for index, (key, text) in enumerate(EDGE_CASE_ROWS)
    ],
}
NULL_TABLES = {
    "documents": [(None,), (1,), (1,)],
    "labels": [(None,), (1,), (1, 1, 1)],
    "embeddings": [(None,), (0,)],
    "conversations": [(None,), (1,), (1,)],
}


@pytest.mark.parametrize(
    "tables", [{}, NULL_TABLES, EDGE_CASE_TABLES], ids=["empty", "nulls", "awkward"]
)
def test_all_jobs_and_stages_handle_empty_null_and_edge_case_input(
    spark, tmp_path, tables
):
    input_dir = write_tables(tmp_path, **tables)
    documents = read_table(spark, input_dir, "documents")
    id_counts = Counter(row[0] for row in tables.get("documents", ()))
    jobs = {job: partial(job, spark, input_dir) for job in queries.JOBS}
    jobs |= {
        stage: partial(stage, spark, documents, input_dir)
        for _, stage in corpus_pipeline.STAGES
    }
    results = dict(
        zip(
            jobs,
            run_concurrently(
                spark, *[lambda job=job: job().toArrow() for job in jobs.values()]
            ),
        )
    )
    for job in PER_DOCUMENT_QUERIES:
        assert Counter(results[job]["doc_id"].to_pylist()) == id_counts, job
    for job in (queries.rate_toxicity, queries.rate_quality):
        assert all(0 <= score <= 1 for score in results[job]["score"].to_pylist())
    for job in (queries.pack_documents, corpus_pipeline.pack):
        assert (
            Counter(
                row["doc_id"] for row in results[job].to_pylist() if row["start"] == 0
            )
            == id_counts
        )
    assert results[queries.nearest_neighbours]["vec_id"].to_pylist() == (
        [7] if tables is EDGE_CASE_TABLES else []
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert results[stage].column_names == documents.columns
        assert Counter(results[stage]["doc_id"].to_pylist()) <= id_counts
        assert set(
            results[stage]["kept"].to_pylist() + results[stage]["rate"].to_pylist()
        ) <= {"extra"}


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, given_labels):
    documents = read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        documents = stored(stage(spark, documents, corpus_dir))
        results.append(documents.collect())
    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in rows} for rows in results[:-1]
    )
    assert {
        given_labels[doc_id]["quality"] for doc_id in filtered if doc_id in given_labels
    } == {1}
    groups = reference_groups((doc_id, row.text) for doc_id, row in filtered.items())
    assert (
        deduplicated.keys()
        == {doc_id for doc_id, _, _, is_kept in groups if is_kept}
        != filtered.keys()
    )
    ids_with_secrets = {
        doc_id for doc_id, row in deduplicated.items() if reference_spans(row.text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    }
    assert not any(
        reference_spans(row.text) or row.n_chars != len(row.text)
        for row in redacted.values()
    )
    before, after = (
        Counter(row.lang for row in rows.values()) for rows in (redacted, mixed)
    )
    assert (
        after["en"] < 0.6 * before["en"]
        and after["es"] > 0.85 * before["es"]
        and mixed.items() <= redacted.items()
    )
    assert {row.doc_id for row in results[-1]} == mixed.keys()
    assert documents.filter(crc32("ids") != col("ids_crc32")).isEmpty()


@pytest.mark.parametrize("job", HELD_OUT_FOLDS)
def test_held_out_fold_does_not_leak_into_training(
    spark, corpus_dir, given_texts, given_labels, tmp_path, job
):
    (fold, n_folds), label_columns = HELD_OUT_FOLDS[job], ("quality", "toxic")
    held_out_ids = {
        doc_id
        for doc_id in given_texts
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }
    flipped_labels = [
        (doc_id, *(row[name] ^ (doc_id in held_out_ids) for name in label_columns))
        for doc_id, row in given_labels.items()
    ]
    replaced_ids = held_out_ids if job is queries.rate_fluency else set()
    texts = [
        (doc_id, random_text(doc_id) if doc_id in replaced_ids else text)
        for doc_id, text in given_texts.items()
    ]
    input_dirs = corpus_dir, write_tables(
        tmp_path, documents=texts, labels=flipped_labels
    )
    before, after = run_concurrently(
        spark, *[lambda path=path: job(spark, path).collect() for path in input_dirs]
    )
    assert {row.doc_id for row in before if row.held_out} == held_out_ids
    scores = [
        {row.doc_id: row.score for row in rows if row.doc_id not in replaced_ids}
        for rows in (before, after)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)


def test_cli_writes_output_and_refuses_to_overwrite(spark, tmp_path, output):
    args = [
        "nearest_neighbours",
        "--input",
        write_tables(tmp_path, **EDGE_CASE_TABLES),
        "--output",
        output,
    ]
    main(args)
    assert spark.read.parquet(output).select("query_id", "vec_id").collect() == [(0, 7)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_batch_byte_limit_applies_unless_already_configured(spark):
    spark.conf.set(batches.BATCH_BYTES_SETTING, "32m")
    batches.limit_batch_bytes(spark)
    assert spark.conf.get(batches.BATCH_BYTES_SETTING) == "32m"
    spark.conf.unset(batches.BATCH_BYTES_SETTING)
    batches.limit_batch_bytes(spark)
    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda iterator: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in iterator
        ),
        "size long",
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 3 * batches.BLOCK_BYTES


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_interrupted_build_resumes_from_failed_stage(
    spark, tmp_path, output, monkeypatch
):
    def raise_connection_error(*args, **kwargs):
        raise ConnectionError("The cluster is gone.")

    input_dir = write_tables(
        tmp_path,
        documents=[(doc_id, random_text(doc_id % 30), "en") for doc_id in range(40)],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(queries, "language_rates", raise_connection_error)
        corpus_pipeline.build_training_set(spark, input_dir, output)
    checkpoint_files = set(Path(output).glob("*/*.parquet"))
    assert {file.parent.name for file in checkpoint_files} == {
        "quality_rules",
        "near_duplicates",
        "secret_scans",
    }
    sequences = corpus_pipeline.build_training_set(spark, input_dir, output).collect()
    chunks = spark.read.parquet(f"{output}/packing").collect()
    assert all(file.exists() for file in checkpoint_files)
    assert (
        sum(row.n_tokens for row in sequences) == sum(row.length for row in chunks) > 0
    )
    assert {row.doc_id for row in chunks} <= set(range(30))
