"""Pipeline from a web crawl to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including extra
columns of any name. No stage truncates long texts, and an empty input produces an empty output.
The stages share executors and their memory usage accumulates, so Python stages cap the session's Arrow batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from oddsmith.llm import (
    credentials,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    queries,
)
from oddsmith.llm.batches import limit_batch_bytes
from oddsmith.llm.frames import stored
from oddsmith.llm.tables import read_labels, read_table
from oddsmith.sources.inputs import input_fingerprint
from oddsmith.sources.progress import Stage, run_stages
from oddsmith.sources.warehouse import REPLACE, TableChange, Warehouse


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct, so operator outputs cannot overwrite its fields."""
    return docs.select(*columns, struct("*").alias("row"))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed checks or a rule learned from the quality labels.

    Null and empty texts fail because they have no words. Duplicate rows, and rows without an id or a label, are
    each evaluated on their text. If there are no usable labels, only the fixed checks apply.
    """
    rules = quality_rules.learn_rules(docs, read_labels(spark, sf_dir, "quality"))
    return (
        quality_rules.apply_rules(_with_row_struct(docs, "text"), rules, keep=["row"])
        .filter("kept")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The row with the smallest id is kept, with ties broken by the greatest text. Null and empty texts are never
    treated as duplicates, and all rows without an id are kept.
    """
    limit_batch_bytes(spark)
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder and update ``n_chars``.

    All rows are kept, including duplicates. Overlapping credentials share one placeholder. Rows without
    credentials, including those with null or empty text, are unchanged.
    """
    limit_batch_bytes(spark)
    return credentials.redact_secrets(
        docs, credentials.train_format_model(credentials.label_tokens(docs))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample high-resource languages to balance the mix, retaining at least half of the words.

    Nothing is upsampled. Low-resource languages and monolingual corpora are kept in full. Texts without words are
    dropped. A missing ``lang`` is inferred from the text, and duplicate rows are kept or dropped together.
    """
    rates = queries.language_rates(
        _with_row_struct(docs, "doc_id", "text", "lang"),
        max_rate=1.0,
        keep=["doc_id", "row"],
    )
    return mixing.explode_copies(rates).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece of token ids a position in a training sequence.

    Long texts are split into pieces, and a null or empty text yields only the end token. Duplicate rows and rows
    without an id are all packed.
    """
    limit_batch_bytes(spark)
    return packing.pack_pieces(
        queries.tokenize_with_checksums(docs), queries.CONTEXT_LENGTH
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.assemble_sequences(pieces, queries.CONTEXT_LENGTH)


def build_training_set(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result as a table in ``output`` and return the final table, the padded ``sequences``.

    A rerun after a failure resumes from the first incomplete stage. If the document or label files have changed,
    the pipeline restarts from the beginning and the old tables are moved to ``_superseded``.
    """
    warehouse = Warehouse(spark, output)
    steps = [*STAGES, ("sequences", _assemble_sequences)]

    def run_step(index: int) -> None:
        name, stage = steps[index]
        docs = (
            warehouse.read(steps[index - 1][0])
            if index
            else read_table(spark, sf_dir, "documents")
        )
        warehouse.publish(
            [
                TableChange(
                    warehouse.draft(name, stage(spark, docs, sf_dir)), name, REPLACE
                )
            ]
        )

    fingerprint = input_fingerprint(spark, sf_dir, "documents", "labels")
    stages = [
        Stage(name, partial(run_step, index), fingerprint, (name,))
        for index, (name, _) in enumerate(steps)
    ]
    run_stages(warehouse, "build_training_set", stages)
    return warehouse.read("sequences")
