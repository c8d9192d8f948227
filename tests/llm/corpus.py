"""Builders for small test corpora. All texts, chat turns, toxic content and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from oddsmith.runtime import create_local_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "length",
    "row",
    "label",
    "rate",
    "count",
    "spans",
    "Rank",
    "_text",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int = 120, letters: str = "aeioulmnrst") -> str:
    """Generate sentences and lines of random words, some of which occur frequently."""
    rng = random.Random(seed)
    separators = [" "] * 17 + [". ", ". ", ".\n"]
    word_lengths = rng.choices([1, 2, 2, 3, 5, 6, 7, 8], k=num_words)
    return "".join(
        "".join(rng.choices(letters, k=length)) + rng.choice(separators)
        for length in word_lengths
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tTHREE\r\nfour",
    "ÉCOLE École école İstanbul ΟΔΟΣ é ́a",
    "no break em\u0085next\x1cfile \x00 nul",
    "😀 emoji 😀 emoji 😀 emoji 住所 <|endoftext|> it's 1234",
    "a b c a b c a b c d\nline #1 $2 <b>|\nline #1 $2 <b>|\n \n \nline #1 $2 <b>|\r",
    "x" * 20_000,
    "again " * 30_000,
    random_text(0, 60_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (None, random_text(1)),
    (None, None),
    (50, random_text(2)),
    (50, random_text(2)),
]


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns that collide with output column names."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr(*[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS], "*")


def make_conversations_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (conv_id, turn, role, text) rows, with extra columns that collide with internal names."""
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "position",
        "segment",
        "cost",
        "depth",
        "content",
    )
    return df.selectExpr(*[f"'extra' AS `{name}`" for name in extra_columns], "*")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, label) rows."""
    return create_local_df(spark, rows, "doc_id long, label int")


def write_tables(corpus_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables to a directory and return its path. Omitted tables are empty; omitted fields are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, ())], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
