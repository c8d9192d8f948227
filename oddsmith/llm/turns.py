"""Shared helpers for the conversation operators, which take rows of ``conv_id``, ``turn``, ``role`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)

# Maximum number of turns per shuffled row, regardless of conversation length.
TURNS_PER_SEGMENT = 256


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Select the four turn columns, drop rows with a null ``conv_id``, and replace a null role or text with an empty string."""
    string_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    numeric_columns = [col(name).cast("long") for name in ("conv_id", "turn")]
    return conversations.select(*numeric_columns, *string_columns).dropna(
        subset="conv_id"
    )


def content_digest() -> Column:
    """Return the hex SHA-256 digest of a normalized turn's role and text."""
    return sha2(concat_ws(" ", octet_length("role"), "role", "text"), 256)


def collect_ordered(order_col: str, value: Column) -> Column:
    """Aggregate the values of a bounded group into an array ordered by ``order_col``."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
