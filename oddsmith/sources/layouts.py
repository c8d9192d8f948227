"""On-disk partitioning and clustering for the large tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

# Number of salt buckets per clustering key, regardless of its row count. Salting adds no extra output files.
CLUSTER_SALTS = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: directories partitioned by ``partition_by`` and files sorted by ``cluster_by``.

    ``reserved`` maps columns that only some jobs populate to their data types. Other jobs write them as
    null, so all files in the table share one schema.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    reserved: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The partition column as a tuple, empty if the table is unpartitioned."""
        return (self.partition_by,) if self.partition_by else ()

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition so that rows for the same output file go to the same task, without counting them first.

        The rebalance hint lets Spark coalesce small partitions and split skewed ones, producing evenly sized files.
        It uses compressed size, though, so many identical rows would end up in a single task. To avoid this skew,
        clustering keys are salted, and rows of partitioned tables get eight bytes of incompressible padding.
        """
        if self.partition_by:
            padded_df = df.withColumn(
                "ballast", xxhash64(monotonically_increasing_id())
            )
            return padded_df.hint("rebalance", self.partition_by)
        if self.cluster_by:
            salted_df = df.withColumn("salt", spark_partition_id() % CLUSTER_SALTS)
            return salted_df.hint("rebalance", *self.cluster_by, "salt").drop("salt")
        return df

    def arrange(self, rebalanced_df: DataFrame, *outer_partitions: str) -> DataFrame:
        """Add missing reserved columns to the output of :meth:`spread` and sort within partitions, without a shuffle."""
        missing_cols = {
            name: lit(None).cast(data_type)
            for name, data_type in self.reserved.items()
            if name not in rebalanced_df.columns
        }
        df = rebalanced_df.withColumns(missing_cols)
        sort_cols = (*outer_partitions, *self.partition_columns, *self.cluster_by)
        if self.partition_by:
            return df.sortWithinPartitions(*sort_cols, "ballast").drop("ballast")
        return df.sortWithinPartitions(*sort_cols) if self.cluster_by else df


_SAMPLE_LAYOUT = TableLayout(cluster_by=("sample_role", "orig_year"))
_LAYOUTS = {
    "loans": TableLayout(cluster_by=("orig_year", "property_state")),
    "performance": TableLayout(
        "period_month",
        ("loan_id",),
        reserved={"update_id": "bigint", "received_at": "timestamp"},
    ),
    "winning_updates": TableLayout("period_month"),
    "loan_outcomes": _SAMPLE_LAYOUT,
    "model_base": _SAMPLE_LAYOUT,
}


def get_layout(table: str) -> TableLayout:
    """Return a table's layout. Tables without a registered layout are written as is, without a shuffle."""
    return _LAYOUTS.get(table, TableLayout())
