"""A merge-on-read table that writes upserts as layers, so write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from oddsmith.runtime import create_local_df
from oddsmith.sources.warehouse import Warehouse

LAYERS_PER_LEVEL = 8


class _Level(NamedTuple):
    layers: int = 0
    bank: int = 0


@dataclass(frozen=True)
class LayeredTable:
    """An LSM-style table with the given ``schema``, reduced to one row per key by ``combine``.

    ``combine`` must be insensitive to row order and duplicates, which makes adding a batch idempotent.
    Compaction is tiered: eight layers at one level are merged into one layer at the next. Each row is
    therefore rewritten once each time the table grows eightfold.

    Each level is double-buffered across two sets of directories (banks), so a compacted layer is not overwritten until
    the other bank is full. A DataFrame from :meth:`read` therefore stays valid for at least eight more batches.
    """

    store: Warehouse
    name: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def add(self, batch: DataFrame) -> None:
        """Upsert a batch atomically. Readers see the new layer only once it is fully written and in the manifest."""
        levels = [*self._levels(), _Level()]
        target_level = next(
            index
            for index, level in enumerate(levels)
            if level.layers < LAYERS_PER_LEVEL - 1
        )
        merged_df = self.combine(
            batch.unionByName(self._read(levels[:target_level]))
            if target_level
            else batch
        )
        layer_count, bank = levels[target_level]
        self.store.replace(
            self._layer(target_level, bank, layer_count),
            merged_df.select(*self.schema.names),
        )
        levels[: target_level + 1] = [
            *(_Level(0, 1 - level.bank) for level in levels[:target_level]),
            _Level(layer_count + 1, bank),
        ]
        layer_counts, banks = zip(
            *(levels if levels[-1].layers else levels[:-1]), strict=True
        )
        self.store.write_document(
            self._manifest, {"layers_by_level": layer_counts, "bank_by_level": banks}
        )

    def read(self) -> DataFrame:
        """Merge all layers and return the current rows. The result is empty before the first batch."""
        return self.combine(self._read(self._levels()))

    @property
    def _manifest(self) -> str:
        return f"{self.name}/_layers.json"

    def _layer(self, level: int, bank: int, layer_index: int) -> str:
        return f"{self.name}/layer-{level}-{bank * LAYERS_PER_LEVEL + layer_index}"

    def _levels(self) -> list[_Level]:
        manifest = (
            self.store.read_document(self._manifest)
            if self.store.exists(self._manifest)
            else {}
        )
        return list(
            map(
                _Level,
                manifest.get("layers_by_level", ()),
                manifest.get("bank_by_level", repeat(0)),
            )
        )

    def _read(self, levels: list[_Level]) -> DataFrame:
        layer_names = [
            self._layer(level, bank, layer_index)
            for level, (layer_count, bank) in enumerate(levels)
            for layer_index in range(layer_count)
        ]
        if not layer_names:
            return create_local_df(self.store.spark, [], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(
            *map(self.store.path, layer_names)
        )
