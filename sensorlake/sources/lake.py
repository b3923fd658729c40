"""Directory layout of the Bronze, Silver and Gold layers under a common root."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from sensorlake import schemas
from sensorlake.sources import files
from sensorlake.sources.tables import DELTA, Table
from sensorlake.sources.versioned import VersionedTable

_SCHEMAS = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
LAYERS = tuple(_SCHEMAS)


class Layer(NamedTuple):
    """A table and the checkpoint location of the stream that writes it. The two must be managed together."""

    table: Table | VersionedTable
    checkpoint: str


def open_layer_table(
    spark: SparkSession, layer: str, path: str, table_format: str = "parquet"
) -> Table | VersionedTable:
    """Open a layer's table at ``path``. Only Delta can overwrite Gold in place; otherwise Gold is versioned Parquet."""
    if layer == "gold" and table_format != DELTA:
        return VersionedTable(spark, path, schemas.GOLD)
    return Table(spark, path, _SCHEMAS[layer], table_format)


@dataclass(frozen=True)
class Lake:
    """A medallion lake that stores each layer's ``table`` and ``checkpoint`` in ``<root>/<layer>/generation-<n>``."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    def bronze(self) -> Layer:
        """Return the Bronze layer: one typed, unvalidated row per message."""
        return self.layer("bronze")

    def silver(self) -> Layer:
        """Return the Silver layer: validated, labelled readings."""
        return self.layer("silver")

    def gold(self) -> Layer:
        """Return the Gold layer: means and counts per zone and hour of day."""
        return self.layer("gold")

    def layer(self, name: str) -> Layer:
        """Return the current generation of a layer."""
        folder = self._folder(name)
        return Layer(
            open_layer_table(self.spark, name, f"{folder}/table", self.format),
            f"{folder}/checkpoint",
        )

    def create(self) -> None:
        """Create any missing tables so that the stages can start in any order."""
        for name in LAYERS:
            self.layer(name).table.create()

    def reset(self, *layers: str) -> tuple[str, ...]:
        """Reset the given layers to a new generation with an empty table and checkpoint. Stop their streams first.

        Downstream layers are also reset to avoid double-counting replayed rows. Nothing is deleted: earlier
        generations stay on disk until they are removed manually. Returns the names of the layers that were reset.
        """
        if not layers or not set(layers) <= set(LAYERS):
            raise ValueError(f"choose layers from {LAYERS}")
        affected_layers = LAYERS[min(map(LAYERS.index, layers)) :]
        # Reset downstream layers first, so an interruption never leaves stale aggregates downstream of a new source.
        for layer in reversed(affected_layers):
            files.make_folder(self.spark, self._folder(layer, ahead=1))
        self.create()
        return affected_layers

    def _folder(self, layer: str, ahead: int = 0) -> str:
        generation_names = files.list_names(
            self.spark, f"{self.root}/{layer}", "generation-*"
        )
        current_generation = max(
            (int(name.rpartition("-")[2]) for name in generation_names), default=1
        )
        return f"{self.root}/{layer}/generation-{current_generation + ahead}"
