"""Input sources for the five entities: a refreshed warehouse or a directory of raw Parquet tables.

Warehouse tables are deduplicated once for all jobs. Raw tables are cleaned on read.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import CONTRACTS, LINES, Entity
from tallyard.plans import cleaning
from tallyard.plans.counting import WeightedLines
from tallyard.sources.tables import read_raw
from tallyard.storage.warehouse import Warehouse


class Inputs(ABC):
    """Interface for reading a job's input tables."""

    @abstractmethod
    def raw(self, entity: Entity) -> DataFrame:
        """Return the entity's staged rows as strings, including duplicates and invalid values."""

    @abstractmethod
    def cleaned(self, entity: Entity, through: str | None = None) -> DataFrame:
        """Return one typed record per business key, with the entity's columns up to and including `through`."""

    @abstractmethod
    def counted_lines(self, through: str | None = None) -> WeightedLines:
        """Return the cleaned order lines, weighted for mart aggregation."""


class RawTables(Inputs):
    """Inputs read from a directory with one raw Parquet table per entity."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def raw(self, entity: Entity) -> DataFrame:
        return read_raw(self.spark, self.folder, entity)

    def cleaned(self, entity: Entity, through: str | None = None) -> DataFrame:
        return cleaning.cleaned(self.raw(entity), entity, through)

    def counted_lines(self, through: str | None = None) -> WeightedLines:
        return WeightedLines(self.cleaned(LINES, through), self.raw(CONTRACTS))


class StoredLayers(Inputs):
    """Inputs read from the staging and cleaned layers of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def raw(self, entity: Entity) -> DataFrame:
        return self.warehouse.stg.read(entity.name)

    def cleaned(self, entity: Entity, through: str | None = None) -> DataFrame:
        layer = self.warehouse.dds
        df = layer.read(entity.name)
        if entity is LINES and layer.notes[cleaning.LINES_MULTIPLIED_KEY]:
            df = layer.scan(layer.tables[LINES.name].parts([cleaning.FIRST_COPIES]))
        return df.select(*entity.columns_through(through))

    def counted_lines(self, through: str | None = None) -> WeightedLines:
        lines = self.warehouse.dds.read(LINES.name)
        return WeightedLines(
            lines.select(*LINES.columns_through(through), "contract_flag")
        )


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the tables in `data_dir`, which is either a warehouse or a directory of raw Parquet tables."""
    if Warehouse.exists(spark, data_dir):
        return StoredLayers(Warehouse(spark, data_dir))
    return RawTables(spark, data_dir)
