"""Base class for write targets, handling save modes, data layout and written row counts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import InvalidRequestError, TargetExistsError
from loadbay.formats import (
    ERROR_IF_EXISTS_MODES,
    SAVE_MODES,
    validate_choice,
    require_connector,
    get_source_name,
    get_write_options,
)
from loadbay.frames import quoted
from loadbay.operators.layout import Layout
from loadbay.session import scoped_settings


@dataclass(frozen=True)
class Target(ABC):
    """A table that can be written and read back. ``location`` is its path or catalog name."""

    spark: SparkSession
    location: str
    schema: StructType
    layout: Layout = Layout()
    _: KW_ONLY
    format: str = "parquet"
    codec: str | None = None

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the target exists for the purpose of save mode checks."""

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Read the stored rows, with no guaranteed column order."""

    @abstractmethod
    def _save(self, prepared_df: DataFrame, mode: str) -> None:
        """Write a DataFrame that already has the layout applied."""

    def read(self) -> DataFrame:
        """Read the table with the schema's column order and types, including partition columns."""
        return self._scan().selectExpr(*map(quoted, self.schema.names))

    def write(self, rows: DataFrame, mode: str = "errorifexists") -> int:
        """Apply the layout, write the rows, and return the number of rows written.

        If the target exists, 'errorifexists' and 'error' raise :class:`TargetExistsError`, 'ignore' does
        nothing, 'append' adds to it, and 'overwrite' replaces the entire table.
        """
        validate_choice("save mode", mode, SAVE_MODES)
        require_connector(self.spark, self.format)
        if mode in ERROR_IF_EXISTS_MODES and self.exists():
            raise TargetExistsError(self.location)
        if mode == "ignore" and self.exists():
            return 0
        return self._lay_out_and_count(
            rows, lambda prepared_df: self._save(prepared_df, mode)
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Reorder columns to match the schema. Raise on mismatched names or types, which would corrupt the table."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(rows.dtypes) != expected_types:
            mismatches = sorted(set(rows.dtypes) ^ set(expected_types.items()))
            raise InvalidRequestError(
                f"the rows do not have the columns of {self.location}: {mismatches}"
            )
        return (
            rows
            if rows.columns == self.schema.names
            else rows.selectExpr(*map(quoted, self.schema.names))
        )

    def _lay_out_and_count(
        self, rows: DataFrame, save: Callable[[DataFrame], None]
    ) -> int:
        # Count after the shuffle: a map stage retried after executor loss would double-count rows.
        observation = Observation()
        with scoped_settings(rows.sparkSession, self.layout.settings(rows)):
            observed_df = self.layout.distribute(self.conform(rows)).observe(
                observation, F.count("*").alias("n_rows")
            )
            save(self.layout.sort(observed_df))
        return observation.get["n_rows"]

    def _writer(self, prepared_df: DataFrame, mode: str) -> DataFrameWriter:
        writer = prepared_df.write.format(get_source_name(self.format)).mode(mode)
        writer = writer.options(
            **get_write_options(self.format, self.codec),
            partitionOverwriteMode="static",
        )
        if self.format == "delta" and mode == "overwrite":
            writer = writer.option("overwriteSchema", True)
        if self.layout.max_file_rows is not None:
            writer = writer.option("maxRecordsPerFile", self.layout.max_file_rows)
        return (
            writer.partitionBy(*self.layout.partition_by)
            if self.layout.partition_by
            else writer
        )
