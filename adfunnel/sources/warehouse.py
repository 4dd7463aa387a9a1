"""Reads the input tables with their declared schemas, in batch or as streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from adfunnel.functions.dates import DateRange
from adfunnel.session import run_concurrently
from adfunnel.sources.schemas import FACT_TABLES, SCHEMAS, visits_schema

CATALOG = "catalog"
FUNNEL_TOUCH_FIELDS = ("category_id", "adview_count", "lead_count")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


@dataclass(frozen=True, eq=False)
class Sources:
    """The input tables at one location.

    `location` is a folder holding `<table>.<format>` files or folders, or a database name if `format`
    is "catalog". `columns` maps, per table, the source's column names to the declared ones.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    streaming: bool = False
    event_filters: tuple[Column, ...] = ()
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def as_streams(self) -> Sources:
        """Return a copy that reads the fact tables as streams."""
        return replace(self, streaming=True)

    def as_loaded_by(self, as_of: datetime) -> Sources:
        """Return a point-in-time view that excludes events ingested after `as_of`."""
        return replace(
            self, event_filters=(*self.event_filters, col("loaded_at") <= as_of)
        )

    def dated_within(self, date_ranges: Iterable[DateRange]) -> Sources:
        """Return a copy that reads only events dated within one of the `date_ranges`."""
        date_filter = reduce(or_, (date_range.covers() for date_range in date_ranges))
        return replace(self, event_filters=(*self.event_filters, date_filter))

    def overriding(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, overrides={**self.overrides, **tables})

    def pinned(self) -> Sources:
        """Return a copy that snapshots the fact tables' file listings, so no reader sees rows that land later."""
        return self.overriding(
            visits=self.visits(), leads=self.read("leads"), spend=self.read("spend")
        )

    def path(self, name: str) -> str:
        if self.format == CATALOG:
            return f"{self.location}.{name}"
        return f"{self.location.rstrip('/')}/{name}.{self.format}"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared columns in schema order."""
        df = (
            self.overrides[name]
            if name in self.overrides
            else self._scan(name, schema or SCHEMAS[name])
        )
        if self.event_filters and name in FACT_TABLES:
            df = df.filter(reduce(and_, self.event_filters))
        return df

    def visits(self, touch_fields: Iterable[str] = FUNNEL_TOUCH_FIELDS) -> DataFrame:
        """Read the visits, pruning their touches to `touch_fields` for file sources."""
        return self.read("visits", visits_schema(touch_fields))

    def is_plain_files(self, name: str) -> bool:
        """Return whether a table is an unfiltered batch file source, so that its file listing shows every change."""
        return (
            self.format != CATALOG
            and name not in self.overrides
            and not self.event_filters
            and not self.streaming
        )

    def scan_files(self, name: str) -> DataFrame:
        """Read a table's files with the source column names, keeping the `_metadata` column accessible."""
        source_schema = self._under_source_names(
            name, StructType.fromDDL(SCHEMAS[name])
        )
        return self.spark.read.load(self.path(name), self.format, source_schema)

    def declared(self, name: str, *columns: str) -> list[Column]:
        """Return columns of `scan_files` aliased to their declared names."""
        source_names = self._source_names(name)
        return [
            col(f"`{source_names.get(column, column)}`").alias(column)
            for column in columns
        ]

    def verify(self, names: Iterable[str]) -> None:
        """Raise `SchemaMismatchError` listing every declared column that is missing or has the wrong type.

        A plain read would turn a missing column into nulls, so call this before a job that writes.
        """
        checks = [
            partial(self._mismatches, name)
            for name in names
            if name not in self.overrides
        ]
        errors = [
            error
            for table_errors in run_concurrently(self.spark, checks)
            for error in table_errors
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _scan(self, name: str, schema: str) -> DataFrame:
        declared_schema = StructType.fromDDL(schema)
        source_schema = self._under_source_names(name, declared_schema)
        reader = (
            self.spark.readStream
            if self.streaming and name in FACT_TABLES
            else self.spark.read
        )
        if self.format == CATALOG:
            df = reader.table(self.path(name))
        else:
            df = reader.load(self.path(name), self.format, source_schema)
        if df.columns == source_schema.names == declared_schema.names:
            return df
        return df.select(*(f"`{column}`" for column in source_schema.names)).toDF(
            *declared_schema.names
        )

    def _source_names(self, name: str) -> dict[str, str]:
        return {
            declared_name: source_name
            for source_name, declared_name in self.columns.get(name, {}).items()
        }

    def _under_source_names(self, name: str, declared_schema: StructType) -> StructType:
        source_names = self._source_names(name)
        return StructType(
            [
                StructField(source_names.get(f.name, f.name), f.dataType)
                for f in declared_schema
            ]
        )

    def _mismatches(self, name: str) -> list[str]:
        reader, path = self.spark.read, self.path(name)
        df = (
            reader.table(path)
            if self.format == CATALOG
            else reader.load(path, self.format)
        )
        actual_types = dict(_leaf_types(name, df.schema))
        expected_types = _leaf_types(
            name, self._under_source_names(name, StructType.fromDDL(SCHEMAS[name]))
        )
        return [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in expected_types
            if actual_types.get(column) != expected_type
        ]


def _leaf_types(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every leaf field in `data_type`, such as `visits.touches[].lead_count`."""
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from _leaf_types(f"{path}.{struct_field.name}", struct_field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _leaf_types(f"{path}[]", data_type.elementType)
    else:
        yield path, data_type.simpleString()
