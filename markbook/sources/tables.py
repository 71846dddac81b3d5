"""Typed scans of the operational tables.

Every table is read with its declared schema (``schemas.TABLE_SCHEMAS``). A
column whose stored type differs from the declared one fails the scan rather
than being converted, so a changed upstream type is noticed at load time.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS


class SchemaMismatch(TypeError):
    """A source column is missing or stored with another type than declared."""


def conform(df: DataFrame, schema: StructType, name: str, *, strict: bool = True) -> DataFrame:
    """Select the declared columns in declared order.

    A missing column raises ``SchemaMismatch``, and with ``strict`` a differing
    type too; otherwise values are cast to the declared type (for sources such
    as JDBC whose driver types differ by vendor).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            if strict:
                raise SchemaMismatch(
                    f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}")
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, source: str | Mapping[str, Any], name: str) -> DataFrame:
    """Read one table from a folder of Parquet files or a relational store.

    ``source`` is either a folder holding ``<name>.parquet`` or a mapping of
    JDBC options (``url``, ``user``, ``password``, optional ``schema`` prefix).
    Its entry ``tables`` may hold further options for single tables, such as
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` to
    read one in parallel by a column of its own. Filters and column choices made
    later are pushed into either source by the optimizer.
    """
    schema = TABLE_SCHEMAS[name]
    if isinstance(source, str):
        return conform(spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet"), schema, name)
    options = {"preferTimestampNTZ": "true", **dict(source)}
    options |= options.pop("tables", {}).get(name, {})
    prefix = options.pop("schema", None)
    table = f"{prefix}.{name}" if prefix else name
    df = spark.read.format("jdbc").options(dbtable=table, **options).load()
    renamed = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    return conform(renamed, schema, name, strict=False)


class Tables:
    """The operational tables of one source, loaded lazily on first use."""

    def __init__(self, spark: SparkSession, source: str | Mapping[str, Any] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, TABLE_SCHEMAS[name], name)

    @classmethod
    def load(cls, spark: SparkSession, source: str | Mapping[str, Any]) -> "Tables":
        return cls(spark, source=source)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables given as DataFrames; any table not given is empty."""
        return cls(spark, source=None, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.source is None:
                df = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
            else:
                df = scan_table(self.spark, self.source, name)
            self._frames[name] = df
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy with one table replaced, e.g. by a filtered or streamed batch."""
        copy = Tables(self.spark, self.source)
        copy._frames = dict(self._frames)
        copy._frames[name] = conform(df, TABLE_SCHEMAS[name], name)
        return copy

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    names = TABLE_NAMES
