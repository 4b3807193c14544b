"""Reading source tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warden.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == declared or found.simpleString() == declared.simpleString()


def bind_schema(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the declared columns of df by name, failing on a missing or mistyped one.

    Extra stored columns are ignored; column order follows the declaration.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read source `name` from `<base_dir>/<name>.parquet`, bound to its declared schema."""
    return bind_schema(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name], name)


class Sources:
    """Lazily read source tables of one folder; each table is read at most once per object."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy whose named tables are replaced by the given DataFrames."""
        other = Sources(self.spark, self.base_dir)
        other._cache.update(self._cache)
        other._cache.update(tables)
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
