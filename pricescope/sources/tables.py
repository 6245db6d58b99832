"""Parquet input tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricescope.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored schema of an input differs from the declared one."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree (nullability aside)."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {_shape(actual)} differs from declared {_shape(declared)}"
        )


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``strict`` the file footer is compared with the declared schema first,
    so an upstream type change stops the job instead of being cast silently.
    """
    declared = TABLES[name]
    path = table_path(tables_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_snapshots")


def read_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_directory")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def read_chain_logos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chain_logos")
