"""Read the Parquet source tables with their declared schemas.

A table folder holds one ``<name>.parquet`` per table. Reads never infer a
schema: the declared one is applied, so Catalyst can prune columns and push
filters into the scan from the first plan on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).order_header``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}
        self._small_tables: dict[str, bool] = {}

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with other DataFrames in place of some tables."""
        other = Tables(self.spark, self.base_dir)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
