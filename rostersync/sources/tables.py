"""Reading the landed and stored tables of one data folder with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rostersync import schemas
from rostersync.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, ``<root>/<name>.parquet``, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily read tables of one data folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(prepare(spark), root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
