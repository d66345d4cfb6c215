"""Typed table access.

A table directory holds one Parquet dataset per table, named ``<table>.parquet``.
Every read uses the declared schema, so Catalyst prunes columns and pushes filters
into the scan, and a file whose columns or types differ from the declaration fails
before any data is processed.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, path: str, name: str) -> None:
    """Compare a file's schema with the declaration (column names, order and types)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    exp = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
    if got != exp:
        raise SchemaMismatch(f"{name} at {path}: expected {exp}, found {got}")


# Datasets whose file schema was already found equal to the declaration, keyed by
# path and version, so a replaced dataset is checked again.
_VERIFIED: set[tuple[str, int | str]] = set()


def _version(spark: SparkSession, path: str) -> int | str:
    """The modification time of a local path; elsewhere a digest of the dataset's listing.

    The listing (name, size and time of every file) is taken by one Spark job that opens no file.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.exists(local):
        return os.stat(local).st_mtime_ns
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return str(files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(20,0)"))).first())


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``check`` the schema of every file of the dataset (from its footer metadata)
    must equal the declaration; a dataset found equal once is afterwards read directly with
    the declared schema, which avoids inferring it again.
    """
    path = table_path(tables_dir, name)
    if check:
        version = _version(spark, path)
        if (path, version) not in _VERIFIED:
            df = spark.read.parquet(path)
            check_schema(df, path, name)
            files = df.inputFiles()
            if len(files) > 1:
                with ThreadPool(16) as pool:
                    pool.map(lambda file: check_schema(spark.read.parquet(file), file, name), files)
            _VERIFIED.add((path, version))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy, memoised access to the tables of one directory."""

    def __init__(self, spark: SparkSession, tables_dir: str, check: bool = True):
        self.spark = spark
        self.dir = tables_dir
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name, self.check)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
