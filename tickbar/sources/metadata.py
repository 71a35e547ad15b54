"""The asset dimension: a hand-kept, headered CSV of symbol, name and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import resolve_metadata
from ..schemas import METADATA_SCHEMA


def read_metadata_rows(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw dimension rows, every column as text under a fixed schema (never inferred)."""
    if fmt == "csv":
        return spark.read.schema(METADATA_SCHEMA).option("header", "true").csv(path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in METADATA_SCHEMA.fields])


def read_metadata(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """One row per exact symbol with its description, or NULLs and ``conflict`` when its
    distinct rows disagree; exact repeats count once."""
    return resolve_metadata(read_metadata_rows(spark, path, fmt))
