"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickbar.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there, so that a lost executor doesn't undo it."""
    checkpoint_root(df.sparkSession)  # sets a folder in local mode where none is named
    return df.checkpoint()
