"""Session helpers: where jobs may write, and how tables are located."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialize intermediate tables or keep streaming checkpoints
    write below this folder. It has to be set by whoever starts the session; a
    machine-local temporary folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        # Local mode runs every task in this process, so a folder of this machine is shared.
        root = tempfile.mkdtemp(prefix="tickbar-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickbar/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row work (JSON parsing, Avro decoding).

    A batch scan yields one task per file split, which suits tables of many files. A few
    large files that can't be split leave most cores idle: set the session's
    ``spark.tickbar.spreadPartitions`` to the number of tasks wanted then, at the price of
    a shuffle of the input. Unset, the plan has no such shuffle. Streams are left as they are.
    """
    partitions = df.sparkSession.conf.get("spark.tickbar.spreadPartitions", None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))
