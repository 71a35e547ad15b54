"""Landed feed frames: one text frame per row, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FRAME_SCHEMA
from .topic import stream_path


def read_frames(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames as ``received_at, connection, value``, text exactly as landed.

    ``fmt="parquet"`` reads landed tables with those columns; ``fmt="text"`` reads raw
    text files, one frame per line, with the file name as the connection and no
    receive time. ``streaming=True`` returns a streaming DataFrame over the same
    folder; new files are picked up as they land.
    """
    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        if streaming and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.text(path)
        return raw.select(
            F.lit(None).cast("timestamp").alias("received_at"),
            F.input_file_name().alias("connection"),
            F.col("value"),
        )
    if streaming:
        reader = spark.readStream.schema(FRAME_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(path)).select("received_at", "connection", "value")
    return spark.read.schema(FRAME_SCHEMA).parquet(path).select("received_at", "connection", "value")
