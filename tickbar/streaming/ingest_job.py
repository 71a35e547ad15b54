"""The ingest job run continuously: frames are conformed and published as they land.

Each micro-batch splits its frames in one pass: accepted frames become keyed, framed
Avro messages under ``outcome=accepted/partition=N/`` and rejected frames go to
``outcome=rejected/`` with their reason. The file sink records each committed batch in
its metadata log and the source offsets live in the checkpoint, so after a stop and
restart no frame's message is lost or published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import ingest_outcomes
from ..sources.topic import TOPIC_PARTITIONS


def start_ingest_job(frames: DataFrame, schema_id: int, schema_text: str, target: str, checkpoint: str,
                     partitions: int = TOPIC_PARTITIONS, trigger: dict | None = None) -> StreamingQuery:
    """Start publishing a stream of frames to the offline topic folder ``target``."""
    out = ingest_outcomes(frames, schema_id, schema_text, partitions)
    return (
        out.writeStream.format("parquet")
        .partitionBy("outcome", "partition")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def published_messages(spark: SparkSession, target: str) -> DataFrame:
    """Messages the job has committed, read through the sink's metadata log."""
    return spark.read.parquet(target).where(F.col("outcome") == "accepted").select("key", "value", "partition")


def quarantined_frames(spark: SparkSession, target: str) -> DataFrame:
    """Frames the job rejected, with their reason."""
    return spark.read.parquet(target).where(F.col("outcome") == "rejected").select(
        "received_at", F.col("frame").alias("value"), "reject_reason"
    )
