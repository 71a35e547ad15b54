"""The trade topic: read as key/value bytes with their position, and published by key.

With a Kafka connector on the classpath the topic is read and written through it;
offline, the topic is a folder of Parquet files with the consumer's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA

TOPIC_PARTITIONS = 6


def stream_path(path: str) -> str:
    """Path for a file stream. A single landed file is turned into a glob matching only
    itself, since a stream's base path must be a folder; folders pass unchanged."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: str, streaming: bool = False, starting_offsets: str = "earliest",
               fail_on_data_loss: bool = False, fmt: str = "parquet", kafka_options: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as ``key, value, topic, partition, offset, timestamp, timestampType``.

    ``fmt="kafka"`` subscribes to the topic named ``source`` from ``starting_offsets``,
    tolerating lost offsets unless ``fail_on_data_loss``; ``fmt="parquet"`` reads a
    landed copy of the topic at path ``source`` (a stream over it starts from the
    earliest file). ``(partition, offset)`` identifies a message; gaps are normal.
    """
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", source).option(
            "startingOffsets", starting_offsets
        ).option("failOnDataLoss", str(fail_on_data_loss).lower())
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(source))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source)


def topic_partition(key: str = "key", partitions: int = TOPIC_PARTITIONS):
    """Partition of a message by its key: equal keys always land in the same partition."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")


def partition_messages(messages: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Messages with the partition they are published to, chosen by key."""
    return messages.select("key", "value", topic_partition("key", partitions).alias("partition"))


def write_topic(messages: DataFrame, target: str, fmt: str = "parquet", partitions: int = TOPIC_PARTITIONS,
                kafka_options: dict | None = None, mode: str = "append") -> None:
    """Publish keyed messages so all messages of one key land in the same partition.

    To Kafka, the producer partitions by key. Offline, rows are written under
    ``partition=N/`` folders of ``target``. Each task writes its own rows into the
    partition folders directly, with no shuffle, so a hot symbol does not funnel
    through one task.
    """
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", target)
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    partition_messages(messages, partitions).write.mode(mode).partitionBy("partition").parquet(target)


def publish_topic(messages: DataFrame, target: str, partitions: int = TOPIC_PARTITIONS, block: int = 1 << 16) -> None:
    """Publish messages of another topic to an offline topic that ``read_topic`` can read back.

    Each message gets a partition by its key (one without a key: by its old position) and
    an offset; offsets of a partition run from 0 without gaps. Messages of one key and one
    old partition keep their order. The old position stays in ``source_partition`` and
    ``source_offset``, which ``read_topic`` leaves out.

    Offsets are given out in parallel: messages are counted by blocks of ``block`` old offsets, the
    counts are summed up over the blocks, and each block numbers its own messages from there. So the
    messages are shuffled once, in parts of bounded size, however many have the same key.
    """
    spread = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int"))
    placed = messages.select(
        "key", "value", "topic", "timestamp", "timestampType", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.coalesce(spread, topic_partition("key", partitions)).alias("partition"), F.floor(F.col("offset") / block).alias("block"),
    )
    part = ["partition", "source_partition", "block"]
    before = Window.partitionBy("partition").orderBy("source_partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy(*part).agg(F.count("*").alias("n")).select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy("source_offset")) - 1
    numbered = placed.join(first, part).withColumn("offset", F.col("first") + within)
    numbered.select(*MESSAGE_SCHEMA.names, "source_partition", "source_offset").write.partitionBy("partition").parquet(target)
