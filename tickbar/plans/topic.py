"""Jobs over the trade topic and the schema registry, and the frame-to-topic ingest job.

Each job takes a session and the folder holding ``trade_messages.parquet``,
``schema_versions.parquet`` and ``trade_frames.parquet``. Jobs that write (the ingest
job, the topic publisher) write below a fresh folder of the session's checkpoint root
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators import ingest as ig
from ..operators import topic as tp
from ..operators.evolution import read_evolved
from ..schemas import MESSAGE_SCHEMA
from ..session import new_run_dir, read_table, table_path
from ..sources.frames import read_frames
from ..sources.topic import TOPIC_PARTITIONS, publish_topic, read_topic as _read_topic, write_topic as _write_topic

# Topic whose value subject the registry holds for trades.
TRADE_TOPIC = "market_trades"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_topic(spark, table_path(tables_dir, "trade_messages"))


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schema_versions")


def subject_schema(spark: SparkSession, tables_dir: str, version: int | None = None, topic: str = TRADE_TOPIC):
    """``(schema_id, schema)`` of one version of the trade value subject (latest if None)."""
    rows = tp.subject_versions(_registry(spark, tables_dir), topic)
    if not rows:
        raise LookupError(f"no schema registered under subject {tp.value_subject(topic)!r}")
    row = rows[-1] if version is None else next(r for r in rows if int(r["version"]) == version)
    return int(row["schema_id"]), row["schema"]


READ_TOPIC_SQL = "SELECT key, value, partition, \"offset\", timestamp FROM trade_messages"


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message: key, value, partition, offset and timestamp."""
    return _messages(spark, tables_dir).select("key", "value", "partition", "offset", "timestamp")


UNFRAME_PAYLOAD_SQL = """
SELECT partition, "offset",
       CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS body
FROM trade_messages
"""


def unframe_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value split into magic byte, schema id and Avro body."""
    return tp.unframe_payload(_messages(spark, tables_dir))


LATEST_SCHEMA_SQL = """
SELECT subject, version, schema_id, schema FROM schema_versions
WHERE subject = 'market_trades-value' ORDER BY version DESC LIMIT 1
"""


def latest_schema(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """The newest registered value schema of the topic; fails for an unknown subject."""
    return tp.latest_schema(_registry(spark, tables_dir), topic)


def decode_avro(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Every message body decoded with the latest trade schema; bodies that do not fit give NULL fields."""
    _, schema = subject_schema(spark, tables_dir, None, topic)
    return tp.decode_avro(_messages(spark, tables_dir), schema)


def decode_versions(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Messages decoded by the registered version their header names; others left out."""
    return tp.decode_versions(_messages(spark, tables_dir), _registry(spark, tables_dir), topic)


def typed_trades(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Decoded trades with price and quantity doubles and an event-time column."""
    decoded = tp.decode_versions(_messages(spark, tables_dir), _registry(spark, tables_dir), topic)
    return tp.typed_trades(decoded)


def undecodable_messages(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Messages that cannot become trades, with the reason; also written to a quarantine folder."""
    bad = tp.undecodable_messages(_messages(spark, tables_dir), _registry(spark, tables_dir), topic)
    target = new_run_dir(spark, "message-quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def schema_id_census(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Messages per header schema id, how many decode, and when they were first and last seen."""
    return tp.schema_id_census(_messages(spark, tables_dir), _registry(spark, tables_dir), topic)


def _conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = read_frames(spark, table_path(tables_dir, "trade_frames"))
    return ig.conform_trades(ig.check_frames(frames))


def encode_avro(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Accepted frames' trades as Avro binary bodies under a registered schema version."""
    _, schema = subject_schema(spark, tables_dir, version)
    return ig.encode_avro(_conformed(spark, tables_dir), schema)


def frame_payload(spark: SparkSession, tables_dir: str, version: int = 1, schema_id: int | None = None) -> DataFrame:
    """Accepted frames' trades as framed topic values (magic byte, schema id, Avro body)."""
    sid, schema = subject_schema(spark, tables_dir, version)
    bodies = ig.encode_avro(_conformed(spark, tables_dir), schema)
    return ig.frame_payload(bodies, sid if schema_id is None else schema_id).select("symbol", "value")


def ingest_frames_to_topic(spark: SparkSession, tables_dir: str, version: int = 1,
                           partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """The whole ingest job: frames to keyed, framed Avro messages on the topic.

    One pass over the frames writes both outputs: accepted frames as messages under
    ``outcome=accepted/partition=N/`` (the topic folder) and rejected frames with their
    reason under ``outcome=rejected/`` (the quarantine). Returns the published messages.
    """
    sid, schema = subject_schema(spark, tables_dir, version)
    frames = read_frames(spark, table_path(tables_dir, "trade_frames"))
    target = new_run_dir(spark, "ingest")
    ig.ingest_outcomes(frames, sid, schema, partitions).write.partitionBy("outcome", "partition").parquet(target)
    published = spark.read.parquet(target).where(F.col("outcome") == "accepted")
    return published.select("key", "value")


def write_topic(spark: SparkSession, tables_dir: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Republish every keyed message to an offline topic folder; returns what was written."""
    msgs = _messages(spark, tables_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    target = new_run_dir(spark, "topic")
    _write_topic(msgs.select("key", "value"), target, partitions=partitions)
    return spark.read.parquet(target).select("key", "value", "partition")


def upgrade_topic_schema(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Republish the topic under its newest schema version, so that older ones can be retired.

    One pass writes both the upgraded messages and, apart from them, those that don't decode.
    """
    target = new_run_dir(spark, "topic-upgrade")
    tp.upgrade_messages(_messages(spark, tables_dir), _registry(spark, tables_dir), topic).write.partitionBy("decoded").parquet(target)
    return spark.read.parquet(target).where("decoded = 'true'").select("partition", "offset", "key", "value")


def repartition_topic(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Move the topic to more partitions; returns the new topic as read back, with each message's old position."""
    target = new_run_dir(spark, "topic-moved")
    publish_topic(_messages(spark, tables_dir), target, partitions)
    moved = spark.read.schema(StructType([*MESSAGE_SCHEMA.fields, StructField("source_partition", IntegerType()), StructField("source_offset", LongType())])).parquet(target)
    return moved.select("source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp")


def read_evolved_topic(spark: SparkSession, tables_dir: str, topic: str = "market_fills") -> DataFrame:
    """Fills of all schema versions in the newest one; messages that don't decode are written apart, with a reason."""
    messages = _read_topic(spark, table_path(tables_dir, "fill_messages"))
    read = read_evolved(messages, read_table(spark, tables_dir, "fill_schemas"), topic)
    target = new_run_dir(spark, "fills")
    read.withColumn("outcome", F.when(F.col("reason").isNull(), "read").otherwise("rejected")).write.partitionBy("outcome").parquet(target)
    stored = spark.read.schema(StructType([*read.schema.fields, StructField("outcome", StringType())])).parquet(target)
    return stored.where("outcome = 'read'").drop("reason", "outcome").withColumnRenamed("n", "fills")
