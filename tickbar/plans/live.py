"""The live bar job on a topic that lands piece by piece, and what it leaves behind.

``landed_messages.parquet`` holds the messages with the number of the landing in which
each arrived, ``metadata_changes.parquet`` the asset descriptions with the landing from
which each holds. Every run writes below a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.bars import anomaly_flag, flatten_window, tumbling_window
from ..operators.live_bars import single_trade_alerts
from ..operators.topic import decode_versions, typed_trades
from ..schemas import MESSAGE_SCHEMA
from ..session import new_run_dir, read_table, table_path
from ..sources.topic import stream_path
from ..streaming.live_job import LiveBars, end_positions, follow
from .topic import TRADE_TOPIC

LANDED_SCHEMA = StructType([StructField("landing", LongType()), *MESSAGE_SCHEMA.fields])


def _job(spark: SparkSession, tables_dir: str, root: str, with_metadata: bool = True, **kw) -> LiveBars:
    metadata = read_table(spark, tables_dir, "metadata_changes") if with_metadata else None
    return LiveBars(spark, root, read_table(spark, tables_dir, "schema_versions"), TRADE_TOPIC, metadata, **kw)


def _caught_up(spark: SparkSession, tables_dir: str, name: str, **kw) -> LiveBars:
    """The job after it has taken up every landing of the topic."""
    job = _job(spark, tables_dir, new_run_dir(spark, name), **kw)
    messages = spark.readStream.schema(LANDED_SCHEMA).parquet(stream_path(table_path(tables_dir, "landed_messages")))
    follow(messages, job).awaitTermination()
    return job


def follow_growing_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the live job, each with its counted trades and the description that held when it last changed."""
    return _caught_up(spark, tables_dir, "live-bars").bars()


def alerts_as_raised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert once, with the values and the landing in which its bar crossed the threshold."""
    return _caught_up(spark, tables_dir, "live-alerts").alerts()


def late_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade that came too late for its bar, with its partition and offset."""
    return _caught_up(spark, tables_dir, "late-trades", with_metadata=False).late_trades()


def late_trade_impact(spark: SparkSession, tables_dir: str, delay: str = "1 minute") -> DataFrame:
    """What bars lack because of late trades: volume, swing and missed alerts, to choose the ``delay``."""
    job = _caught_up(spark, tables_dir, "late-impact", with_metadata=False, delay=delay)
    window = tumbling_window("trade_timestamp", job.window).alias("window")
    late = job.late_trades().groupBy(window, "symbol").agg(
        F.count("*").alias("late_trades"), F.sum("quantity").alias("late_volume"), F.max("price").alias("late_high"), F.min("price").alias("late_low")
    )
    bars = job.bars().select("window_start", "symbol", "trades", "high_price", "low_price", F.col("price_swing_pct").alias("counted_swing_pct"))
    both = flatten_window(late).join(bars, ["window_start", "symbol"], "left")
    high, low = F.greatest("high_price", "late_high"), F.least("low_price", "late_low")
    both = both.withColumn("full_swing_pct", F.try_divide(high - low, low) * 100)
    return both.select(
        "window_start", "symbol", "late_trades", F.coalesce("trades", F.lit(0)).cast("bigint").alias("counted_trades"), "late_volume",
        "counted_swing_pct", "full_swing_pct", (anomaly_flag("full_swing_pct") & ~anomaly_flag("counted_swing_pct")).alias("missed_alert"),
    )


def start_at_topic_end(spark: SparkSession, tables_dir: str, present: int = 10, stop_after: int = 20, grown_to: int = 25) -> DataFrame:
    """Bars of a job that starts at the end of a running topic and later resumes where it stopped.

    The topic grows between runs: ``present`` landings are there before the first start,
    the job stops after ``stop_after`` and starts again once ``grown_to`` have arrived.
    """
    run = new_run_dir(spark, "topic-end")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(table_path(tables_dir, "landed_messages"))
    topic, begun = f"{run}/topic", False

    def arrive(after: int, upto: int | None) -> None:
        piece = landed.where(F.col("landing") > after)
        (piece if upto is None else piece.where(F.col("landing") <= upto)).write.mode("append").parquet(topic)

    arrive(-1, present)
    for after, upto in ((present, stop_after), (stop_after, grown_to), (grown_to, None)):
        job = _job(spark, tables_dir, f"{run}/bars", with_metadata=False)  # a new process would know no more
        if not begun:
            job.begin_after(end_positions(spark.read.schema(LANDED_SCHEMA).parquet(topic)))
            begun = True
        arrive(after, upto)
        follow(spark.readStream.schema(LANDED_SCHEMA).parquet(topic), job).awaitTermination()
    return job.bars().drop("asset_name", "category", "last_landing")


def alerts_on_one_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that swing above the threshold, and whether one stray trade makes them do so."""
    messages = spark.read.schema(LANDED_SCHEMA).parquet(table_path(tables_dir, "landed_messages"))
    trades = decode_versions(messages.dropDuplicates(["value"]), read_table(spark, tables_dir, "schema_versions"), TRADE_TOPIC)
    return single_trade_alerts(typed_trades(trades))
