"""Streaming jobs over the folder of tables, each run to completion and read back.

The topic (``trade_messages.parquet``) and the frames (``trade_frames.parquet``) are
read as file streams. Every run writes below a fresh folder of the session's
checkpoint root: the bars table with its checkpoint, or the topic folder with its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, read_table, table_path
from ..sources import bar_table as bt
from ..sources.frames import read_frames
from ..sources.topic import read_topic
from ..streaming import bar_job as bj
from ..streaming import ingest_job as ij
from ..streaming import run_log
from .bars import resolved_metadata
from .topic import TRADE_TOPIC, subject_schema


def _config(spark: SparkSession, tables_dir: str, root: str, **kw) -> bj.BarJobConfig:
    messages = read_topic(spark, table_path(tables_dir, "trade_messages"), streaming=True)
    return bj.BarJobConfig(
        messages=messages,
        registry=read_table(spark, tables_dir, "schema_versions"),
        metadata=resolved_metadata(spark, tables_dir),
        table_root=root,
        topic=TRADE_TOPIC,
        **kw,
    )


def stream_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming bar job over the topic until it is caught up; return the stored bars."""
    root = new_run_dir(spark, "stream-bars")
    bj.run_until_done(bj.start_bar_job(_config(spark, tables_dir, root)))
    return bt.read_bars(spark, root)


def resume_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the job after its first micro-batch, start it again on the same checkpoint,
    and replay the last committed batch id through the sink; the stored bars equal an
    uninterrupted run."""
    root = new_run_dir(spark, "resume-bars")
    first = bj.start_bar_job(_config(spark, tables_dir, root, trigger={"processingTime": "1 second"}))
    bj.stop_after_first_batch(first)
    bj.run_until_done(bj.start_bar_job(_config(spark, tables_dir, root)))
    versions = bt.read_bar_versions(spark, root)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is not None:
        replay = versions.where(F.col("batch_id") == last).drop("batch_id")
        bt.upsert_bars(root)(replay, int(last))
    return bt.read_bars(spark, root)


def bar_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar row the job handed to its sink, with the micro-batch that wrote it."""
    root = new_run_dir(spark, "update-log")
    bj.run_until_done(bj.start_bar_job(_config(spark, tables_dir, root)))
    return bt.read_bar_versions(spark, root)


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose final swing is above the threshold, with their swing, high and low.

    All bars are stored and the flag is read from their last version, so a bar that a
    later trade takes out of the alerts does not stay in them."""
    root = new_run_dir(spark, "alerts")
    bj.run_until_done(bj.start_bar_job(_config(spark, tables_dir, root)))
    return bt.read_bars(spark, root).where("is_anomaly").select(
        "window_start", "symbol", "price_swing_pct", "high_price", "low_price", "asset_name"
    )


def stream_frames_to_topic(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Run the continuous ingest job over the landed frames; return the published messages."""
    sid, schema = subject_schema(spark, tables_dir, version)
    frames = read_frames(spark, table_path(tables_dir, "trade_frames"), streaming=True)
    run = new_run_dir(spark, "stream-ingest")
    query = ij.start_ingest_job(frames, sid, schema, f"{run}/topic", f"{run}/checkpoint")
    query.awaitTermination()
    return ij.published_messages(spark, f"{run}/topic").select("key", "value")


def bar_job_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the log of a run of the bar job holds once it has ended: a row for each micro-batch
    (input, undecodable and late rows, bars in state), stored when it finished, and one for the
    run's end, with the error if it failed."""
    root = new_run_dir(spark, "logged-bars")
    with run_log.logged_runs(spark, f"{root}/log"):
        bj.start_bar_job(_config(spark, tables_dir, f"{root}/bars", query_name="trade bars")).awaitTermination()
    return run_log.read_run_log(spark, f"{root}/log")


def bar_job_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the streaming bar job over the topic: input messages,
    undecodable ones, rows the watermark dropped and bars held in state, from the
    query's progress reports (one small row per batch)."""
    root = new_run_dir(spark, "bar-progress")
    rows = []
    for p in bj.progress_until_done(bj.start_bar_job(_config(spark, tables_dir, root))):
        ops = p.get("stateOperators") or []
        metrics = (p.get("observedMetrics") or {}).get(bj.DECODE_METRICS) or {}
        rows.append((
            int(p["batchId"]),
            int(p.get("numInputRows") or 0),
            int(metrics.get("undecodable") or 0),
            sum(int(o.get("numRowsDroppedByWatermark") or 0) for o in ops),
            sum(int(o.get("numRowsTotal") or 0) for o in ops),
            sum(int(o.get("numRowsUpdated") or 0) for o in ops),
        ))
    schema = ("batch_id bigint, input_rows bigint, undecodable bigint, dropped_by_watermark bigint, "
              "state_rows bigint, updated_bars bigint")
    return spark.createDataFrame(rows, schema)
