"""The streaming bar job: topic messages to enriched one-minute bars, upserted by key.

Plan: read the topic as a stream -> decode each message with the registered version its
header names (undecodable messages are counted with ``observe`` and left out) -> type
price, quantity and event time -> one-minute watermark on trade time -> streaming
aggregation per (window, symbol) with partial aggregation before the one shuffle ->
swing and flag -> stream-static left join with the broadcast asset dimension ->
``outputMode("update")``: every micro-batch hands the bars it changed, with their full
running values, to ``foreachBatch``, which upserts them into the bars table.

Offsets and window state live in the table's checkpoint folder, so a restart resumes
open bars; the sink skips a batch id it already committed, so a replayed batch changes
nothing. Resetting the table (``sources.bar_table.reset_bars``) moves to a new
checkpoint folder together with the emptied table.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import topic as tp
from ..operators.bars import aggregate_bars, broadcast_if_small
from ..schemas import BAR_COLUMNS
from ..sources import bar_table as bt

DECODE_METRICS = "decode"


@dataclass
class BarJobConfig:
    """Where the bar job reads and writes, and how it windows trades."""

    messages: DataFrame  # streaming DataFrame of topic messages
    registry: DataFrame  # schema versions
    metadata: DataFrame  # asset dimension, resolved (one row per symbol)
    table_root: str  # bars table location
    topic: str = "market_trades"
    window: str = "1 minute"
    watermark: str = "1 minute"
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    query_name: str | None = None
    # State partitions of the windowed aggregation, fixed by the checkpoint at the first
    # run; None means twice the cores the cluster offers.
    state_partitions: int | None = None


def decoded_stream(messages: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """Typed trades of a message stream; counts of messages and undecodable ones are
    published as the observed metric ``decode`` of each micro-batch."""
    checked = tp.decode_versions(messages, registry, topic, keep=("partition", "offset", "timestamp"),
                                 only_decoded=False)
    observed = checked.observe(
        DECODE_METRICS,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("decoded")).alias("undecodable"),
    )
    return tp.typed_trades(observed.where(F.col("decoded")))


def with_watermark(trades: DataFrame, delay: str = "1 minute", time_col: str = "trade_timestamp") -> DataFrame:
    """Bound the job's state: one watermark on trade time for all symbols. A window's
    state is dropped, and later trades for it are ignored, once the watermark passes
    the window's end."""
    return trades.withWatermark(time_col, delay)


def bar_stream(cfg: BarJobConfig) -> DataFrame:
    """The enriched, flagged bar stream of the job, before the sink."""
    trades = decoded_stream(cfg.messages, cfg.registry, cfg.topic)
    watermarked = with_watermark(trades, cfg.watermark)
    bars = aggregate_bars(watermarked, cfg.window)
    dim = broadcast_if_small(cfg.metadata.select("symbol", "asset_name", "category"))
    enriched = bars.join(dim, "symbol", "left")
    return enriched.select(*BAR_COLUMNS)


def start_bar_job(cfg: BarJobConfig) -> StreamingQuery:
    """Start the job; it resumes from the table's current checkpoint folder."""
    spark = cfg.messages.sparkSession
    bt.create_bars_table(spark, cfg.table_root)
    writer = (
        bar_stream(cfg)
        .writeStream.outputMode("update")
        .foreachBatch(bt.upsert_bars(cfg.table_root))
        .option("checkpointLocation", bt.checkpoint_location(spark, cfg.table_root))
        .trigger(**cfg.trigger)
    )
    if cfg.query_name:
        writer = writer.queryName(cfg.query_name)
    partitions = cfg.state_partitions or 2 * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(partitions)}
    return _start_with(spark, writer, settings)


def _start_with(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    """Start a query under settings of its own, such as the partitions of its state store.

    A streaming query copies the session's settings when it starts and keeps the
    partition count of its first run in its checkpoint, so the setting is changed only
    around ``start`` and the caller's session is left as it was.
    """
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_until_done(query: StreamingQuery) -> dict:
    """Wait for a query with an ``availableNow`` or ``once`` trigger; return a summary of
    its progress: input rows, rows dropped behind the watermark, undecodable messages."""
    return late_data_report(progress_until_done(query))


def progress_reports(query: StreamingQuery) -> list[dict]:
    """The progress reports that the query still keeps, as plain dictionaries."""
    return [json.loads(p.json) if hasattr(p, "json") else p for p in (query.recentProgress or [])]


def progress_until_done(query: StreamingQuery) -> list[dict]:
    """Wait for a query to end; return the reports of all its micro-batches.

    A query keeps only its latest reports, so they are gathered while it runs.
    """
    reports: dict[tuple, dict] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        reports |= {(p["batchId"], p["timestamp"]): p for p in progress_reports(query)}
    return list(reports.values())


def late_data_report(progress: list[dict]) -> dict:
    """What micro-batches dropped or set aside: input rows, rows the
    watermark filtered out (counted after partial aggregation, so per window and
    symbol, not per trade) and undecodable messages."""
    summary = {"batches": len(progress), "input_rows": 0, "dropped_by_watermark": 0, "undecodable": 0}
    for p in progress:
        summary["input_rows"] += int(p.get("numInputRows", 0) or 0)
        for op in p.get("stateOperators", []) or []:
            summary["dropped_by_watermark"] += int(op.get("numRowsDroppedByWatermark", 0) or 0)
        metrics = (p.get("observedMetrics") or {}).get(DECODE_METRICS)
        if metrics:
            summary["undecodable"] += int(metrics.get("undecodable", 0) or 0)
    return summary


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a running query once its first micro-batch has completed, however long that takes."""
    while query.isActive and query.lastProgress is None:
        time.sleep(0.2)
    query.stop()
