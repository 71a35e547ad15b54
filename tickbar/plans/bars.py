"""Jobs that build bars from trades, manage the bars table, and reconcile sources.

Each job takes a session and the folder holding the tables. Jobs that must write the
bars table write it below a fresh folder of the session's checkpoint root and return
the stored result read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import decimal_text_to_double
from ..operators import ingest as ig
from ..operators import panels
from ..operators import reconcile as rc
from ..operators import topic as tp
from ..operators.bars import aggregate_bars, enrich_bars
from ..operators.bars import trade_candles as _trade_candles
from ..session import new_run_dir, read_table, table_path
from ..sources import bar_table as bt
from ..sources.frames import read_frames
from ..sources.metadata import read_metadata as _read_metadata
from ..sources.metadata import read_metadata_rows
from ..sources.topic import read_topic
from .ingest import FRAME_CONTRACT_SQL, _duck_amount
from .topic import TRADE_TOPIC


def _metadata_path(tables_dir: str) -> str:
    return table_path(tables_dir, "asset_metadata")


def _metadata_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_metadata_rows(spark, _metadata_path(tables_dir), fmt="parquet")


def resolved_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset dimension with one row per exact symbol (conflicting symbols get NULL description)."""
    return _read_metadata(spark, _metadata_path(tables_dir), fmt="parquet")


def topic_trades(spark: SparkSession, tables_dir: str, keep=("partition", "offset"), topic: str = TRADE_TOPIC) -> DataFrame:
    """Typed trades of every message that decodes under its header's registered version."""
    messages = read_topic(spark, table_path(tables_dir, "trade_messages"))
    decoded = tp.decode_versions(messages, read_table(spark, tables_dir, "schema_versions"), topic, keep=keep)
    return tp.typed_trades(decoded)


def frame_trades(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed trades of every accepted frame; with ``quarantine``,
    that folder gets accepted trades and rejected frames with their reasons, apart."""
    frames = read_frames(spark, table_path(tables_dir, "trade_frames"))
    checked = ig.check_frames(frames)
    if quarantine is not None:
        # one parse writes both kinds; the trades are then read back
        accepted = F.col("reject_reason").isNull()
        checked.select(
            *ig.CONFORMED_COLUMNS, "received_at", F.when(~accepted, F.col("value")).alias("value"), "reject_reason", accepted.alias("accepted")
        ).write.partitionBy("accepted").parquet(quarantine)
        checked = spark.read.parquet(quarantine).where("accepted = 'true'")
    trades = ig.conform_trades(checked)
    return trades.select(
        "symbol",
        decimal_text_to_double("price_raw").alias("price"),
        decimal_text_to_double("quantity_raw").alias("quantity"),
        F.timestamp_millis("trade_ms").alias("trade_timestamp"),
        "trade_ms",
    )


READ_METADATA_SQL = """
SELECT symbol, CASE WHEN count(*) = 1 THEN any_value(asset_name) END AS asset_name,
       CASE WHEN count(*) = 1 THEN any_value(category) END AS category, count(*) > 1 AS conflict
FROM (SELECT DISTINCT symbol, asset_name, category FROM asset_metadata WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the asset dimension as text and report, per symbol, its one description or a conflict."""
    return resolved_metadata(spark, tables_dir)


def _store_bars(spark: SparkSession, bars: DataFrame, name: str) -> DataFrame:
    """Write bars as one batch of a new bars table and return the stored bars."""
    root = new_run_dir(spark, name)
    bt.create_bars_table(spark, root)
    bt.write_batch(bars, root, 0)
    return bt.read_bars(spark, root)


def topic_bars_batch(spark: SparkSession, tables_dir: str, duration: str = "1 minute",
                     exact: bool = False) -> DataFrame:
    """Replay the whole topic in batch into enriched, flagged bars and store them.

    No watermark applies; every decodable trade counts, repeats included. ``exact``
    averages prices through a decimal sum (see ``operators.bars.average_price``).
    """
    bars = aggregate_bars(topic_trades(spark, tables_dir), duration, exact=exact)
    enriched = enrich_bars(bars, _metadata_rows(spark, tables_dir))
    return _store_bars(spark, enriched, "topic-bars")


def latest_stored_panel(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Store the topic's bars, then draw the price panel of the last minutes up to the newest bar.

    The panel reads the bars table by range, so only the folders of its own day are listed and
    read, however many days are stored.
    """
    root = new_run_dir(spark, "panel-bars")
    bt.create_bars_table(spark, root)
    bars = aggregate_bars(topic_trades(spark, tables_dir), "1 minute")
    bt.write_batch(enrich_bars(bars, _metadata_rows(spark, tables_dir)), root, 0)
    newest = bt.read_bars(spark, root).agg(F.unix_seconds(F.max("window_start"))).first()[0] or 0
    now = datetime.fromtimestamp(newest, timezone.utc)
    rows = bt.read_rows_in_range(spark, root, now - timedelta(minutes=minutes), now)
    return panels.price_panel(rows, now, f"{minutes} minutes")


def bars_by_duration(spark: SparkSession, tables_dir: str, duration: str = "1 hour",
                     exact: bool = False) -> DataFrame:
    """Bars of a chosen window length with a trade count, from decoded topic trades."""
    return aggregate_bars(topic_trades(spark, tables_dir), duration, with_trade_count=True, exact=exact)


_FRAME_BARS = f"""
WITH contract AS ({FRAME_CONTRACT_SQL}),
t AS (SELECT symbol, {_duck_amount('price_raw')} AS price, {_duck_amount('quantity_raw')} AS quantity,
             CAST(make_timestamp(trade_ms * 1000) AS TIMESTAMPTZ) AS ts FROM contract WHERE reject_reason IS NULL),
b AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, symbol,
             avg(price) AS average_price, sum(quantity) AS total_volume, max(price) AS high_price, min(price) AS low_price
      FROM t GROUP BY ALL),
meta AS ({READ_METADATA_SQL})
SELECT b.window_start, b.window_start + INTERVAL 1 MINUTE AS window_end, b.symbol, average_price, total_volume,
       high_price, low_price,
       CASE WHEN low_price <> 0 THEN (high_price - low_price) / low_price * 100 END AS price_swing_pct,
       coalesce(CASE WHEN low_price <> 0 THEN (high_price - low_price) / low_price * 100 END > 1.5, false) AS is_anomaly,
       m.asset_name, m.category
FROM b LEFT JOIN meta m ON b.symbol = m.symbol
"""

REPLAY_FRAMES_TO_BARS_SQL = _FRAME_BARS


def replay_frames_to_bars(spark: SparkSession, tables_dir: str, duration: str = "1 minute") -> DataFrame:
    """Rebuild enriched bars straight from archived frames, quarantining rejected frames.

    Late frames count in their own window; repeated frames count each time.
    """
    run = new_run_dir(spark, "frame-replay")
    trades = frame_trades(spark, tables_dir, quarantine=f"{run}/frames")
    bars = enrich_bars(aggregate_bars(trades, duration), _metadata_rows(spark, tables_dir))
    root = f"{run}/bars"
    bt.create_bars_table(spark, root)
    bt.write_batch(bars, root, 0)
    return bt.read_bars(spark, root)


def unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded symbols the asset dimension cannot describe (missing or conflicting), with trade counts and span."""
    return rc.unmatched_symbols(topic_trades(spark, tables_dir), resolved_metadata(spark, tables_dir))


def frame_topic_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and volume per symbol and UTC hour in archived frames against the topic, to spot feed loss."""
    return rc.frame_topic_volume_check(frame_trades(spark, tables_dir), topic_trades(spark, tables_dir))


def trade_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC hour: messages, largest delay from trade time to topic arrival, and arrivals beyond the one-minute watermark allowance."""
    trades = topic_trades(spark, tables_dir, keep=("partition", "offset", "timestamp"))
    return rc.trade_latency_report(trades)


def _store_versions(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A bars table holding every bar_store row, each under its own batch id."""
    root = new_run_dir(spark, name)
    bt.create_bars_table(spark, root)
    bt.write_versions(read_table(spark, tables_dir, "bar_store"), root)
    return root


def create_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create-if-absent on an existing table: afterwards it still holds every row it held."""
    root = _store_versions(spark, tables_dir, "bars-table")
    bt.create_bars_table(spark, root)
    return bt.read_bar_versions(spark, root).select(*[c for c in bt.BAR_COLUMNS])


def upsert_bar_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stored micro-batch as a last-write-wins upsert, then apply them all
    again; the second application changes nothing."""
    root = _store_versions(spark, tables_dir, "bars-upsert")
    bt.write_versions(read_table(spark, tables_dir, "bar_store"), root)
    return bt.read_bars(spark, root)


def reset_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate a populated bars table and start a new stream generation."""
    root = _store_versions(spark, tables_dir, "bars-reset")
    bt.reset_bars(spark, root)
    return bt.read_bars(spark, root)


def compact_bar_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact every key to its current row (batch id kept); reads are unchanged."""
    root = _store_versions(spark, tables_dir, "bars-compact")
    bt.compact_bars(spark, root)
    return bt.read_bar_versions(spark, root).select(*bt.BAR_COLUMNS, "batch_id")


def repair_bars_table(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Overwrite bars of the table at ``root`` that the retained topic shows to be missing or
    wrong; returns the corrected bars with their status. A second run finds none."""
    rebuilt = enrich_bars(aggregate_bars(topic_trades(spark, tables_dir)), _metadata_rows(spark, tables_dir))
    repairs = new_run_dir(spark, "bar-repairs")
    rc.bars_to_repair(rebuilt, bt.read_bars(spark, root)).write.parquet(repairs)
    repaired = spark.read.parquet(repairs)
    bt.write_repairs(repaired, root)
    return repaired


def repair_stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored bars from the topic; bars of minutes that the topic lacks stay as they are."""
    return repair_bars_table(spark, tables_dir, _store_versions(spark, tables_dir, "bars-repair"))


def trade_candles(spark: SparkSession, tables_dir: str, duration: str = "1 minute") -> DataFrame:
    """Candlesticks of the topic's trades: open, high, low, close and volume-weighted price."""
    return _trade_candles(topic_trades(spark, tables_dir), duration)


def repeated_trade_report(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Traded volume that bars count more than once because producers sent a message again."""
    messages = read_topic(spark, table_path(tables_dir, "trade_messages"))
    return rc.repeated_trade_report(tp.decode_versions(messages, read_table(spark, tables_dir, "schema_versions"), topic, keep=("value",)))
