"""Data-quality reports across the feed, the topic and the asset dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import decimal_text_to_double
from ..schemas import BAR_KEY

# Lateness allowance of the streaming bar job: a trade more than this far behind
# arrives after its window may already be closed.
WATERMARK_DELAY_MS = 60_000


def trade_hour(trade_ms: str | Column = "trade_ms") -> Column:
    """UTC hour of a trade time in epoch milliseconds, as a timestamp."""
    ms = F.col(trade_ms) if isinstance(trade_ms, str) else trade_ms
    return F.timestamp_millis(F.floor(ms / 3_600_000) * 3_600_000)


def unmatched_symbols(trades: DataFrame, resolved_metadata: DataFrame) -> DataFrame:
    """Traded symbols the dimension cannot describe: ``missing`` (no row with exactly
    that text) or ``conflicting`` (its rows disagree), with trade counts and span.

    Trades are counted per symbol map-side first, so only one row per symbol meets the
    dimension.
    """
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("trade_ms").alias("_first_ms"),
        F.max("trade_ms").alias("_last_ms"),
    )
    dim = resolved_metadata.select("symbol", "conflict")
    joined = per_symbol.join(dim, "symbol", "left")
    reason = F.when(F.col("conflict").isNull(), F.lit("missing")).when(F.col("conflict"), F.lit("conflicting"))
    return joined.select(
        "symbol",
        reason.alias("reason"),
        "trades",
        F.timestamp_millis("_first_ms").alias("first_trade"),
        F.timestamp_millis("_last_ms").alias("last_trade"),
    ).where(F.col("reason").isNotNull())


def frame_topic_volume_check(frame_trades: DataFrame, topic_trades: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of trade time: trades and volume seen in archived frames
    against those on the topic. Each side is aggregated before the full outer join,
    so the join sees one row per (symbol, hour) and side."""

    def side(trades: DataFrame, name: str) -> DataFrame:
        return trades.groupBy("symbol", trade_hour("trade_ms").alias("hour")).agg(
            F.count(F.lit(1)).alias(f"{name}_trades"),
            F.sum("quantity").alias(f"{name}_volume"),
        )

    joined = side(frame_trades, "frame").join(side(topic_trades, "topic"), ["symbol", "hour"], "full")
    return joined.select(
        "symbol",
        "hour",
        F.coalesce("frame_trades", F.lit(0)).cast("bigint").alias("frame_trades"),
        F.coalesce("topic_trades", F.lit(0)).cast("bigint").alias("topic_trades"),
        "frame_volume",
        "topic_volume",
    )


def trade_latency_report(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per symbol and UTC hour of trade time: messages, the largest delay from trade
    time to topic arrival, and how many arrived more than ``delay_ms`` late."""
    delay = F.unix_millis("timestamp") - F.col("trade_ms")
    return trades.groupBy("symbol", trade_hour("trade_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(delay).alias("max_delay_ms"),
        F.count_if(delay > delay_ms).alias("late_messages"),
    )


def repeated_trade_report(decoded: DataFrame) -> DataFrame:
    """Per symbol and UTC hour with repeated messages: all messages and volume, and the repeated part.

    Takes decoded trades with their message ``value``; messages of equal bytes are copies,
    of which all but one are repeats. Copies are counted before the shuffle.
    """
    quantity = decimal_text_to_double("quantity_raw")
    known = F.when(quantity.isNull() | F.isnan(quantity), 0.0).otherwise(quantity)
    copies = decoded.groupBy("symbol", trade_hour("trade_ms").alias("hour"), known.alias("quantity"), "value").agg(F.count("*").alias("n"))
    return copies.groupBy("symbol", "hour").agg(
        F.sum("n").alias("messages"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.sum(F.col("n") * F.col("quantity")).alias("volume"),
        F.sum((F.col("n") - 1) * F.col("quantity")).alias("repeated_volume"),
    ).where("repeats > 0")


def bars_to_repair(rebuilt: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rebuilt bars that are ``missing`` from the stored ones or ``changed`` in a measure.

    Measures differ by more than ``tolerance`` of the larger one, or where just one of them
    is NULL, NaN or infinite.
    """
    measures = ["average_price", "total_volume", "high_price", "low_price"]

    def differs(name: str) -> Column:
        new, old = F.col(name), F.col(f"stored_{name}")
        larger = F.greatest(F.abs(new), F.abs(old))
        apart = (new != old) & ((F.abs(new - old) > tolerance * larger) | (larger == float("inf")))
        return (new.isNull() != old.isNull()) | (F.isnan(new) != F.isnan(old)) | F.coalesce(apart, F.lit(False))

    changed = differs(measures[0])
    for name in measures[1:]:
        changed = changed | differs(name)
    before = stored.select(*BAR_KEY, *(F.col(name).alias(f"stored_{name}") for name in measures), F.lit(True).alias("is_stored"))
    status = F.when(F.col("is_stored").isNull(), "missing").when(changed, "changed")
    return rebuilt.join(before, BAR_KEY, "left").select(*(rebuilt[c] if c not in BAR_KEY else F.col(c) for c in rebuilt.columns), status.alias("status")).where("status is not null")
