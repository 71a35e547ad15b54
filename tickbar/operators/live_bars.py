"""Questions about alerts: does a minute swing, or did one trade go astray?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import ANOMALY_THRESHOLD_PCT, flatten_window, tumbling_window


def extremes(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Number of trades per group and its two highest and two lowest prices (``high``, ``next_high``, ``low``, ``next_low``).

    A price that several trades share counts as often. Equal prices are merged before the
    shuffle, and a group is one minute of one symbol, so a hot symbol is spread over its minutes.
    """
    counted = trades.groupBy(*keys, "price").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    price, n = F.col("price"), F.col("n")
    placed = counted.withColumns({"high": F.max("price").over(group), "low": F.min("price").over(group)})
    return placed.groupBy(*keys, "high", "low").agg(
        F.sum("n").alias("trades"),
        F.max(F.when((price < F.col("high")) | (n > 1), price)).alias("next_high"),
        F.min(F.when((price > F.col("low")) | (n > 1), price)).alias("next_low"),
    )


def single_trade_alerts(trades: DataFrame, duration: str = "1 minute", threshold: float = ANOMALY_THRESHOLD_PCT) -> DataFrame:
    """Windows whose trades swing above ``threshold``, with the least swing that remains when one trade is left out.

    Only finite prices above 0 count. Leaving out a trade between the extremes changes
    nothing, so only the highest and the lowest trade are tried.
    """
    sound = trades.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    sound = flatten_window(sound.select(tumbling_window("trade_timestamp", duration).alias("window"), "symbol", "price"))
    ends = extremes(sound, ["window_start", "symbol"])
    swing = lambda high, low: (high - low) / low * 100
    high, low = F.col("high"), F.col("low")
    without = F.when(F.col("trades") <= 2, 0.0).otherwise(F.least(swing(F.col("next_high"), low), swing(high, F.col("next_low"))))
    found = ends.select("window_start", "symbol", "trades", swing(high, low).alias("price_swing_pct"), without.alias("swing_without_one"))
    return found.where(F.col("price_swing_pct") > threshold).withColumn("rests_on_one", F.col("swing_without_one") <= threshold)
