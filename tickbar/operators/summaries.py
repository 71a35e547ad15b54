"""Summaries and reports over current bars: legends, counts, digests and report text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import BAR_KEY


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def price_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: last average price (at its latest window, NULL kept), highest and lowest."""
    return bars.groupBy("symbol").agg(
        F.max_by("average_price", "window_start").alias("last_value"),
        F.max("average_price").alias("max_value"),
        F.min("average_price").alias("min_value"),
    )


def volume_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: total traded volume; NULL when every volume is NULL."""
    return bars.groupBy("symbol").agg(F.sum("total_volume").alias("total_volume"))


def swing_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: largest swing percent; NaN ranks above every number."""
    return bars.groupBy("symbol").agg(F.max("price_swing_pct").alias("max_swing"))


def bar_count(bar_keys: DataFrame) -> DataFrame:
    """Number of bars: one per distinct key."""
    return bar_keys.agg(F.count(F.lit(1)).alias("bars"))


def anomaly_count(bars: DataFrame) -> DataFrame:
    """Number of current bars flagged as anomalies."""
    return bars.agg(F.count_if(F.col("is_anomaly")).alias("anomalies"))


def anomaly_list(bars: DataFrame) -> DataFrame:
    """Every flagged bar with window start, symbol, swing, high and low; no order."""
    return bars.where(F.col("is_anomaly")).select(
        "window_start", "symbol", "price_swing_pct", "high_price", "low_price"
    )


def latest_bars(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent bars, newest first, symbol (byte order) breaking ties.

    Planned as a top-k: each task keeps its best ``n`` rows, so no full sort happens.
    """
    return bars.orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n).select(
        "window_start", "symbol", "average_price", "total_volume", "price_swing_pct", "is_anomaly"
    )


def _fixed(value: Column, decimals: int, suffix: str = "") -> Column:
    text = F.concat(F.format_string(f"%.{decimals}f", value), F.lit(suffix))
    return F.when(value.isNull(), F.lit("NULL")).otherwise(text)


def format_report(bars: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Report text of each bar.

    Price to 4 decimals, volume to 5, swing to 3 followed by ``%`` (half-up rounding
    of the double's decimal value); NULL numbers read ``NULL`` and a NaN swing ``NaN%``.
    The flag reads ``YES`` or ``no``; the window start is printed in UTC.
    """
    start_utc = F.col("window_start")
    if session_time_zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC"):
        start_utc = F.to_utc_timestamp(start_utc, session_time_zone)
    return bars.select(
        "window_start",
        "symbol",
        F.date_format(start_utc, "yyyy-MM-dd HH:mm:ss").alias("window_text"),
        _fixed(F.col("average_price"), 4).alias("price_text"),
        _fixed(F.col("total_volume"), 5).alias("volume_text"),
        _fixed(F.col("price_swing_pct"), 3, "%").alias("swing_text"),
        F.when(F.col("is_anomaly"), F.lit("YES")).otherwise(F.lit("no")).alias("flag_text"),
    )


def category_volume(enriched: DataFrame) -> DataFrame:
    """Per UTC hour and category: volume, bars and flagged bars; unknown category is NULL."""
    return enriched.groupBy(utc_hour("window_start").alias("hour"), "category").agg(
        F.sum("total_volume").alias("total_volume"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )


def symbol_day_summary(bars: DataFrame) -> DataFrame:
    """Daily digest per symbol: bars, anomalies, volume, price range, largest swing,
    and the average price of the day's first and last bar (NULL kept)."""
    return bars.groupBy(utc_date("window_start").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.sum("total_volume").alias("total_volume"),
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        F.max("price_swing_pct").alias("max_swing"),
        F.min_by("average_price", "window_start").alias("first_average"),
        F.max_by("average_price", "window_start").alias("last_average"),
    )


def anomaly_rate_by_category(bars: DataFrame) -> DataFrame:
    """Share of bars flagged per stored category, ranked by volatility.

    Rank orders rate descending, then bars descending, then category with NULL last.
    The ranking window runs over one row per category, after aggregation.
    """
    per_category = bars.groupBy("category").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_distinct("symbol").alias("symbols"),
    )
    per_category = per_category.withColumn("rate", F.col("anomalies").cast("double") / F.col("bars"))
    order = Window.orderBy(F.col("rate").desc(), F.col("bars").desc(), F.col("category").asc_nulls_last())
    return per_category.select(
        "category", "bars", "anomalies", "rate", "symbols", F.row_number().over(order).alias("rank")
    )


def current_key_count(store: DataFrame) -> DataFrame:
    """Bar count straight from a versioned store: distinct keys, two columns read."""
    return bar_count(store.select(*BAR_KEY).distinct())


def alert_feed(bars: DataFrame, start, end, only_anomalies: bool = False) -> DataFrame:
    """Average price of every bar whose window starts in ``[start, end]``, newest first
    (symbol breaking ties), as ``(time, metric, value)``; with ``only_anomalies`` just
    the flagged bars. Without it the feed lists every bar, whatever its title says."""
    from .bar_store import in_time_range

    ranged = in_time_range(bars, start, end)
    if only_anomalies:
        ranged = ranged.where(F.col("is_anomaly"))
    return ranged.select(
        F.col("window_start").alias("time"), F.col("symbol").alias("metric"), F.col("average_price").alias("value")
    ).orderBy(F.col("time").desc(), F.col("metric").asc())
