"""Whole dashboard panels: range, series, bridging, bands and legend values in one frame.

Each panel reads current bars of a trailing range and returns the rows it draws,
ordered by time then metric, with the legend values repeated on every row of a symbol.
Legends have one row per symbol; adaptive execution sees their size at run time and
broadcasts them, so a symbol with many points is not gathered into one join task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bar_store import current_bars_in_last
from .series import bar_series, bridge_gaps, log_scale, sort_series, threshold_band


def price_panel(store: DataFrame, now: str | datetime, duration: str = "30 minutes", step: str = "1 minute") -> DataFrame:
    """Average price per symbol over the range, gaps bridged, with last/max/min legend."""
    bars = current_bars_in_last(store, now, duration)
    legend = bars.groupBy(F.col("symbol").alias("metric")).agg(
        F.max_by("average_price", "window_start").alias("last_value"),
        F.max("average_price").alias("max_value"),
        F.min("average_price").alias("min_value"),
    )
    lines = bridge_gaps(bar_series(bars, "average_price"), step)
    out = lines.join(legend, "metric", "left").select(
        "time", "metric", "value", "interpolated", "last_value", "max_value", "min_value"
    )
    return sort_series(out)


def volume_panel(store: DataFrame, now: str | datetime, duration: str = "30 minutes") -> DataFrame:
    """Volume per symbol over the range, one row per bar (NULL kept, gaps not filled),
    with the symbol's total."""
    bars = current_bars_in_last(store, now, duration)
    series = bar_series(bars, "total_volume")
    totals = series.groupBy("metric").agg(F.sum("value").alias("symbol_total"))
    out = series.join(totals, "metric", "left").select("time", "metric", "value", "symbol_total")
    return sort_series(out)


def swing_panel(store: DataFrame, now: str | datetime, duration: str = "30 minutes", step: str = "1 minute") -> DataFrame:
    """Bridged swing lines per symbol with threshold bands and the symbol's maximum swing.

    NaN swings are not drawn but still count in the maximum (NaN above numbers).
    """
    bars = current_bars_in_last(store, now, duration)
    series = bar_series(bars, "price_swing_pct")
    maxima = series.groupBy("metric").agg(F.max("value").alias("max_swing"))
    drawable = series.where(~F.isnan("value"))
    lines = threshold_band(bridge_gaps(drawable, step))
    out = lines.join(maxima, "metric", "left").select(
        "time", "metric", "value", "interpolated", "band", "max_swing"
    )
    return sort_series(out)


def log_price_panel(store: DataFrame, now: str | datetime, duration: str = "3 hours", step: str = "1 minute") -> DataFrame:
    """Positive average prices per symbol on a base-10 scale, gaps bridged."""
    bars = current_bars_in_last(store, now, duration)
    series = bar_series(bars, "average_price").where(F.col("value") > 0)
    lines = log_scale(bridge_gaps(series, step))
    return sort_series(lines.select("time", "metric", "value", "log_value", "interpolated"))
