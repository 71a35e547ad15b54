"""Dashboard series: long-form ``(time, value, metric)`` points and their reshaping.

A panel reads bars as long-form points, one per bar, with the symbol as the metric.
These operators are the data work a dashboard performs on such points: labels,
scales, colour bands, rankings at an instant, a wide pivot and gap bridging.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bar_store import parse_duration

# Swing panel colour steps: green from the base, red from 1.5 percent (inclusive).
SWING_BAND_STEPS = [(None, "green"), (1.5, "red")]

# Pattern and replacement the panels use to turn 'value SYMBOL' labels into 'SYMBOL'.
SERIES_LABEL_PATTERN = ".*value (.*)"
SERIES_LABEL_REPLACEMENT = "$1"


def bar_series(bars: DataFrame, measure: str) -> DataFrame:
    """``(time, value, metric)`` of one bar measure; NULL values are kept."""
    return bars.select(
        F.col("window_start").alias("time"),
        F.col(measure).alias("value"),
        F.col("symbol").alias("metric"),
    )


def price_series(bars: DataFrame) -> DataFrame:
    """Average price per bar as ``(time, value, metric)``."""
    return bar_series(bars, "average_price")


def volume_series(bars: DataFrame) -> DataFrame:
    """Total volume per bar as ``(time, value, metric)``."""
    return bar_series(bars, "total_volume")


def swing_series(bars: DataFrame) -> DataFrame:
    """Swing percent per bar as ``(time, value, metric)``."""
    return bar_series(bars, "price_swing_pct")


def merge_series(*frames: DataFrame) -> DataFrame:
    """Combine same-shaped result frames into one table (by column name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def measures_long(bars: DataFrame, measures: tuple[str, ...] = ("average_price", "total_volume", "price_swing_pct")) -> DataFrame:
    """All measure series of the bars in one pass, tagged by ``measure``.

    Equivalent to merging one series per measure, but the bars are read once.
    """
    long = bars.select("window_start", "symbol", *measures).unpivot(
        ["window_start", "symbol"], list(measures), "measure", "value"
    )
    return long.select(
        F.col("window_start").alias("time"), "value", F.col("symbol").alias("metric"), "measure"
    )


def sort_series(series: DataFrame) -> DataFrame:
    """Order by time ascending, metric (byte order) breaking ties."""
    return series.orderBy(F.col("time").asc(), F.col("metric").asc())


def series_label(series: DataFrame, prefix: str = "value ") -> DataFrame:
    """Add the label a panel gives a partitioned series: ``'value '`` plus the metric."""
    return series.withColumn("label", F.concat(F.lit(prefix), F.col("metric")))


def rename_series(series: DataFrame, pattern: str = SERIES_LABEL_PATTERN, replacement: str = SERIES_LABEL_REPLACEMENT,
                  label_col: str = "label", out_col: str = "label_out") -> DataFrame:
    """Rewrite labels matching ``pattern`` as a whole to ``replacement``; others stay.

    The pattern is anchored to the whole label (dot matching newlines too), so a
    greedy ``.*`` keeps the text after the last ``'value '`` that leaves a match.
    """
    anchored = f"(?s)^(?:{pattern})$"
    return series.withColumn(out_col, F.regexp_replace(F.col(label_col), anchored, replacement))


def log_scale(series: DataFrame, value_col: str = "value", out_col: str = "log_value") -> DataFrame:
    """Base-10 scale; NULL for NULL, zero or negative values, NaN stays NaN."""
    return series.withColumn(out_col, F.log10(F.col(value_col)))


def threshold_band(series: DataFrame, steps: list[tuple[float | None, str]] = SWING_BAND_STEPS,
                   value_col: str = "value", out_col: str = "band") -> DataFrame:
    """Colour band by absolute steps: the colour of the highest step the value reaches.

    Steps are ``(lower_bound, colour)`` with the base step's bound ``None``; a bound is
    inclusive. NULL values get no band; NaN counts above every number.
    """
    value = F.col(value_col)
    base = [c for b, c in steps if b is None]
    expr = F.lit(base[0] if base else None)
    for bound, colour in sorted((s for s in steps if s[0] is not None), key=lambda s: s[0]):
        expr = F.when(value >= F.lit(bound), F.lit(colour)).otherwise(expr)
    return series.withColumn(out_col, F.when(value.isNotNull(), expr))


def rank_at_time(series: DataFrame) -> DataFrame:
    """Rank all metrics at each instant by descending value, as a tooltip orders them.

    Ranks count 1, 2, 3 without sharing; ties break by metric (byte order); NaN ranks
    above every number and NULL after all others. Each partition holds one instant,
    so its size is bounded by the number of symbols.
    """
    w = Window.partitionBy("time").orderBy(F.col("value").desc_nulls_last(), F.col("metric").asc())
    return series.select("time", "metric", "value", F.row_number().over(w).alias("rank"))


def split_series(series: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per time, one column per listed symbol holding its value.

    Columns are fixed by ``symbols``, not by the data, so the schema is stable and the
    pivot needs no extra job to discover values.
    """
    symbols = list(symbols)
    wide = (
        series.where(F.col("metric").isin(symbols))
        .groupBy("time")
        .pivot("metric", symbols)
        .agg(F.first("value", ignorenulls=True))
    )
    # by position, as names that differ only by case can't be told apart by name
    wide = wide.toDF("time", *[f"_{k}" for k in range(len(symbols))])
    return wide.select("time", *[F.col(f"_{k}").cast("double") for k in range(len(symbols))]).toDF("time", *symbols)


def next_points(series: DataFrame, bucket_seconds: int = 86400, partition_col: str = "metric",
                time_col: str = "time", value_col: str = "value") -> DataFrame:
    """Each non-NULL point of a metric with the metric's next point: ``_p, _t, _v, _t2, _v2``
    (``_t2``/``_v2`` NULL for the last point).

    A metric may hold a large share of all points, so the next point is found within
    ``(metric, time bucket)`` partitions; only the last point of a bucket looks into the
    next non-empty bucket, through a table of one row per bucket.
    """
    points = series.where(F.col(value_col).isNotNull()).select(
        F.col(partition_col).alias("_p"), F.col(time_col).alias("_t"), F.col(value_col).alias("_v")
    )
    points = points.withColumn("_b", F.floor(F.unix_seconds("_t") / bucket_seconds))
    in_bucket = Window.partitionBy("_p", "_b").orderBy("_t")
    with_next = points.select(
        "_p", "_b", "_t", "_v",
        F.lead("_t").over(in_bucket).alias("_t2"),
        F.lead("_v").over(in_bucket).alias("_v2"),
        F.lag("_t").over(in_bucket).isNull().alias("_is_first"),
    )
    # One row per (metric, bucket): the first point of the next non-empty bucket.
    firsts = with_next.where("_is_first").select("_p", "_b", F.struct("_t", "_v").alias("_first"))
    bucket_next = firsts.select(
        "_p", "_b", F.lead("_first").over(Window.partitionBy("_p").orderBy("_b")).alias("_next")
    )
    return with_next.join(bucket_next, ["_p", "_b"], "left").select(
        "_p", "_t", "_v",
        F.coalesce("_t2", "_next._t").alias("_t2"),
        F.when(F.col("_t2").isNull(), F.col("_next._v")).otherwise(F.col("_v2")).alias("_v2"),
    )


def bridge_gaps(series: DataFrame, step: str | timedelta = "1 minute", bucket_seconds: int = 86400,
                partition_col: str = "metric", time_col: str = "time", value_col: str = "value") -> DataFrame:
    """Fill the gaps between consecutive points of each metric by linear interpolation.

    For consecutive points ``(t1, v1)``, ``(t2, v2)`` of a metric, every time
    ``t1 + k * step < t2`` with ``k >= 1`` gets ``v1 + (v2 - v1) * (t - t1) / (t2 - t1)``;
    nothing is added before the first or after the last point. Observed points keep
    their values and ``interpolated`` is false for them. Points with a NULL value are
    not points. Successors are found as in ``next_points``, so no metric's whole
    history meets in one task.
    """
    step_seconds = int(parse_duration(step).total_seconds())
    if step_seconds <= 0:
        raise ValueError("step must be positive")
    pairs = next_points(series, bucket_seconds, partition_col, time_col, value_col)
    t1 = F.unix_micros("_t")
    t2 = F.unix_micros("_t2")
    step_us = step_seconds * 1_000_000
    # Each point emits itself and the grid times before its successor, in one pass.
    grid = F.when(F.col("_t2").isNull() | (t2 - t1 <= step_us), F.array(t1)).otherwise(
        F.sequence(t1, t2 - 1, F.lit(step_us))
    )
    exploded = pairs.select("_p", "_t", "_v", "_t2", "_v2", F.explode(grid).alias("_tk"))
    observed = F.col("_tk") == t1
    value = F.when(observed, F.col("_v")).otherwise(
        F.col("_v") + (F.col("_v2") - F.col("_v")) * (F.col("_tk") - t1) / (t2 - t1)
    )
    return exploded.select(
        F.timestamp_micros("_tk").alias(time_col),
        F.col("_p").alias(partition_col),
        value.alias(value_col),
        (~observed).alias("interpolated"),
    )


def feed_gaps(series: DataFrame, step: str | timedelta = "1 minute", bucket_seconds: int = 86400) -> DataFrame:
    """Runs of missing points: for consecutive points of a metric more than one ``step``
    apart, the first and last missing grid time and how many steps are missing."""
    step_us = int(parse_duration(step).total_seconds()) * 1_000_000
    pairs = next_points(series, bucket_seconds).where(F.col("_t2").isNotNull())
    gap_us = F.unix_micros("_t2") - F.unix_micros("_t")
    missing = F.ceil(gap_us / F.lit(step_us)).cast("bigint") - 1
    return pairs.where(gap_us > step_us).select(
        F.col("_p").alias("metric"),
        F.col("_t").alias("last_seen"),
        F.col("_t2").alias("next_seen"),
        F.timestamp_micros(F.unix_micros("_t") + step_us).alias("first_missing"),
        F.timestamp_micros(F.unix_micros("_t") + missing * step_us).alias("last_missing"),
        missing.alias("missing_steps"),
    )
