"""Reading the versioned bars table: current versions, time ranges and version audits.

The sink writes every running value of a bar, so a bar key ``(window_start, symbol)``
has several rows, one per micro-batch that touched it. The current bar is the whole
row with the highest ``batch_id``; filters on measures (such as ``is_anomaly``) apply
only after that choice, while filters on the key may run before it and reach the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import BAR_COLUMNS, BAR_KEY


def utc_timestamp(value: str | datetime) -> Column:
    """A timestamp literal; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace(" UTC", "").replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def parse_duration(duration: str | timedelta) -> timedelta:
    """``'30 minutes'``, ``'3 hours'``, ``'1 day'`` or a timedelta."""
    if isinstance(duration, timedelta):
        return duration
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return timedelta(seconds=float(amount) * seconds)


def current_bars(store: DataFrame, keep_batch_id: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar key: the whole row of its highest ``batch_id``, NULLs included.

    Rows repeated under one batch id are equal, so the choice is unique. The plan is a
    single shuffle on the key followed by a sort within each key; groups are tiny (a
    bar has a handful of versions), so no key can be hot however skewed symbols are.
    ``more`` names further columns to keep, such as trade counts. Where rows have a ``repair``
    number, the last repair of a batch follows the batch itself.
    """
    order = [F.col(c).desc_nulls_last() for c in ("batch_id", "repair") if c in store.columns]
    latest_first = Window.partitionBy(*BAR_KEY).orderBy(*order)
    ranked = store.withColumn("_version_rank", F.row_number().over(latest_first))
    cols = BAR_COLUMNS + list(more) + (["batch_id"] if keep_batch_id else [])
    return ranked.where(F.col("_version_rank") == 1).select(*cols)


def in_time_range(bars: DataFrame, start: str | datetime, end: str | datetime, time_col: str = "window_start") -> DataFrame:
    """Bars whose window starts within ``[start, end]``; both ends are inclusive."""
    return bars.where(F.col(time_col).between(utc_timestamp(start), utc_timestamp(end)))


def in_last(bars: DataFrame, now: str | datetime, duration: str | timedelta = "3 hours", time_col: str = "window_start") -> DataFrame:
    """Bars in the trailing range ``[now - duration, now]``. ``now`` is an argument, never the clock."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now.strip().replace(" UTC", "").replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return in_time_range(bars, now - parse_duration(duration), now, time_col)


def current_bars_in_range(store: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Current bars of a time range. The range filter is on the key, so it is applied
    before version resolution and pushed into the scan."""
    return current_bars(in_time_range(store, start, end))


def current_bars_in_last(store: DataFrame, now: str | datetime, duration: str | timedelta) -> DataFrame:
    """Current bars of the trailing range ``[now - duration, now]``; the range is applied before version resolution."""
    return current_bars(in_last(store, now, duration))


def bar_revision_report(store: DataFrame) -> DataFrame:
    """Bars whose current version is smaller than an earlier one.

    Per key: ``versions`` (distinct batch ids), ``current_batch``, ``current_volume``
    (volume of the highest batch) and ``peak_volume`` (greatest non-null volume). A key
    appears when it has several versions and its current volume is NULL or below the
    peak, the mark of a restart that overwrote a bar with a partial one. Repeated copies
    of a batch collapse map-side in the first aggregation, so even a batch written many
    times over never meets in one task.
    """
    by_key = store.select(*BAR_KEY, "batch_id", "total_volume")
    per_batch = by_key.groupBy(*BAR_KEY, "batch_id").agg(
        F.max("total_volume").alias("batch_volume"),
    )
    per_key = per_batch.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("batch_id").alias("current_batch"),
        F.max_by("batch_volume", "batch_id").alias("current_volume"),
        F.max("batch_volume").alias("peak_volume"),
    )
    revised = (F.col("versions") > 1) & (
        F.col("current_volume").isNull() | (F.col("current_volume") < F.col("peak_volume"))
    )
    return per_key.where(revised).select(
        "window_start", "symbol", "versions", "current_batch", "current_volume", "peak_volume"
    )


def replayed_batches(store: DataFrame) -> DataFrame:
    """Micro-batches the sink wrote more than once, and whether the copies agree.

    One row per batch id in which some key has several rows: ``rows`` (all rows of the
    batch), ``keys`` (distinct keys of the batch) and ``consistent`` (every repeated
    key's rows are equal in all columns, NULL equal to NULL and NaN to NaN). Each step
    is a partial aggregation, so a batch holding a third of all rows is still counted
    map-side before it is shuffled.
    """
    value_cols = [c for c in BAR_COLUMNS if c not in BAR_KEY]
    exact = store.groupBy("batch_id", *BAR_KEY, *value_cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = exact.groupBy("batch_id", *BAR_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
    )
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.max("rows").alias("max_rows_per_key"),
        F.max("variants").alias("max_variants"),
    )
    return per_batch.where(F.col("max_rows_per_key") > 1).select(
        "batch_id",
        F.col("rows").cast("bigint").alias("rows"),
        "keys",
        (F.col("max_variants") == 1).alias("consistent"),
    )
