"""Legends of long ranges, kept current while bars land.

A legend over days is merged from one row per day and symbol. A micro-batch changes the rows
of the days and symbols in it alone: these are counted anew from their own current bars, so
a bar that shrinks takes its old maximum back out. Layout below the root:

    bars/day=<d>/    every bar row that landed, with its batch id
    legends/         a row for each day and symbol that an update touched; the newest one holds

Both are only ever appended to. An update that is repeated, or that stopped half way and runs
again, adds rows that change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..operators.bar_store import current_bars
from ..operators.summaries import utc_date
from ..schemas import BAR_COLUMNS, BAR_VERSION_SCHEMA

_LEGENDS = """day date, symbol string, version bigint, bars bigint, last_start timestamp, last_price double,
max_price double, min_price double, total_volume double, max_swing double"""


def update_legends(bars: DataFrame, root: str) -> None:
    """Take in the bars of one or more micro-batches (with ``batch_id``), in rising order of batches."""
    spark = bars.sparkSession
    landed = bars.select(*BAR_COLUMNS, "batch_id", utc_date("window_start").alias("day"))
    landed.write.mode("append").partitionBy("day").parquet(f"{root}/bars")

    touched = landed.select("day", "symbol").distinct()
    days = [r.day for r in touched.select("day").distinct().collect()]  # a batch spans few days; only their files are read
    stored = spark.read.schema(StructType([*BAR_VERSION_SCHEMA.fields, StructField("day", DateType())])).parquet(f"{root}/bars")
    now = current_bars(stored.where(F.col("day").isin(days)).join(touched, ["day", "symbol"], "left_semi"), keep_batch_id=True)
    legends = now.groupBy(utc_date("window_start").alias("day"), "symbol").agg(
        F.max("batch_id").alias("version"),
        F.count("*").alias("bars"),
        F.max("window_start").alias("last_start"),
        F.max_by("average_price", "window_start").alias("last_price"),
        F.max("average_price").alias("max_price"),
        F.min("average_price").alias("min_price"),
        F.sum("total_volume").alias("total_volume"),
        F.max("price_swing_pct").alias("max_swing"),
    )
    legends.write.mode("append").parquet(f"{root}/legends")


def legend_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the legends at ``root`` current."""
    return lambda bars, batch_id: update_legends(bars.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root)


def read_legends(spark: SparkSession, root: str, first_day: date | str, last_day: date | str) -> DataFrame:
    """Per symbol over whole UTC days, both included: bars, last, highest and lowest average
    price, total volume and largest swing. Reads a row per day and symbol, and no bars."""
    days = spark.read.schema(_LEGENDS).parquet(f"{root}/legends")
    days = days.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    values = [c for c in days.columns if c not in ("day", "symbol", "version")]
    newest = days.groupBy("day", "symbol").agg(F.max_by(F.struct(*values), "version").alias("legend")).select("symbol", "legend.*")
    return newest.groupBy("symbol").agg(
        F.sum("bars").alias("bars"),
        F.max_by("last_price", "last_start").alias("last_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").alias("total_volume"),
        F.max("max_swing").alias("max_swing"),
    )
