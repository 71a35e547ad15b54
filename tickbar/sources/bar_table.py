"""The keyed bars table on files: last-write-wins upserts that survive replays and restarts.

Layout below the table root (nothing is ever deleted or overwritten by this module):

    _generations/                    append-only log of generations, begun and finished
    <folder>/data/attempt=<a>/day=<d>/   bar rows that one write put down, with their batch ids
    <folder>/commits/batch=<id>/     the attempt that completed a micro-batch, and the days it holds
    <folder>/bulk_commits/           the attempts that completed many batches at once
    checkpoint-<s>/                  streaming checkpoint

Rows are laid out by UTC day, and commits name the days, so a panel of the last minutes
lists and reads the folders of its own day alone (``read_rows_in_range``).

A bar key ``(window_start, symbol)`` may have a row in many batches; the current bar is
the whole row of its highest committed batch id. A replayed batch id (Spark's
``foreachBatch`` is at-least-once) is skipped once committed; its commit is one path,
looked up directly. Rows of a write that never committed belong to no reader's attempt.

``reset`` starts a new generation with no rows and a new checkpoint, so the next run
starts at batch 0; ``compact`` writes one row per key into a new generation and keeps
the stream's checkpoint. Every generation has a folder name of its own, so what an
interrupted run left is never taken for data. ``unused_folders`` lists what may go.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bar_store import current_bars, in_time_range, utc_timestamp
from ..operators.summaries import utc_date
from ..schemas import BAR_COLUMNS, BAR_VERSION_SCHEMA

_GENERATIONS = "generation int, kind string, finished boolean, folder string, checkpoint string"
_COMMITS = "attempt string, batch bigint, days array<date>"
_DATA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in BAR_VERSION_SCHEMA.fields)}, repair bigint, attempt string, day date"


class Generation(NamedTuple):
    """Where the table's current rows, commits and stream progress are."""

    number: int
    folder: str
    checkpoint: str


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet rows below a path, or None where the path does not exist; other errors surface."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _generation(spark: SparkSession, root: str) -> Generation | None:
    """The last finished generation, or None where no table is."""
    log = _read(spark, f"{root}/_generations", _GENERATIONS)
    row = None if log is None else log.where("finished").orderBy(F.desc("generation")).first()
    return row and Generation(row.generation, f"{root}/{row.folder}", f"{root}/{row.checkpoint}")


def _current(spark: SparkSession, root: str) -> Generation:
    generation = _generation(spark, root)
    if generation is None:
        raise FileNotFoundError(f"no bars table at {root}")
    return generation


def _log(spark: SparkSession, root: str, number: int, kind: str, finished: bool, folder: str, checkpoint: str) -> None:
    row = [(number, kind, finished, folder, checkpoint)]
    spark.createDataFrame(row, _GENERATIONS).coalesce(1).write.mode("append").parquet(f"{root}/_generations")


def create_bars_table(spark: SparkSession, root: str) -> None:
    """Create the empty bars table at ``root``; an existing table is left untouched."""
    if _generation(spark, root) is None:
        name = uuid.uuid4().hex[:12]
        _log(spark, root, 0, "create", True, f"bars-{name}", f"checkpoint-{name}")


def checkpoint_location(spark: SparkSession, root: str) -> str:
    """Checkpoint folder of the table's stream."""
    return _current(spark, root).checkpoint


def _commits(spark: SparkSession, generation: Generation) -> DataFrame:
    """Attempt and batch id of every completed micro-batch."""
    found = [_read(spark, f"{generation.folder}/{name}", _COMMITS) for name in ("commits", "bulk_commits")]
    empty = spark.createDataFrame([], _COMMITS)
    return empty.unionByName(found[0] if found[0] is not None else empty).unionByName(found[1] if found[1] is not None else empty)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch ids completed in the table's current generation."""
    return _commits(spark, _current(spark, root)).select(F.col("batch").alias("batch_id")).distinct()


def _is_committed(spark: SparkSession, generation: Generation, batch_id: int) -> bool:
    if _read(spark, f"{generation.folder}/commits/batch={batch_id}", "attempt string") is not None:
        return True
    bulk = _read(spark, f"{generation.folder}/bulk_commits", _COMMITS)
    return bulk is not None and not bulk.where(F.col("batch") == batch_id).isEmpty()


def _put_down(rows: DataFrame, folder: str) -> DataFrame:
    """Write bar rows by day below an attempt of their own; returns what to commit: ``attempt``, ``batch`` and ``day`` of each row."""
    attempt = uuid.uuid4().hex
    path = f"{folder}/data/attempt={attempt}"
    rows.withColumn("day", utc_date("window_start")).write.partitionBy("day").parquet(path)
    written = rows.sparkSession.read.schema("batch_id bigint, day date").parquet(path)
    return written.select(F.lit(attempt).alias("attempt"), F.col("batch_id").alias("batch"), "day")


def write_batch(bars: DataFrame, root: str, batch_id: int, generation: Generation | None = None) -> bool:
    """Upsert one micro-batch of bars; returns False when the batch id was already committed.

    The rows go to a folder of this attempt, which the batch's commit then names. Readers
    resolve keys to their highest committed batch, so an upsert never rewrites earlier
    files. ``generation`` saves looking up the table's state for each of many batches.
    """
    spark = bars.sparkSession
    generation = generation or _current(spark, root)
    if _is_committed(spark, generation, batch_id):
        return False
    written = _put_down(bars.select(*BAR_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint")), generation.folder)
    # one row, for a batch without bars as well
    commit = written.agg(F.max("attempt").alias("attempt"), F.collect_set("day").alias("days"))
    commit.write.parquet(f"{generation.folder}/commits/batch={batch_id}")
    return True


def upsert_bars(root: str):
    """A ``foreachBatch`` function that upserts each micro-batch into the table at ``root``.

    The table's generation is looked up at the first batch; start the stream anew after a
    reset or a compaction.
    """
    known: list[Generation] = []

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if not known:
            known.append(_current(batch_df.sparkSession, root))
        write_batch(batch_df, root, int(batch_id), known[0])

    return sink


def _write_many(versions: DataFrame, folder: str) -> None:
    """Write the rows of many batches, then commit all of their ids together.

    Rows are gathered by day first, so that a day gets few files; adaptive execution splits large days.
    """
    rows = versions.select(*BAR_COLUMNS, F.col("batch_id").cast("bigint"))
    gathered = rows.withColumn("day", utc_date("window_start")).hint("rebalance", "day")
    written = _put_down(gathered, folder)
    written.groupBy("attempt", "batch").agg(F.collect_set("day").alias("days")).write.mode("append").parquet(f"{folder}/bulk_commits")


def write_versions(versions: DataFrame, root: str) -> None:
    """Upsert many micro-batches at once: ``versions`` holds bar rows with their ``batch_id``.

    The result equals applying the batches one by one in rising order. Batches already
    committed are left out, so a repeated call changes nothing.
    """
    spark = versions.sparkSession
    generation = _current(spark, root)
    done = _commits(spark, generation).select(F.col("batch").alias("batch_id"))
    _write_many(versions.join(done, "batch_id", "left_anti"), generation.folder)


def write_repairs(bars: DataFrame, root: str) -> None:
    """Overwrite bars between two micro-batches of the table's stream.

    The rows follow the last committed batch under its own id, so the stream's next batch
    is neither taken for done nor overruled.
    """
    spark = bars.sparkSession
    generation = _current(spark, root)
    last = committed_batches(spark, root).agg(F.max("batch_id")).first()[0]
    earlier = _all_rows(spark, generation).agg(F.max("repair")).first()[0]
    batch_id = -1 if last is None else last
    marks = {"batch_id": F.lit(batch_id).cast("bigint"), "repair": F.lit((earlier or 0) + 1).cast("bigint")}
    written = _put_down(bars.select(*BAR_COLUMNS).withColumns(marks), generation.folder)
    written.groupBy("attempt", "batch").agg(F.collect_set("day").alias("days")).write.mode("append").parquet(f"{generation.folder}/bulk_commits")


def _all_rows(spark: SparkSession, generation: Generation) -> DataFrame:
    """Every committed row of a generation, with its batch id and repair number."""
    data = _read(spark, f"{generation.folder}/data", _DATA)
    if data is None:
        return spark.createDataFrame([], _DATA).drop("attempt", "day")
    attempts = _commits(spark, generation).select("attempt").distinct()
    return data.join(attempts, "attempt", "left_semi").drop("attempt", "day")


def read_rows_in_range(spark: SparkSession, root: str, start: str | datetime, end: str | datetime) -> DataFrame:
    """Every committed row of bars whose window starts from ``start`` to ``end``, both included.

    The result suits operators that choose current bars themselves, such as panels. Only
    folders of the days in between are listed; there is one for each write to such a day,
    and ``compact_bars`` makes them one.
    """
    generation = _current(spark, root)
    day = F.col("day").between(utc_date(utc_timestamp(start)), utc_date(utc_timestamp(end)))
    held = _commits(spark, generation).select("attempt", F.explode("days").alias("day")).where(day).distinct().collect()
    if not held:
        return spark.createDataFrame([], _DATA).drop("attempt", "day")
    data = f"{generation.folder}/data"
    rows = spark.read.schema(_DATA).option("basePath", data).parquet(*(f"{data}/attempt={r.attempt}/day={r.day}" for r in held))
    return in_time_range(rows, start, end).drop("attempt", "day")


def read_bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar row of committed batches, with its ``batch_id``."""
    return _all_rows(spark, _current(spark, root)).select(*BAR_VERSION_SCHEMA.names)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current bars: one row per key, the whole row of its highest committed batch."""
    return current_bars(_all_rows(spark, _current(spark, root)))


def reset_bars(spark: SparkSession, root: str) -> None:
    """Empty the table and discard stream progress: a new generation with no rows and a new
    checkpoint folder, so the next run starts at batch id 0."""
    before = _generation(spark, root)
    if before is None:
        create_bars_table(spark, root)
        return
    name = uuid.uuid4().hex[:12]
    _log(spark, root, before.number + 1, "reset", True, f"bars-{name}", f"checkpoint-{name}")


def compact_bars(spark: SparkSession, root: str) -> None:
    """Rewrite the table as one row per key (its current row, batch id kept) into a new
    generation; the stream's checkpoint is kept. Run while the stream is stopped."""
    before = _current(spark, root)
    entry = before.number + 1, "compact"
    folder, checkpoint = f"bars-{uuid.uuid4().hex[:12]}", before.checkpoint.rsplit("/", 1)[1]
    _log(spark, root, *entry, False, folder, checkpoint)
    _write_many(current_bars(_all_rows(spark, before), keep_batch_id=True), f"{root}/{folder}")
    # ids whose rows were all replaced since stay committed, so that a replay is still skipped
    _commits(spark, before).withColumn("days", F.lit(None).cast("array<date>")).write.mode("append").parquet(f"{root}/{folder}/bulk_commits")
    _log(spark, root, *entry, True, folder, checkpoint)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of past or unfinished generations, which can be deleted while no job uses the table."""
    now = _current(spark, root)
    rows = _read(spark, f"{root}/_generations", _GENERATIONS).select("folder", "checkpoint").collect()
    return sorted({f"{root}/{name}" for row in rows for name in row} - {now.folder, now.checkpoint})
