"""Streaming jobs: stream equals batch, lateness by micro-batch, restart and replay."""

import json
import os
import tempfile
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tickbar.operators.ingest import to_messages
from tickbar.plans import bars as bj
from tickbar.plans import streams as sj
from tickbar.plans import topic as tj
from tickbar.schemas import MESSAGE_SCHEMA
from tickbar.sources import bar_table as bt
from tickbar.sources.topic import read_topic
from tickbar.streaming import bar_job

from tb_helpers import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_equals_batch(spark, sf01):
    batch = rows(bj.topic_bars_batch(spark, sf01))
    assert_same_rows(rows(sj.stream_trade_bars(spark, sf01)), batch)
    assert_same_rows(rows(sj.resume_trade_bars(spark, sf01)), batch)


def test_alerts_are_the_flagged_bars(spark, sf01):
    flagged = bj.topic_bars_batch(spark, sf01).where("is_anomaly").select(
        "window_start", "symbol", "price_swing_pct", "high_price", "low_price", "asset_name")
    assert_same_rows(rows(sj.stream_anomaly_alerts(spark, sf01)), rows(flagged))


def test_update_log_holds_every_bar_of_its_batch(spark, sf01):
    log = sj.bar_update_log(spark, sf01)
    assert "batch_id" in log.columns
    batch = rows(bj.topic_bars_batch(spark, sf01))
    assert_same_rows(rows(log.drop("batch_id")), batch)


def test_stream_ingest_equals_batch_ingest(spark, sf01):
    streamed = rows(sj.stream_frames_to_topic(spark, sf01))
    batch = rows(tj.ingest_frames_to_topic(spark, sf01))
    assert sorted(map(lambda r: (bytes(r[0]), bytes(r[1])), streamed)) == sorted(
        map(lambda r: (bytes(r[0]), bytes(r[1])), batch))


# A made-up registry with one trade schema, for hand-built topic files.
SCHEMA = json.dumps({"type": "record", "name": "Trade", "fields": [
    {"name": "e", "type": "string"}, {"name": "E", "type": "long"}, {"name": "s", "type": "string"},
    {"name": "p", "type": "string"}, {"name": "q", "type": "string"}, {"name": "T", "type": "long"}]})
T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def _write_file(spark, folder, seconds, first_offset):
    trades = spark.createDataFrame(
        [("trade", T0 + s * 1000, "AAA", "100", "1", T0 + s * 1000) for s in seconds],
        "event_type string, event_ms bigint, symbol string, price_raw string, quantity_raw string, trade_ms bigint")
    msgs = to_messages(trades, 1, SCHEMA).select(
        "key", "value", F.lit("trades").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    msgs.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]).coalesce(1).write.mode(
        "append").parquet(folder)
    time.sleep(1.1)


def _volumes(spark, root):
    out = {}
    for r in bt.read_bars(spark, root).collect():
        start = r.window_start if r.window_start.tzinfo else r.window_start.replace(tzinfo=timezone.utc)
        out[int((start - datetime(2024, 1, 1, tzinfo=timezone.utc)).total_seconds())] = r.total_volume
    return out


# Seconds after T0 of made-up trades, one landed file each.
FILES = [[10, 20], [200], [30], [40, 125]]


def test_interrupted_writes_and_compactions_leave_no_rows(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="run-bars-"), "bars")
    bt.create_bars_table(spark, root)
    assert bt.read_bars(spark, root).count() == 0
    row = bt.BAR_VERSION_SCHEMA
    bar = spark.createDataFrame([(None, None, "AAA", 1.0, 1.0, 1.0, 1.0, 0.0, False, None, None, 0)], row).drop("batch_id")
    # an attempt that wrote its rows and ended before its commit
    bar.withColumn("batch_id", F.lit(0).cast("long")).write.parquet(f"{bt._current(spark, root).folder}/data/attempt=lost/day=2024-06-03")
    assert bt.read_bars(spark, root).count() == 0
    assert bt.write_batch(bar, root, 0) and not bt.write_batch(bar, root, 0)
    assert bt.read_bar_versions(spark, root).count() == 1

    log = bt._log
    def stop(spark, root, number, kind, finished, *folders):
        if finished:
            raise KeyboardInterrupt
        log(spark, root, number, kind, finished, *folders)
    monkeypatch.setattr(bt, "_log", stop)
    with pytest.raises(KeyboardInterrupt):
        bt.compact_bars(spark, root)
    monkeypatch.setattr(bt, "_log", log)
    assert bt.read_bars(spark, root).count() == 1 and len(bt.unused_folders(spark, root)) == 1
    bt.compact_bars(spark, root)
    assert bt.read_bars(spark, root).count() == 1 and not bt.write_batch(bar, root, 0)
    bt.reset_bars(spark, root)
    assert bt.read_bars(spark, root).count() == 0 and len(bt.unused_folders(spark, root)) == 4


def test_a_commit_log_that_cannot_be_read_is_an_error(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-bars-"), "bars")
    bt.create_bars_table(spark, root)
    folder = bt._current(spark, root).folder
    os.makedirs(f"{folder}/bulk_commits")
    with open(f"{folder}/bulk_commits/part-0.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        bt.committed_batches(spark, root).count()


def test_a_bar_that_calms_down_is_no_alert(spark):
    """A price of 0 leaves a bar without a swing, so its earlier alert must go."""
    flagged = spark.createDataFrame([(0, True), (1, False)], "batch long, flag boolean")
    root = os.path.join(tempfile.mkdtemp(prefix="run-bars-"), "bars")
    bt.create_bars_table(spark, root)
    for batch, flag in [(r.batch, r.flag) for r in flagged.orderBy("batch").collect()]:
        bar = spark.createDataFrame([(None, None, "AAA", 1.0, 1.0, 1.0, 0.0 if batch else 0.5, None, flag, None, None, 0)], bt.BAR_VERSION_SCHEMA)
        bt.write_batch(bar.drop("batch_id"), root, batch)
        assert bt.read_bars(spark, root).where("is_anomaly").count() == int(flag)


def test_bar_job_progress(spark, sf01):
    out = sj.bar_job_progress(spark, sf01).collect()
    assert out and out[0].batch_id == 0
    from tb_helpers import duck
    n = duck(sf01).execute("SELECT count(*) FROM trade_messages").fetchone()[0]
    assert sum(r.input_rows for r in out) == n
    assert sum(r.undecodable for r in out) > 0


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, sf01):
    from tickbar.session import table_path
    from tickbar.sources.frames import read_frames
    from tickbar.streaming import ingest_job

    landed = tempfile.mkdtemp(prefix="run-frames-")
    frames = read_frames(spark, table_path(sf01, "trade_frames"))
    cut = F.lit(datetime(2024, 6, 3, 12, tzinfo=timezone.utc))
    frames.where(F.col("received_at") < cut).coalesce(1).write.mode("append").parquet(landed)
    time.sleep(1.1)
    frames.where(F.col("received_at") >= cut).coalesce(1).write.mode("append").parquet(landed)
    sid, schema = tj.subject_schema(spark, sf01, 1)
    run = tempfile.mkdtemp(prefix="run-ingest-")
    stream = read_frames(spark, landed, streaming=True, max_files_per_trigger=1)
    first = ingest_job.start_ingest_job(stream, sid, schema, f"{run}/topic", f"{run}/ck", trigger={"processingTime": "1 second"})
    bar_job.stop_after_first_batch(first)
    stream = read_frames(spark, landed, streaming=True, max_files_per_trigger=1)
    ingest_job.start_ingest_job(stream, sid, schema, f"{run}/topic", f"{run}/ck").awaitTermination()
    published = sorted((bytes(r.key), bytes(r.value)) for r in ingest_job.published_messages(spark, f"{run}/topic").collect())
    batch = sorted((bytes(r.key), bytes(r.value)) for r in tj.ingest_frames_to_topic(spark, sf01).collect())
    assert published == batch


def test_stream_reads_equal_batch_reads(spark, sf01):
    from tickbar.session import table_path
    from tickbar.sources.frames import read_frames

    for name, reader, cols in [
        ("trade_messages", lambda s: read_topic(spark, table_path(sf01, "trade_messages"), streaming=s),
         ["key", "value", "partition", "offset", "timestamp"]),
        ("trade_frames", lambda s: read_frames(spark, table_path(sf01, "trade_frames"), streaming=s),
         ["received_at", "connection", "value"]),
    ]:
        run = tempfile.mkdtemp(prefix=f"run-{name}-")
        reader(True).select(*cols).writeStream.format("parquet").option("checkpointLocation", f"{run}/ck") \
            .trigger(availableNow=True).start(f"{run}/out").awaitTermination()
        streamed = spark.read.parquet(f"{run}/out").select(*cols)
        batch = reader(False).select(*cols)
        assert streamed.count() == batch.count()
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
