"""The bars table is laid out by day, and ranges read their own days alone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tickbar.operators import panels
from tickbar.operators.bar_store import current_bars, in_time_range
from tickbar.plans import bars as bar_jobs
from tickbar.plans import streams
from tickbar.schemas import BAR_SCHEMA
from tickbar.sources import bar_table as bt

MIDNIGHT = datetime(2024, 6, 4, tzinfo=timezone.utc)


def _bars(spark, minutes, price):
    start = [MIDNIGHT + timedelta(minutes=m) for m in minutes]
    return spark.createDataFrame([(t, t + timedelta(minutes=1), "AAA", price, 1.0, price, price, 0.0, False, None, None) for t in start], BAR_SCHEMA)


def _prices(rows):
    return {int((r.window_start.astimezone(timezone.utc) - MIDNIGHT).total_seconds() // 60): r.average_price for r in rows.collect()}


def _days(rows):
    return {f.split("day=")[1].split("/")[0] for f in rows.inputFiles()}


def test_a_range_reads_the_files_of_its_days(spark, tmp_path):
    root = f"{tmp_path}/bars"
    bt.create_bars_table(spark, root)
    read = lambda a, b: bt.read_rows_in_range(spark, root, MIDNIGHT + timedelta(minutes=a), MIDNIGHT + timedelta(minutes=b))
    assert read(0, 9).count() == 0
    bt.write_batch(_bars(spark, [-2000, -1, 0, 5], 1.0), root, 0)
    bt.write_batch(_bars(spark, [5, 6, 1500], 2.0), root, 1)
    bt.write_batch(_bars(spark, [], 3.0), root, 2)
    assert not bt.write_batch(_bars(spark, [7], 9.0), root, 2)  # a batch without bars is done as well

    for compacted in (False, True):
        assert _days(read(0, 6)) == {"2024-06-04"} and _days(read(-1, 0)) == {"2024-06-03", "2024-06-04"}
        assert _prices(current_bars(read(0, 6))) == {0: 1.0, 5: 2.0, 6: 2.0}  # both ends count
        assert read(-900, -800).count() == 0 and read(9000, 9999).count() == 0
        if not compacted:
            bt.compact_bars(spark, root)
    assert len(read(0, 6).inputFiles()) == 1

    bt.write_repairs(_bars(spark, [6], 4.0), root)
    assert _prices(current_bars(read(6, 6))) == {6: 4.0}
    assert _prices(bt.read_bars(spark, root)) == {-2000: 1.0, -1: 1.0, 0: 1.0, 5: 2.0, 6: 4.0, 1500: 2.0}


def test_the_latest_panel_equals_one_over_all_bars(spark, odd):
    got = bar_jobs.latest_stored_panel(spark, odd).collect()
    bars = bar_jobs.topic_bars_batch(spark, odd)
    now = datetime.fromtimestamp(bars.agg(F.unix_seconds(F.max("window_start"))).first()[0], timezone.utc)
    every = in_time_range(bars, now - timedelta(minutes=30), now).withColumn("batch_id", F.lit(0))
    assert got and [str(r) for r in got] == [str(r) for r in panels.price_panel(every, now).collect()]


def test_the_run_log_counts_every_message(spark, odd):
    reports = streams.bar_job_run_log(spark, odd).collect()
    assert sum(r.input_rows for r in reports if not r.ended) == spark.read.parquet(f"{odd}/trade_messages.parquet").count()
    assert [r.error for r in reports if r.ended] == [None]
