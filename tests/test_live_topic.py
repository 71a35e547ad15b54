"""The live bar job on landings, republished topics and topics of several schemas."""

import json
import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tickbar.operators.evolution import read_evolved
from tickbar.operators.ingest import to_messages
from tickbar.operators.live_bars import single_trade_alerts
from tickbar.plans import live, topic
from tickbar.schemas import BAR_SCHEMA
from tickbar.session import new_run_dir
from tickbar.sources import bar_table
from tickbar.streaming.live_job import LiveBars

SCHEMA = json.dumps({"type": "record", "name": "Trade", "fields": [{"name": n, "type": t} for n, t in zip("eEspqT", ["string", "long", "string", "string", "string", "long"])]})
START = 1_717_500_000_000  # a full minute


def messages(spark, trades):
    """Messages of invented trades (landing, offset, seconds after START, price), all of one symbol and worth 1 each."""
    rows = [("trade", 0, "ABC", str(price), "1", START + int(1000 * second), landing, offset) for landing, offset, second, price in trades]
    trades = spark.createDataFrame(rows, "event_type string, event_ms long, symbol string, price_raw string, quantity_raw string, trade_ms long, landing long, offset long")
    keys = trades.select("landing", "offset", "event_type", "event_ms", "symbol", "price_raw", "quantity_raw", "trade_ms")
    sent = [to_messages(keys.where(F.col("offset") == r.offset), 1, SCHEMA).select("key", "value").first() for r in keys.collect()]
    packed = [(r.landing, 0, r.offset, m.key, m.value) for r, m in zip(keys.collect(), sent)]
    return spark.createDataFrame(packed, "landing long, partition int, offset long, key binary, value binary")


@pytest.fixture(scope="module")
def landed(spark):
    trades = [(1, 0, 10, 100), (1, 1, 20, 101), (2, 2, 30, 103), (2, 3, 130, 50), (3, 4, 40, 999), (3, 5, 70, 50), (4, 6, 131, 50.1), (4, 7, 80, 60)]
    return messages(spark, trades).cache()


def new_job(spark, root):
    registry = spark.createDataFrame([("t-value", 1, 1, SCHEMA)], "subject string, version int, schema_id int, schema string")
    metadata = spark.createDataFrame([(0, "ABC", "First", "X"), (3, "ABC", "Renamed", None), (0, "ABCD", "Other", "Y")], "landing long, symbol string, asset_name string, category string")
    return LiveBars(spark, root, registry, "t", metadata)


def outcome(job):
    bars = {r.ms: (r.trades, r.total_volume, r.high_price, r.low_price, r.is_anomaly, r.asset_name, r.last_landing) for r in job.bars().withColumn("ms", F.unix_millis("window_start") - START).collect()}
    alerts = [(r.ms // 60_000, r.raised_in, r.high_price, r.asset_name) for r in job.alerts().withColumn("ms", F.unix_millis("window_start") - START).orderBy("ms").collect()]
    late = [r.offset for r in job.late_trades().orderBy("offset").collect()]
    return bars, alerts, late


EXPECTED = (
    # after landing 2 the clock stands at 130 s, so windows that ended by 70 s are closed in landing 3
    {0: (3, 3.0, 103.0, 100.0, True, "First", 2), 60_000: (2, 2.0, 60.0, 50.0, True, "Renamed", 4), 120_000: (2, 2.0, 50.1, 50.0, False, "Renamed", 4)},
    [(0, 2, 103.0, "First"), (1, 4, 60.0, "Renamed")],
    [4],
)


def test_landings_in_one_batch(spark, landed):
    job = new_job(spark, new_run_dir(spark, "live-test"))
    job.take(landed, 0)
    assert outcome(job) == EXPECTED
    job.take(landed, 0)  # handed out again
    assert outcome(job) == EXPECTED


def test_restart_after_every_landing(spark, landed):
    root = new_run_dir(spark, "live-test")
    for landing in (1, 2, 3, 4):
        new_job(spark, root).take(landed.where(F.col("landing") <= landing), landing)
    assert outcome(new_job(spark, root)) == EXPECTED


def test_start_behind_a_position(spark, landed):
    job = new_job(spark, new_run_dir(spark, "live-test"))
    job.begin_after({0: 3})
    job.take(landed, 0)
    bars, _, late = outcome(job)
    assert bars[0][0] == 1 and late == [] and 4 in [r.offset for r in job.log.read("trades", "offset bigint, landing bigint").collect()]


def test_stream_over_the_landed_topic(spark, sf01):
    bars = live.follow_growing_topic(spark, sf01)
    trades = topic.tp.decode_versions(spark.read.schema(live.LANDED_SCHEMA).parquet(f"{sf01}/landed_messages.parquet"), spark.read.parquet(f"{sf01}/schema_versions.parquet"), "market_trades").count()
    late = live.late_trade_report(spark, sf01).count()
    assert late and bars.agg(F.sum("trades")).first()[0] + late == trades


def test_alert_on_one_trade(spark):
    rows = [("A", p) for p in (100.0, 100.5, 120.0)] + [("B", p) for p in (100.0, 100.0, 103.0, 103.0)] + [("C", 5.0), ("C", 6.0), ("D", 1.0), ("D", float("nan")), ("D", 0.0), ("D", None)]
    trades = spark.createDataFrame(rows, "symbol string, price double").withColumn("trade_timestamp", F.lit(datetime(2024, 6, 4)))
    found = {r.symbol: (r.trades, round(r.swing_without_one, 6), r.rests_on_one) for r in single_trade_alerts(trades).collect()}
    assert found == {"A": (3, 0.5, True), "B": (4, 3.0, False), "C": (2, 0.0, True)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_a_moved_topic_has_gapless_offsets_and_keeps_order(spark, request, which):
    tables = request.getfixturevalue(which)
    moved = topic.repartition_topic(spark, tables).cache()
    source = spark.read.parquet(f"{tables}/trade_messages.parquet")
    assert moved.select(F.col("source_partition"), F.col("source_offset"), "key", "value", "timestamp").exceptAll(source.select("partition", "offset", "key", "value", "timestamp")).isEmpty()
    assert moved.count() == source.count()
    places = moved.groupBy("partition").agg(F.min("offset"), F.max("offset") + 1, F.countDistinct("offset")).collect()
    assert all(r[1] == 0 and r[2] == r[3] for r in places) and sum(r[3] for r in places) == moved.count()
    keyed = moved.where("key is not null")
    assert keyed.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
    last = {}
    for r in keyed.orderBy("source_partition", "source_offset").collect():
        place = bytes(r.key), r.source_partition
        assert last.get(place, -1) < r.offset
        last[place] = r.offset


def test_older_schemas_are_resolved_to_the_newest(spark):
    old = {"type": "record", "name": "F", "fields": [{"name": "q", "type": "int"}, {"name": "side", "type": {"type": "enum", "name": "S", "symbols": ["BUY", "ODD"]}}, {"name": "gone", "type": "long"}]}
    new = {"type": "record", "name": "F", "fields": [
        {"name": "side", "type": {"type": "enum", "name": "S", "symbols": ["NONE", "BUY"], "default": "NONE"}},
        {"name": "quantity", "type": "double", "aliases": ["q"]}, {"name": "venue", "type": ["null", "string"], "default": None}, {"name": "lot", "type": "long", "default": 7}]}
    registry = spark.createDataFrame([("t-value", 1, 1, json.dumps(old)), ("t-value", 2, 2, json.dumps(new))], "subject string, version int, schema_id int, schema string")
    body = lambda number, content: b"\0" + struct.pack(">I", number) + content
    values = [
        body(1, bytes([6, 0, 2])), body(1, bytes([5, 2, 2])), body(1, bytes([6, 4, 2])),  # 3 BUY, -3 ODD, an unknown symbol
        body(2, bytes([2]) + struct.pack("<d", 1.5) + bytes([2, 4]) + b"XY" + bytes([8])), body(2, bytes([2])), body(9, b"\0"), b"\1" + body(1, b"")[1:], b"\0", None,
    ]
    sent = spark.createDataFrame(list(enumerate(map(lambda v: v and bytearray(v), values))), "offset long, value binary").withColumn("partition", F.lit(0))
    rows = [tuple(r)[2:] for r in read_evolved(sent, registry, "t").orderBy("offset").collect()]
    assert rows[:2] == [(1, "BUY", 3.0, None, 7, None), (1, "NONE", -3.0, None, 7, None)]
    assert rows[3] == (2, "BUY", 1.5, "XY", 4, None)
    assert [r[-1] for r in rows] == [None, None, "bad_body", None, "bad_body", "unknown_schema", "bad_magic", "short_value", "null_value"]


def test_repair_between_two_micro_batches(spark):
    root = new_run_dir(spark, "repair-test")
    bar_table.create_bars_table(spark, root)
    bar = lambda symbol, volume: (datetime(2024, 6, 4), datetime(2024, 6, 4, 0, 1), symbol, 1.0, volume, 1.0, 1.0, 0.0, False, None, None)
    rows = lambda *bars: spark.createDataFrame(bars, BAR_SCHEMA)
    assert bar_table.write_batch(rows(bar("A", 1.0), bar("B", 1.0), bar("C", 1.0)), root, 0)
    bar_table.write_repairs(rows(bar("A", 2.0), bar("B", 2.0)), root)
    bar_table.write_repairs(rows(bar("A", 3.0)), root)
    assert bar_table.write_batch(rows(bar("B", 4.0)), root, 1)
    stored = lambda: {r.symbol: r.total_volume for r in bar_table.read_bars(spark, root).collect()}
    assert stored() == {"A": 3.0, "B": 4.0, "C": 1.0}
    bar_table.compact_bars(spark, root)
    assert stored() == {"A": 3.0, "B": 4.0, "C": 1.0}
