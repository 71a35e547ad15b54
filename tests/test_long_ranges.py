"""Longer bars, alert incidents, usual swings, candles, repeats, repairs and topic upgrades."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tickbar.operators.reconcile import bars_to_repair
from tickbar.plans import bars, topic
from tickbar.sources import bar_table

from tb_helpers import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repeats_are_messages_beyond_distinct_values(spark, request, which):
    tables = request.getfixturevalue(which)
    decoded = bars.tp.decode_versions(bars.read_topic(spark, f"{tables}/trade_messages.parquet"),
                                      spark.read.parquet(f"{tables}/schema_versions.parquet"), "market_trades", keep=("value",))
    groups = {}
    for r in decoded.collect():
        groups.setdefault((r.symbol, r.trade_ms // 3_600_000), []).append(bytes(r.value))
    expected = {key: (len(v), len(v) - len(set(v))) for key, v in groups.items() if len(v) > len(set(v))}
    got = bars.repeated_trade_report(spark, tables).withColumn("h", F.unix_seconds("hour") / 3600).collect()
    assert {(r.symbol, int(r.h)): (r.messages, r.repeats) for r in got} == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_upgraded_messages_decode_alike(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    registry = spark.read.parquet(f"{tables}/schema_versions.parquet")
    upgraded = topic.upgrade_topic_schema(spark, tables)
    again = topic.tp.decode_versions(upgraded, registry, "market_trades")
    before = topic.decode_versions(spark, tables)
    newest = before.agg(F.max("schema_version")).first()[0]
    assert again.select("schema_version").distinct().collect() == [(newest,)]
    assert_same_rows(again.drop("schema_version").collect(), before.drop("schema_version").collect())
    twice = topic.tp.upgrade_messages(upgraded, registry, "market_trades").drop("decoded")
    assert_same_rows(twice.collect(), upgraded.collect())


def test_repair_leaves_nothing_to_repair(spark, odd):
    root = bars._store_versions(spark, odd, "bars-repair-test")
    key = ["window_start", "symbol"]
    before = bar_table.read_bars(spark, root).collect()
    repaired = bars.repair_bars_table(spark, odd, root).collect()
    assert repaired and {r.status for r in repaired} <= {"missing", "changed"}
    fixed = {(r.window_start, r.symbol): tuple(r)[:-1] for r in repaired}
    expected = {(r.window_start, r.symbol): tuple(r) for r in before} | fixed
    assert_same_rows(bar_table.read_bars(spark, root).collect(), list(expected.values()))
    assert bars.repair_bars_table(spark, odd, root).select(*key).isEmpty()


def test_repairs_of_infinite_and_nearly_equal_measures(spark):
    """Invented bars."""
    inf, start = float("inf"), datetime(2024, 6, 3)
    schema = "window_start timestamp, symbol string, average_price double, total_volume double, high_price double, low_price double"
    table = lambda prices: spark.createDataFrame([(start, s, p, 1.0, 1.0, 1.0) for s, p in prices.items()], schema)
    rebuilt = table({"A": inf, "B": inf, "C": 1.0, "D": 1.0, "E": inf, "F": None})
    stored = table({"A": 5.0, "B": inf, "C": 1.0 + 1e-9, "D": inf, "E": -inf})
    assert {r.symbol: r.status for r in bars_to_repair(rebuilt, stored).collect()} == {"A": "changed", "D": "changed", "E": "changed", "F": "missing"}
