"""Bars from trades, the bars table lifecycle, and reconciliation reports."""

import math
from datetime import datetime, timezone

import pytest
from tickbar.plans import bars as bj
from tickbar.plans import serving as sv

from avro_reference import duck_with_trades
from tb_helpers import assert_same_rows, compare_with_sql

_AMOUNT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed(col):
    return f"(CASE WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match({col}, '{_AMOUNT}') THEN TRY_CAST({col} AS DOUBLE) END)"


TOPIC_TYPED = f"""
SELECT partition, "offset", timestamp, symbol, {_typed('price_raw')} AS price, {_typed('quantity_raw')} AS quantity,
       CAST(make_timestamp(trade_ms * 1000) AS TIMESTAMPTZ) AS ts, trade_ms, event_ms
FROM topic_trades_raw
"""


def topic_bars_sql(width: str, with_meta: bool, with_count: bool = False) -> str:
    swing = "CASE WHEN low_price <> 0 THEN (high_price - low_price) / low_price * 100 END"
    return f"""
WITH t AS ({TOPIC_TYPED}),
b AS (SELECT time_bucket(INTERVAL {width}, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, symbol,
             count(*) AS trades, avg(price) AS average_price, sum(quantity) AS total_volume,
             max(price) AS high_price, min(price) AS low_price FROM t GROUP BY ALL),
meta AS ({bj.READ_METADATA_SQL})
SELECT b.window_start, b.window_start + INTERVAL {width} AS window_end, b.symbol,
       {"trades," if with_count else ""} average_price, total_volume, high_price, low_price,
       {swing} AS price_swing_pct, coalesce({swing} > 1.5, false) AS is_anomaly
       {", m.asset_name, m.category" if with_meta else ""}
FROM b LEFT JOIN meta m ON b.symbol = m.symbol
"""


def check(df, sql, con, ordered=False):
    assert_same_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_topic_bars_and_durations(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck_with_trades(tables)
    check(bj.topic_bars_batch(spark, tables), topic_bars_sql("1 MINUTE", True), con)
    check(bj.bars_by_duration(spark, tables), topic_bars_sql("1 HOUR", False, True), con)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_topic_reports(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck_with_trades(tables)
    hour = "CAST(make_timestamp((trade_ms // 3600000) * 3600000 * 1000) AS TIMESTAMPTZ)"
    check(bj.trade_latency_report(spark, tables), f"""
        WITH t AS ({TOPIC_TYPED})
        SELECT symbol, {hour} AS hour, count(*) AS messages, max(epoch_ms(timestamp) - trade_ms) AS max_delay_ms,
               count(*) FILTER (WHERE epoch_ms(timestamp) - trade_ms > 60000) AS late_messages
        FROM t GROUP BY ALL""", con)
    check(bj.unmatched_symbols(spark, tables), f"""
        WITH t AS ({TOPIC_TYPED}), meta AS ({bj.READ_METADATA_SQL}),
        s AS (SELECT symbol, count(*) AS trades, min(trade_ms) AS f, max(trade_ms) AS l FROM t GROUP BY symbol)
        SELECT s.symbol, CASE WHEN m.symbol IS NULL THEN 'missing' ELSE 'conflicting' END AS reason, trades,
               CAST(make_timestamp(f * 1000) AS TIMESTAMPTZ), CAST(make_timestamp(l * 1000) AS TIMESTAMPTZ)
        FROM s LEFT JOIN meta m ON s.symbol = m.symbol WHERE m.symbol IS NULL OR m.conflict""", con)
    from tickbar.plans.ingest import FRAME_CONTRACT_SQL
    check(bj.frame_topic_volume_check(spark, tables), f"""
        WITH c AS ({FRAME_CONTRACT_SQL}),
        f AS (SELECT symbol, {hour} AS hour, count(*) AS n, sum({_typed('quantity_raw')}) AS v
              FROM c WHERE reject_reason IS NULL GROUP BY ALL),
        t AS (SELECT symbol, {hour} AS hour, count(*) AS n, sum(quantity) AS v FROM ({TOPIC_TYPED}) GROUP BY ALL)
        SELECT coalesce(f.symbol, t.symbol), coalesce(f.hour, t.hour), coalesce(f.n, 0), coalesce(t.n, 0), f.v, t.v
        FROM f FULL JOIN t ON f.symbol = t.symbol AND f.hour = t.hour""", con)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_frame_replay_and_metadata(spark, request, which):
    tables = request.getfixturevalue(which)
    compare_with_sql(bj.replay_frames_to_bars(spark, tables), bj.REPLAY_FRAMES_TO_BARS_SQL, tables)
    compare_with_sql(bj.read_metadata(spark, tables), bj.READ_METADATA_SQL, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bars_table_lifecycle(spark, request, which):
    tables = request.getfixturevalue(which)
    compare_with_sql(bj.create_bars_table(spark, tables),
                     "SELECT * EXCLUDE (batch_id) FROM bar_store", tables)
    compare_with_sql(bj.upsert_bar_batches(spark, tables), sv.CURRENT_BARS_SQL, tables)
    compacted = bj.compact_bar_store(spark, tables)
    compare_with_sql(compacted, f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, symbol
        ORDER BY batch_id DESC) AS rn FROM bar_store) WHERE rn = 1""".replace("SELECT * FROM", "SELECT * EXCLUDE (rn) FROM"), tables)
    reset = bj.reset_bars(spark, tables)
    assert reset.count() == 0
    assert reset.columns == list(sv.CURRENT_BARS_SQL.split("FROM")[0].replace("SELECT", "").replace("\n", " ").replace(" ", "").split(","))


T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def _trade(symbol, ms, price, qty):
    return (symbol, T0 + ms, price, qty)


# Trades made up for the test, each group probing one rule of the bar measures.
FX = [
    _trade("AAA", 0, "100", "1"), _trade("AAA", 30000, "102", "3"), _trade("AAA", 59999, "101", "0.5"),
    _trade("AAA", 60000, "103", "2"),
    _trade("BBB", 1000, "200", "1"), _trade("BBB", 1000, "200", "1"), _trade("BBB", 2000, "203", "1"),
    _trade("CCC", 1000, "10", "1"), _trade("CCC", 2000, "10.15", "1"),
    _trade("DDD", 1000, "0", "1"), _trade("DDD", 2000, "5", "1"),
    _trade("EEE", 1000, "abc", "4"),
    _trade("FFF", 1000, "7", "x"),
    _trade("GGG", 1000, "NaN", "1"), _trade("GGG", 2000, "3", "1"),
]


def test_read_metadata_from_csv(spark, tmp_path):
    from tickbar.sources.metadata import read_metadata

    # A small made-up dimension: one repeated row, one symbol whose rows disagree.
    csv = tmp_path / "assets.csv"
    csv.write_text("symbol,asset_name,category\nAAA,Alpha,Core\nBBB,Beta,Core\nBBB,Beta,Utility\n"
                   "CCC,Gamma,Utility\nCCC,Gamma,Utility\nDDD,Delta,\n")
    out = {r.symbol: r for r in read_metadata(spark, str(csv)).collect()}
    assert (out["AAA"].asset_name, out["AAA"].category, out["AAA"].conflict) == ("Alpha", "Core", False)
    assert (out["BBB"].asset_name, out["BBB"].category, out["BBB"].conflict) == (None, None, True)
    assert (out["CCC"].asset_name, out["CCC"].conflict) == ("Gamma", False)
    assert out["DDD"].category is None and out["DDD"].conflict is False


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_typed_trades(spark, request, which):
    from tickbar.plans import topic as tj

    tables = request.getfixturevalue(which)
    con = duck_with_trades(tables)
    check(tj.typed_trades(spark, tables),
          f"SELECT partition, \"offset\", symbol, price, quantity, ts, event_ms, trade_ms FROM ({TOPIC_TYPED})", con)
