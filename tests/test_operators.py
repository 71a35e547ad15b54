"""Smaller operators: SQL enrichment, record flattening, text frames, durations."""

from datetime import timedelta

from tickbar.functions.amounts import decimal_text_to_double
from tickbar.operators.bar_store import parse_duration
from tickbar.operators.series import split_series
from tickbar.operators.summaries import format_report
from tickbar.operators.topic import flatten_record
from tickbar.sources.frames import read_frames


def test_flatten_record_matches_fields_by_position(spark):
    # A decoded record made up for the test, with the case-colliding wire names e and E.
    df = spark.createDataFrame([(1, ("trade", 5, "AAA", "1.5", "2", 6))],
                               "k int, data struct<a:string,b:bigint,c:string,d:string,f:string,g:bigint>")
    decoded = df.selectExpr("k", "named_struct('e', data.a, 'E', data.b, 's', data.c, 'p', data.d, "
                                 "'q', data.f, 'T', data.g) AS data")
    out = flatten_record(decoded)
    assert out.columns == ["k", "event_type", "event_ms", "symbol", "price_raw", "quantity_raw", "trade_ms"]
    assert tuple(out.first()) == (1, "trade", 5, "AAA", "1.5", "2", 6)


def test_text_frames_keep_each_line(spark, tmp_path):
    # Frames made up for the test, one per line, one of them broken.
    lines = ['{"e":"trade","E":1,"s":"AAA","p":"1","q":"1","T":1}', "{bad", ""]
    path = tmp_path / "frames.txt"
    path.write_text("\n".join(lines) + "\n")
    out = read_frames(spark, str(path), fmt="text").collect()
    assert [r.value for r in out] == lines
    assert all(r.connection.endswith("frames.txt") for r in out)


def test_parse_duration():
    assert parse_duration("30 minutes") == timedelta(minutes=30)
    assert parse_duration("3 hours") == timedelta(hours=3)
    assert parse_duration("1 day") == timedelta(days=1)
    assert parse_duration(timedelta(seconds=5)) == timedelta(seconds=5)


def test_symbols_that_differ_by_case_stay_apart(spark):
    series = spark.createDataFrame([(1, "ABC", 1.0), (1, "abc", 2.0)], "time int, metric string, value double")
    wide = split_series(series, ["ABC", "abc"])
    assert wide.columns == ["time", "ABC", "abc"] and [tuple(r) for r in wide.collect()] == [(1, 1.0, 2.0)]


def test_report_text_of_numbers_that_are_none(spark):
    bars = spark.createDataFrame([(None, "A", float("nan"), None, float("nan"), True), (None, "B", 1.5, 2.0, 1.2345, False)],
                                 "window_start timestamp, symbol string, average_price double, total_volume double, price_swing_pct double, is_anomaly boolean")
    got = [(r.price_text, r.volume_text, r.swing_text) for r in format_report(bars).orderBy("symbol").collect()]
    assert got == [("NaN", "NULL", "NaN%"), ("1.5000", "2.00000", got[1][2])] and got[1][2].endswith("%")


def test_white_space_around_a_number_is_no_number(spark):
    texts = spark.createDataFrame([("100.5",), ("100.5\n",), (" 1",), ("NaN",)], "t string")
    assert [str(r[0]) for r in texts.select(decimal_text_to_double("t")).collect()] == ["100.5", "None", "None", "nan"]
