"""Serving jobs over the versioned bar store, compared with their reference SQL."""

import pytest

from tickbar.plans import serving as sv

from tb_helpers import compare_with_sql

CASES = [
    ("current_bars", sv.current_bars, sv.CURRENT_BARS_SQL, False),
    ("in_time_range", sv.in_time_range, sv.IN_TIME_RANGE_SQL, False),
    ("in_last", sv.in_last, sv.IN_LAST_SQL, False),
    ("price_series", sv.price_series, sv.PRICE_SERIES_SQL, False),
    ("volume_series", sv.volume_series, sv.VOLUME_SERIES_SQL, False),
    ("swing_series", sv.swing_series, sv.SWING_SERIES_SQL, False),
    ("merge_series", sv.merge_series, sv.MERGE_SERIES_SQL, False),
    ("sort_series", sv.sort_series, sv.SORT_SERIES_SQL, True),
    ("rename_series", sv.rename_series, sv.RENAME_SERIES_SQL, False),
    ("log_scale_series", sv.log_scale_series, sv.LOG_SCALE_SERIES_SQL, False),
    ("threshold_band", sv.threshold_band, sv.THRESHOLD_BAND_SQL, False),
    ("rank_at_time", sv.rank_at_time, sv.RANK_AT_TIME_SQL, False),
    ("bridge_gaps", sv.bridge_gaps, sv.BRIDGE_GAPS_SQL, False),
    ("alert_feed", sv.alert_feed, sv.ALERT_FEED_SQL, True),
    ("price_summary", sv.price_summary, sv.PRICE_SUMMARY_SQL, False),
    ("volume_summary", sv.volume_summary, sv.VOLUME_SUMMARY_SQL, False),
    ("swing_summary", sv.swing_summary, sv.SWING_SUMMARY_SQL, False),
    ("bar_count", sv.bar_count, sv.BAR_COUNT_SQL, False),
    ("anomaly_count", sv.anomaly_count, sv.ANOMALY_COUNT_SQL, False),
    ("anomaly_list", sv.anomaly_list, sv.ANOMALY_LIST_SQL, False),
    ("latest_bars", sv.latest_bars, sv.LATEST_BARS_SQL, True),
    ("category_volume", sv.category_volume, sv.CATEGORY_VOLUME_SQL, False),
    ("enrich_bars", sv.enrich_current_bars, sv.ENRICH_BARS_SQL, False),
    ("symbol_day_summary", sv.symbol_day_summary, sv.SYMBOL_DAY_SUMMARY_SQL, False),
    ("anomaly_rate_by_category", sv.anomaly_rate_by_category, sv.ANOMALY_RATE_BY_CATEGORY_SQL, True),
    ("bar_revision_report", sv.bar_revision_report, sv.BAR_REVISION_REPORT_SQL, False),
    ("replayed_batches", sv.replayed_batches, sv.REPLAYED_BATCHES_SQL, False),
    ("volume_panel", sv.volume_panel, sv.VOLUME_PANEL_SQL, True),
    ("price_panel", sv.price_panel, sv.PRICE_PANEL_SQL, True),
    ("swing_panel", sv.swing_panel, sv.SWING_PANEL_SQL, True),
    ("log_price_panel", sv.log_price_panel, sv.LOG_PRICE_PANEL_SQL, True),
    ("bar_gap_report", sv.bar_gap_report, sv.BAR_GAP_REPORT_SQL, False),
    ("bars_sql", sv.bars_sql_report, sv.BARS_SQL_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_serving_job_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    tables = request.getfixturevalue(which)
    compare_with_sql(job(spark, tables), sql, tables, ordered=ordered)


def test_split_series_columns_and_values(spark, sf01):
    from tb_helpers import duck

    out = sv.split_series(spark, sf01)
    symbols = sv.default_split_symbols(spark, sf01)
    assert out.columns == ["time"] + symbols
    assert symbols == sorted(symbols, key=lambda s: s.encode())
    con = duck(sf01)
    expected = {}
    for t, m, v in con.execute(f"{sv._CUR} SELECT window_start, symbol, average_price FROM cur").fetchall():
        if m in symbols:
            expected.setdefault(t, {})[m] = v
    got = {r["time"]: r.asDict() for r in out.collect()}
    assert len(got) == len(expected)
    import math
    for t, row in expected.items():
        g = got[t.replace(tzinfo=None)] if t.replace(tzinfo=None) in got else got[t]
        for m in symbols:
            a, b = g[m], row.get(m)
            assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))


def test_format_report_text(spark, sf01):
    from decimal import ROUND_HALF_UP, Decimal

    def fixed(x, places, suffix=""):
        if x is None:
            return "NULL"
        if x != x:
            return "NaN" + suffix
        return str(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)) + suffix

    cur = {(r.window_start, r.symbol): r for r in sv.current_bars(spark, sf01).collect()}
    for r in sv.format_report(spark, sf01).collect():
        b = cur[(r.window_start, r.symbol)]
        assert r.price_text == fixed(b.average_price, 4)
        assert r.volume_text == fixed(b.total_volume, 5)
        assert r.swing_text == fixed(b.price_swing_pct, 3, "%")
        assert r.flag_text == ("YES" if b.is_anomaly else "no")
        assert r.window_text == r.window_start.strftime("%Y-%m-%d %H:%M:%S")


def test_terminal_report_sections(spark, sf01):
    out = sv.terminal_report(spark, sf01)
    counts = {r.section: r["count"] for r in out.groupBy("section").count().collect()}
    assert counts["total"] == 1 and counts["latest"] == 20
    assert counts.get("anomaly", 0) == sv.anomaly_count(spark, sf01).first()[0]
