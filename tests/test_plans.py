"""Plan shapes the jobs rely on at scale."""
from tickbar.plans import bars as bj
from tickbar.plans import ingest as ij
from tickbar.plans import serving as sv


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, sf01):
    p = plan(sv.in_time_range(spark, sf01))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in p


def test_current_version_keeps_one_row_per_key_before_the_shuffle(spark, sf01):
    p = plan(sv.current_bars(spark, sf01))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_anomaly_count_reads_only_needed_columns(spark, sf01):
    p = plan(sv.anomaly_count(spark, sf01))
    assert "ReadSchema: struct<window_start:timestamp,symbol:string,is_anomaly:boolean,batch_id:bigint>" in p


def test_no_row_at_a_time_python(spark, sf01):
    for df in [ij.conform_trades(spark, sf01), bj.topic_trades(spark, sf01), sv.bridge_gaps(spark, sf01)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
