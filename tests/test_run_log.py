"""Reports of streaming runs outlive the runs."""

import pytest
from pyspark.errors import StreamingQueryException

from tickbar.streaming.run_log import logged_runs, read_run_log


def test_reports_survive_a_failed_query(spark, tmp_path):
    for k in range(3):
        spark.range(k + 1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/numbers")

    def sink(rows, batch_id):
        rows.count()
        if batch_id == 2:
            raise ValueError("no room left")  # a failure made up for this test

    numbers = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/numbers")
    job = numbers.writeStream.queryName("numbers").foreachBatch(sink).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True)
    with pytest.raises(StreamingQueryException), logged_runs(spark, f"{tmp_path}/log"):
        job.start().awaitTermination()

    reports = read_run_log(spark, f"{tmp_path}/log").collect()
    assert len({r.run for r in reports}) == 1 and {r.query for r in reports} == {"numbers"}
    done = sorted((r.batch_id, r.input_rows) for r in reports if not r.ended)
    assert [batch for batch, _ in done] == [0, 1] and {n for _, n in done} < {1, 2, 3}
    [end] = [r for r in reports if r.ended]
    assert "no room left" in end.error
