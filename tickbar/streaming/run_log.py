"""Reports of streaming runs, stored while they run, so that a failed run leaves them too.

A query keeps its latest reports only, and loses them with its session. ``logged_runs``
listens to the session's queries and stores each report as it arrives, and at last how the
run ended, with the error if there was one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from .bar_job import late_data_report

_REPORTS = """query string, reported_at string, batch_id bigint, input_rows bigint, undecodable bigint,
dropped_by_watermark bigint, state_rows bigint, ended boolean, error string"""


class RunLog(StreamingQueryListener):
    """Stores the reports of queries below ``root``, each run in a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._names: dict[str, str | None] = {}
        self._open: set[str] = set()
        self._changed = Condition()

    def _store(self, run: str, **values) -> None:
        names = [column.split()[0] for column in _REPORTS.split(",")]
        row = tuple(({"query": self._names.get(run)} | values).get(name) for name in names)
        self.spark.createDataFrame([row], _REPORTS).coalesce(1).write.mode("append").parquet(f"{self.root}/run={run}")

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._names[str(event.runId)] = event.name
            self._open.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        report = json.loads(event.progress.json)
        counts = late_data_report([report])
        self._store(
            report["runId"],
            reported_at=report["timestamp"],
            batch_id=int(report["batchId"]),
            state_rows=sum(int(o.get("numRowsTotal") or 0) for o in report.get("stateOperators") or []),
            ended=False,
            **{name: counts[name] for name in ("input_rows", "undecodable", "dropped_by_watermark")},
        )

    def onQueryIdle(self, event) -> None:
        """An idle query has nothing to report."""

    def onQueryTerminated(self, event) -> None:
        self._store(str(event.runId), ended=True, error=event.exception)
        with self._changed:
            self._open.discard(str(event.runId))
            self._changed.notify_all()

    def wait(self, seconds: float) -> None:
        """Wait until the end of every run is stored; reports arrive a little after a query has ended."""
        with self._changed:
            if not self._changed.wait_for(lambda: not self._open, seconds):
                raise TimeoutError(f"no end was stored for the runs {sorted(self._open)}")


@contextmanager
def logged_runs(spark: SparkSession, root: str, seconds: float = 60) -> Iterator[RunLog]:
    """Store the reports of all queries that start and end within the block.

    An error within the block is passed on once the reports are stored.
    """
    log = RunLog(spark, root)
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        try:
            log.wait(seconds)
        finally:
            spark.streams.removeListener(log)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """All stored reports, with the ``run`` they belong to: a row for each micro-batch, and one for the run's end."""
    return spark.read.schema(f"{_REPORTS}, run string").parquet(root)
