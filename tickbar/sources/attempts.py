"""Tables that a streaming job writes in attempts, of which only finished ones count.

Each micro-batch writes below folders of its own attempt and at last adds a row to the
log, with notes for the next one. What an interrupted attempt left is never read, so a
micro-batch that is handed out again can't double or mix anything.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOG = "number bigint, attempt string, notes string"


class AttemptLog:
    """The finished attempts of the job at ``root``, oldest first, as (attempt, notes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        try:
            rows = spark.read.schema(_LOG).parquet(f"{root}/finished").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.done = [(r.attempt, json.loads(r.notes)) for r in rows]

    def begin(self) -> str:
        return uuid.uuid4().hex

    def path(self, table: str, attempt: str) -> str:
        return f"{self.root}/{table}/attempt={attempt}"

    def finish(self, attempt: str, notes: dict) -> None:
        row = (len(self.done), attempt, json.dumps(notes))
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        self.done.append((attempt, json.loads(row[2])))

    def read(self, table: str, schema: str, paths: list[str] | None = None) -> DataFrame:
        """Rows of a table: of all finished attempts, or below the given paths."""
        if paths is None:
            paths = [self.path(table, attempt) for attempt, notes in self.done if not notes.get("empty")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
