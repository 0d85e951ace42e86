"""What every trigger of a stream read, and what its watermark made it drop."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

TRIGGER_LINE = "batch_id bigint, watermark timestamp, input_rows bigint, dropped_rows bigint, state_rows bigint"


class TriggerLog(StreamingQueryListener):
    """Collects one line per trigger of the named query: batch id, watermark, rows read, dropped and in state.

    ``dropped_rows`` are late rows that reach a stateful operator.  Spark counts
    them behind the partial aggregation, so late events of one group and window
    that a task reads together are one row.  The first trigger has no watermark yet.
    """

    def __init__(self, query_name: str):
        self.query_name, self.run_id = query_name, None
        self.lines: dict[int, tuple] = {}
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.query_name:
            return
        text = dict(progress.eventTime).get("watermark")
        watermark = dt.datetime.fromisoformat(text) if text and not text.startswith("1970-01-01T00:00:00") else None
        operators = progress.stateOperators
        self.lines[progress.batchId] = (progress.batchId, watermark, progress.numInputRows,
                                        sum(op.numRowsDroppedByWatermark for op in operators),
                                        sum(op.numRowsTotal for op in operators))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def read(self, spark: SparkSession, timeout: float = 60) -> DataFrame:
        """The lines of a stream that has ended, one per trigger."""
        if not self.ended.wait(timeout):
            raise TimeoutError(f"the query {self.query_name} has not ended")
        return spark.createDataFrame([self.lines[key] for key in sorted(self.lines)], TRIGGER_LINE)
