"""Base class for streaming jobs, with one directory for checkpoint and tables and safe restarts."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavetally.sources.files import SharedPath
from wavetally.sources.stored import StoredTable
from wavetally.workspace import scratch_scope


class StreamingJob(ABC):
    """A streaming job that maintains `table` and resumes when restarted with the same path.

    Spark replays the unfinished micro-batch on restart, so `apply` must be idempotent. The stored
    state depends on the job's `parameters`, so resuming with different ones raises an error.
    """

    output_mode = "append"

    def __init__(self, path: str, table: StoredTable, **parameters):
        self._path = path
        self._parameters = json.dumps(parameters, default=str, sort_keys=True)
        self.table = table

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`. Without one, it stops once caught up."""
        self._claim_folder(sources[0].sparkSession)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(*sources).awaitTermination()
        return self.table.read()

    def _claim_folder(self, spark: SparkSession) -> None:
        params_file = SharedPath(spark, f"{self._path}/parameters.json")
        if not params_file.exists():
            params_file.create_text(self._parameters)
        elif (saved_params := params_file.read_text()) != self._parameters:
            raise ValueError(
                f"{self._path} was started with other parameters: {saved_params}"
            )

    def _run_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_no)


def append_once(table: StoredTable, df: DataFrame, batch_no: int) -> None:
    """Append a micro-batch idempotently, skipping it if an earlier attempt already committed."""
    if table.progress.get("batch_no", -1) < batch_no:
        table.append(df, batch_no=batch_no)
