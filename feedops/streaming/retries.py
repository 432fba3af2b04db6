"""Retry queue for payload files that a stream failed to read.

A source delivers each row only once, so a temporarily unavailable file would otherwise never be processed.
Its row is queued in a small table, added to every later batch until it is resolved, and reported in the store's
fault table under the step 'stream'. Only rows that reference files are queued, so no payload is copied.
When no new data arrives, an empty file written to a second source triggers a micro-batch to run the retries.
"""

import logging
import threading
import uuid
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedops.plans.faults import open_faults, record_attempts
from feedops.sources.folders import list_active_loads, new_load_path

logger = logging.getLogger(__name__)

# An idle stream retries queued files with exponential backoff, doubling from the initial delay up to the maximum.
INITIAL_BACKOFF_S = 60.0
MAX_BACKOFF_S = 3600.0

_FAULT_STEP = "stream"


@dataclass(frozen=True)
class RetryQueue:
    """Rows pending retry for the stream that writes to `store`. `file` gives each row's name in the fault table."""

    spark: SparkSession
    store: str
    schema: str
    key: list[str]
    file: Column

    def waiting(self, before: int | None = None) -> DataFrame | None:
        """Return the rows queued now, or just before batch `before` if given. Return None if there are none."""
        if not (
            loads := list_active_loads(self.spark, f"{self.store}/waiting", before)
        ):
            return None
        pending = self.spark.read.schema(self.schema).parquet(*loads)
        return None if pending.isEmpty() else pending

    def waking(self, stream: DataFrame) -> DataFrame:
        """Union `stream` with the wake-up source, so queued rows trigger a batch on start even without new data."""
        self._wake()
        return stream.unionByName(
            self.spark.readStream.schema(self.schema).parquet(
                f"{self.store}/wake_ups/*"
            )
        )

    def keep_waking(
        self, query: StreamingQuery, initial_backoff_s: float
    ) -> StreamingQuery:
        """Periodically trigger a batch when `query` is idle and rows are queued, until the query terminates.

        The query must read a stream returned by `waking`. The backoff doubles while rows remain queued.
        An initial backoff of 0 disables idle retries.
        """

        def run_retry_loop() -> None:
            backoff_s = initial_backoff_s
            max_backoff_s = max(initial_backoff_s, MAX_BACKOFF_S)
            # Query failures are already reported to the caller that owns the query.
            with suppress(StreamingQueryException):
                while not query.awaitTermination(backoff_s):
                    try:
                        if not query.status["isDataAvailable"]:
                            backoff_s = (
                                min(2 * backoff_s, max_backoff_s)
                                if self._wake()
                                else initial_backoff_s
                            )
                    except (Py4JJavaError, PySparkException):
                        logger.warning(
                            "could not wake the stream of %s", self.store, exc_info=True
                        )

        if initial_backoff_s > 0:
            threading.Thread(
                target=run_retry_loop, name="feedops-retries", daemon=True
            ).start()
        return query

    def _wake(self) -> bool:
        """Trigger a batch if any rows are queued, and return whether one was triggered."""
        if self.waiting() is None:
            return False
        empty_df = self.spark.read.schema(self.schema).parquet()
        empty_df.write.parquet(f"{self.store}/wake_ups/{uuid.uuid4().hex}")
        return True

    def added_to(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Union `batch` with the queued rows, excluding those whose payload the batch redelivers.

        Pass `batch_id` both here and to `settle` if a replayed batch must see the same rows.
        """
        if (pending := self.waiting(batch_id)) is None:
            return batch
        return batch.unionByName(
            pending.join(
                batch.dropna("all", subset=["path", "body"]), self.key, "left_anti"
            )
        )

    def settle(
        self,
        attempted: DataFrame,
        faults: DataFrame,
        succeeded: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Replace the queue with the `attempted` rows whose keys have a `fault` in `faults`.

        Any other previously queued row is marked 'succeeded' if its key is in `succeeded`, and 'superseded' otherwise.
        """
        # A crashed batch may have recorded a fault without queueing its row, so check open faults too.
        faulted_feeds = (
            open_faults(self.spark, self.store)
            .filter(col("step") == _FAULT_STEP)
            .select("feed")
        )
        if (
            self.waiting() is None
            and faulted_feeds.union(faults.select("feed")).isEmpty()
        ):
            return
        faults = faults.groupBy(*self.key).agg(F.min("fault").alias("cause"))
        attempts = (
            succeeded.select(*self.key)
            .distinct()
            .join(faults, self.key, "full")
            .withColumn("file", self.file)
        )
        record_attempts(
            attempts.unionByName(faulted_feeds, allowMissingColumns=True),
            self.store,
            _FAULT_STEP,
        )
        failed = (
            attempted.dropna(subset="path")
            .join(faults, self.key, "left_semi")
            .dropDuplicates(self.key)
        )
        failed.write.parquet(
            new_load_path(self.spark, f"{self.store}/waiting", batch_id, full=True)
        )
