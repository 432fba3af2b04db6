"""File-based leases that enforce a single writer per store, across threads, processes and machines.

A lease is a numbered file in `<store>/_lease`. A writer acquires it by exclusively creating the next number, renews
it by rewriting the file, and releases it by deleting the file. If a writer crashes, its lease expires and the next
writer takes the following number. A writer that fails to renew in time loses the lease permanently and is
stopped before its next load. Readers need no lease because loads are immutable.

Clock skew between the writers and the file system must be well below the lease expiry.
"""

import inspect
import json
import logging
import os
import random
import socket
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from feedops.sources.folders import WRITE_GUARDS, arrow_path, qualify_path

logger = logging.getLogger(__name__)

# Spark session settings: the timeout for acquiring a lease (0 fails immediately if it is held), and how long a lease
# stays valid after its last renewal.
WAIT_SETTING = "spark.feedops.lease.waitSeconds"
DEFAULT_WAIT_S = 6 * 3600
EXPIRY_SETTING = "spark.feedops.lease.expirySeconds"
DEFAULT_EXPIRY_S = 120

_RENEWALS_PER_EXPIRY = 6
_MAX_BACKOFF_S = 2.0

_thread_state = threading.local()


class StoreBusyError(RuntimeError):
    """Another writer holds the store's lease. Nothing was written, so the job can be retried later."""


class LeaseLostError(RuntimeError):
    """The lease expired, so another writer may have modified the store. The next run completes the work."""


@contextmanager
def lease(spark: SparkSession, store: str) -> Iterator[None]:
    """Hold the exclusive write lease on `store` for the duration of the block. Reentrant within a thread."""
    location, held_leases = qualify_path(spark, store), vars(_thread_state)
    if location in held_leases:
        yield
        return

    store_lease = _Lease(spark, location)
    store_lease.acquire(float(spark.conf.get(WAIT_SETTING, str(DEFAULT_WAIT_S))))
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=store_lease.renew_until,
        args=[stop_event],
        name="feedops-lease",
        daemon=True,
    )
    held_leases[location], WRITE_GUARDS[store_lease.verify] = store_lease, store
    try:
        renewal_thread.start()
        yield
        store_lease.verify()
    finally:
        del held_leases[location], WRITE_GUARDS[store_lease.verify]
        stop_event.set()
        renewal_thread.join()
        store_lease.release()


def sole_writer[**P, T](job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to run under the lease on its `store`. Without one, the job creates its own and needs no lease.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        bound_args = inspect.signature(job).bind(*args, **kwargs).arguments
        if not bound_args.get("store"):
            return job(*args, **kwargs)
        first_arg = next(iter(bound_args.values()))
        with lease(
            (
                first_arg
                if isinstance(first_arg, SparkSession)
                else first_arg.sparkSession
            ),
            bound_args["store"],
        ):
            return job(*args, **kwargs)

    return wrapper


class _Lease:
    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._filesystem, self._folder = arrow_path(f"{store}/_lease")
        self._expiry_s = float(spark.conf.get(EXPIRY_SETTING, str(DEFAULT_EXPIRY_S)))
        holder = f"{spark.sparkContext.applicationId} (process {os.getpid()} on {socket.gethostname()})"
        self._terms = json.dumps(
            {"holder": holder, "expiry_s": self._expiry_s}
        ).encode()
        self._name, self._valid_until = "", 0.0

    def acquire(self, timeout_s: float) -> None:
        self._filesystem.create_dir(self._folder)
        deadline = time.monotonic() + timeout_s
        backoff_s = 0.05
        while True:
            holder, next_number = self._look_around()
            if holder is None:
                if self._claim(f"{next_number:09d}"):
                    return
            elif time.monotonic() >= deadline:
                raise StoreBusyError(f"{self._store} is being written by {holder}")
            time.sleep(backoff_s * random.uniform(0.5, 1))
            backoff_s = min(1.2 * backoff_s, _MAX_BACKOFF_S)

    def _look_around(self) -> tuple[str | None, int]:
        """Return the holder of another unexpired lease, if any, and the next available lease number."""
        entries = self._filesystem.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        lease_files = [
            entry for entry in entries if entry.is_file and entry.base_name.isdigit()
        ]
        holder = None
        for entry in (entry for entry in lease_files if entry.base_name != self._name):
            # Fall back to defaults: a lease file that is being written or deleted has no readable metadata.
            metadata = {
                "holder": "another writer",
                "expiry_s": max(self._expiry_s, 1.0),
            }
            with (
                suppress(OSError, ValueError),
                self._filesystem.open_input_stream(entry.path) as stream,
            ):
                metadata = json.loads(stream.read())
            if time.time() < entry.mtime.timestamp() + metadata["expiry_s"]:
                holder = metadata["holder"]
        return holder, max(
            (int(entry.base_name) + 1 for entry in lease_files), default=0
        )

    def _claim(self, name: str) -> bool:
        started_at = time.time()
        if not self._create_exclusively(name):
            return False
        self._name, self._valid_until = name, started_at + self._expiry_s
        self._write_terms()
        # Check again: two writers can pick different numbers if an expired lease is deleted between their listings.
        if self._look_around()[0] is not None:
            self.release()
            return False
        return True

    def _create_exclusively(self, name: str) -> bool:
        # Hadoop's local file system uses a non-atomic check-then-create, so two processes could both succeed.
        if isinstance(self._filesystem, fs.LocalFileSystem):
            with suppress(FileExistsError), open(f"{self._folder}/{name}", "xb"):
                return True
            return False
        path = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{self._store}/_lease/{name}"
        )
        filesystem = path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        try:
            filesystem.create(path, False).close()
        except Py4JJavaError as error:
            if (
                "Already" not in error.java_exception.toString()
                and not filesystem.exists(path)
            ):
                raise
            return False
        return True

    def _write_terms(self) -> None:
        with self._filesystem.open_output_stream(
            f"{self._folder}/{self._name}"
        ) as stream:
            stream.write(self._terms)

    def renew_until(self, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._expiry_s / _RENEWALS_PER_EXPIRY)
            and (started_at := time.time()) < self._valid_until
        ):
            try:
                self._write_terms()
            except OSError:
                logger.warning(
                    "could not renew the lease of %s", self._store, exc_info=True
                )
            else:
                if time.time() < self._valid_until:
                    self._valid_until = started_at + self._expiry_s

    def verify(self) -> None:
        if time.time() >= self._valid_until:
            raise LeaseLostError(
                f"the lease of {self._store} was not renewed for {self._expiry_s} s"
            )

    def release(self) -> None:
        name, self._name = self._name, ""
        with suppress(FileNotFoundError):
            self._filesystem.delete_file(f"{self._folder}/{name}")
