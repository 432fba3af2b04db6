"""Inject a failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def dying_after_writes(number: int) -> Iterator[None]:
    """Raise an error right after `number` table loads have been written, and assert that the block fails with it."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_then_fail(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        if "/load_no=" in path and next(write_counter) == number:
            raise OSError("died on purpose")

    with patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        Exception, match="died on purpose"
    ):
        yield
