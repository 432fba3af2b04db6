"""Joins must not broadcast tables with one row per feed or file, since a broadcast collects them on the driver."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from feedops.plans.faults import read_faults, record_attempts
from feedops.plans.freshness import refresh_plan
from feedops.plans.refresh import ftp_refresh
from tests.comparison import assert_rows


def count_broadcasts(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


@pytest.fixture
def writes(monkeypatch) -> dict[str, int]:
    """Record the number of broadcasts in the physical plan of each Parquet write, keyed by output path."""
    broadcasts_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
        broadcasts_by_path[path] = count_broadcasts(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return broadcasts_by_path


def test_refresh_plan_has_no_broadcasts(spark, awkward):
    assert count_broadcasts(refresh_plan(spark, awkward)) == 0


def test_ftp_refresh_broadcasts_only_when_writing_archives(
    spark, awkward, store, writes
):
    ftp_refresh(spark, awkward, store)
    paths_with_broadcasts = {
        path.partition("/millions=")[0] for path, count in writes.items() if count
    }
    assert paths_with_broadcasts == {f"{store}/ftp/archives"}


def test_faults_are_counted_and_resolved_without_broadcasts(spark, store, writes):
    for causes in (("lost", "lost"), ("lost", "lost"), ("lost", None)):
        attempts = [(feed, "a.zip", cause) for feed, cause in zip("AB", causes)]
        record_attempts(
            spark.createDataFrame(attempts, "feed string, file string, cause string"),
            store,
            "download",
        )
    faults_df = read_faults(spark, store)
    assert [*writes.values(), count_broadcasts(faults_df)] == [0, 0, 0, 0]
    assert_rows(
        faults_df.select("feed", "failed_runs", "resolution"),
        [("A", 3, None), ("B", 2, "succeeded")],
    )
