import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from feedops.sources import folders
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    get_next_load_no,
    obsolete_loads,
    new_shared_path,
)
from tests.comparison import assert_rows

SCHEMA = "name string, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


@pytest.mark.parametrize(("compact_from", "live"), [(16, 3), (3, 1)])
def test_load_upserts_by_key(spark, store, rows, monkeypatch, compact_from, live):
    monkeypatch.setattr(folders, "COMPACT_FROM_LOADS", compact_from)
    assert read_current_rows(spark, store, SCHEMA, ["name"]).isEmpty()
    rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)).write.parquet(
        new_load_path(spark, store)
    )
    initial_df = read_current_rows(spark, store, SCHEMA, ["name"])
    for updates_df in (rows(("b", None), ("a", 0)), rows(("a", 3), (None, 3))):
        updates_df.write.parquet(new_load_path(spark, store))
        compact_loads(spark, store, SCHEMA, ["name"])

    assert_rows(
        read_current_rows(spark, store, SCHEMA, ["name"]),
        [("a", 3), ("b", None), ("c", 1), (None, 3)],
    )
    assert (
        initial_df.count()
        == read_current_rows(spark, store, SCHEMA, ["name"], before=1).count()
        == 5
    )
    assert get_next_load_no(spark, store) == 3
    assert len(list_active_loads(spark, store)) == live


def test_batch_can_be_replayed_after_obsolete_loads_are_deleted(spark, store, rows):
    for batch_id in (0, 1, 2, 2):
        rows(("a", batch_id)).write.parquet(
            new_load_path(spark, store, batch_id, full=True)
        )
    obsolete_dirs = obsolete_loads(spark, store)
    assert len(obsolete_dirs) == 2
    for load_dir in obsolete_dirs:
        shutil.rmtree(load_dir)

    previous_df = spark.read.parquet(*list_active_loads(spark, store, before=2))
    previous_df.withColumn("value", col("value") + 10).write.parquet(
        new_load_path(spark, store, 2, full=True)
    )
    assert_rows(spark.read.parquet(*list_active_loads(spark, store)), [("a", 11)])


def test_append_only_table_uses_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(folders, "COMPACT_FROM_LOADS", 2)
    active_load_counts = []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        spark.range(batch_id, batch_id + 1, numPartitions=1).write.parquet(
            new_load_path(spark, store, batch_id)
        )
        compact_loads(spark, store, "id bigint")
        active_load_counts.append(len(list_active_loads(spark, store)))
    assert active_load_counts == [1, 1, 2, 1, 1, 2, 2, 3]
    assert_rows(
        spark.read.parquet(*list_active_loads(spark, store)),
        [(number,) for number in range(7)],
    )


def test_filesystem_calls_per_batch_do_not_grow_with_load_count(spark, tmp_path):
    call_counts = []
    for num_loads in (50, 5000):
        table_dir = tmp_path / str(num_loads)
        for load_no in range(num_loads):
            load_dir = (
                table_dir
                / f"millions={0:012d}/thousands={load_no // 1000:012d}/load_no={load_no:012d}"
            )
            (load_dir / "attempt=000000-from0").mkdir(parents=True)
            (load_dir / "attempt=000000-from0" / "_SUCCESS").touch()
        with patch.object(folders, "_glob", wraps=folders._glob) as glob_spy:
            assert list_active_loads(spark, str(table_dir), before=num_loads) == [
                f"{load_dir}/attempt=000000-from0"
            ]
            assert f"load_no={num_loads:012d}" in new_load_path(spark, str(table_dir))
        call_counts.append(glob_spy.call_count)
    assert call_counts[0] == call_counts[1] < 10


def test_failed_load_leaves_table_unchanged(spark, store, rows):
    rows(("a", 1)).write.parquet(new_load_path(spark, store))
    failing_col = when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.range(4).select(
            lit("a").alias("name"), failing_col.alias("value")
        ).write.parquet(new_load_path(spark, store))
    rows(("b", 2)).write.parquet(new_load_path(spark, store))
    assert_rows(read_current_rows(spark, store, SCHEMA, ["name"]), [("a", 1), ("b", 2)])


def test_concurrent_appends_are_both_visible(spark, store, rows):
    slow_load_path = new_load_path(spark, store)
    Path(slow_load_path).mkdir(parents=True)
    rows(("b", 2)).write.parquet(new_load_path(spark, store))
    rows(("a", 1)).write.parquet(slow_load_path, mode="append")
    assert_rows(read_current_rows(spark, store, SCHEMA, []), [("a", 1), ("b", 2)])


def test_batch_replay_is_idempotent(spark, store, rows):
    for batch_id in (0, 0, 1, 1):
        rows(("a", batch_id)).write.parquet(new_load_path(spark, store, batch_id))
    for _ in range(2):
        previous_df = spark.read.parquet(*list_active_loads(spark, store, before=2))
        previous_df.withColumn("value", col("value") + 10).write.parquet(
            new_load_path(spark, store, 2, full=True)
        )
    assert_rows(
        spark.read.parquet(*list_active_loads(spark, store)), [("a", 10), ("a", 11)]
    )


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        Path(new_shared_path(spark, "output").removeprefix("file:")) for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        ensure_checkpoint_dir(cluster_session)
