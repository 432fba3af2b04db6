"""Check that sketches stay within their error bounds and models beat a constant baseline on held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median

import pytest

from feedops.plans.carriers import approx_distinct_carriers
from feedops.plans.downloads import approx_speed_quantiles
from feedops.plans.downloads_sql import DOWNLOAD_SUMMARY, RUNNING_BYTES
from feedops.plans.forecasts import (
    TRAINING_END,
    download_time_model,
    new_version_forecast,
    step_failure_risk,
)
from feedops.plans.freshness_sql import POLL_VERSIONS
from feedops.plans.history_sql import STEP_DURATIONS
from tests import brute_force
from tests.awkward import (
    make_poll_response,
    timestamp_at,
    generate_edge_case_tables,
    write_tables,
)
from tests.comparison import assert_rows, run_sql

MODEL_JOBS = [new_version_forecast, download_time_model, step_failure_risk]


def test_speed_quantiles_are_within_rank_error_bound(spark, tables_dir):
    family_by_feed = {
        row["feed"]: row["family"] for row in brute_force.table(tables_dir, "feeds")
    }
    speeds = defaultdict(list)
    for feed, _, _, ts, *_, speed in run_sql(tables_dir, RUNNING_BYTES)[1]:
        speeds[family_by_feed.get(feed, "unknown"), ts.date()].append(speed)
    result = approx_speed_quantiles(spark, tables_dir).collect()
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in speeds.items()],
    )
    for family, day, count, *quantiles in result:
        ranked = list(enumerate(sorted(speeds[family, day]), 1))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert pytest.approx(quantile) in [
                value
                for rank, value in ranked
                if abs(rank - probability * count) <= 0.005 * count + 1
            ]


def test_distinct_carriers_are_within_five_percent(spark, tables_dir):
    result = sorted(approx_distinct_carriers(spark, tables_dir).collect())
    for row, exact in zip(
        result, brute_force.count_distinct_carriers(tables_dir), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def squared_error_ratio(predictions: list, training_labels: list[bool]) -> float:
    base_rate = fmean(training_labels)
    assert all(0 <= row[-1] <= 1 for row in predictions)
    return fmean((row[-1] - row[-2]) ** 2 for row in predictions) / fmean(
        (base_rate - row[-2]) ** 2 for row in predictions
    )


def test_version_forecast_beats_base_rate(spark, recorded):
    latest_versions = {}
    train_rows = []
    test_rows = []
    for poll_id, feed, polled_at, version, *_ in sorted(
        run_sql(recorded, POLL_VERSIONS)[1], key=lambda row: (row[2], row[0])
    ):
        if version and feed in latest_versions:
            (train_rows if polled_at < TRAINING_END else test_rows).append(
                (poll_id, feed, version > latest_versions[feed])
            )
        if version:
            latest_versions[feed] = max(version, latest_versions.get(feed, version))
    predictions = new_version_forecast(spark, recorded).collect()
    assert_rows([row[:-1] for row in predictions], test_rows)
    assert squared_error_ratio(predictions, [row[-1] for row in train_rows]) <= 0.7


def test_failure_risk_beats_base_rate(spark, recorded):
    train_rows, test_rows = [], []
    for worker, run_id, update_type, started_at, ended_at, outcome, *_ in run_sql(
        recorded, STEP_DURATIONS
    )[1]:
        if started_at and ended_at and update_type in ("socrata", "sms", "ftp"):
            (train_rows if ended_at < TRAINING_END else test_rows).append(
                (worker, run_id, update_type, outcome == "failed")
            )
    predictions = step_failure_risk(spark, recorded).collect()
    assert_rows([row[:-1] for row in predictions], test_rows)
    assert squared_error_ratio(predictions, [row[-1] for row in train_rows]) <= 0.9


def test_download_time_model_beats_constant_speed_baseline(spark, recorded):
    train_rows, test_rows = [], []
    for feed, run_id, _, _, started_at, seconds, _, size, _, finished, _ in run_sql(
        recorded, DOWNLOAD_SUMMARY
    )[1]:
        if finished and size > 0 and seconds > 0:
            split_rows = (
                train_rows
                if started_at + timedelta(seconds=seconds) < TRAINING_END
                else test_rows
            )
            split_rows.append((feed, run_id, size, seconds))
    seconds_per_byte = median(seconds / size for *_, size, seconds in train_rows)
    predictions = download_time_model(spark, recorded).collect()
    assert_rows([row[:-1] for row in predictions], test_rows)
    model_error = fmean(
        abs(math.log(row.predicted_s / row.actual_s)) for row in predictions
    )
    assert model_error <= 0.85 * fmean(
        abs(math.log(seconds_per_byte * row.total_bytes / row.actual_s))
        for row in predictions
    )


@pytest.mark.parametrize(
    ("model", "fallback"), list(zip(MODEL_JOBS, [0.5, 1.0, 0.5], strict=True))
)
def test_models_use_fallback_without_training_data(spark, awkward, model, fallback):
    assert {
        row[-1] for row in model(spark, awkward, datetime(2000, 1, 1)).collect()
    } == {fallback}


@pytest.mark.parametrize("model", MODEL_JOBS)
def test_predictions_have_no_target_leakage(spark, tmp_path, model):
    offset_s = 10**6
    results = []
    for version, seconds, status in [
        (timestamp_at(0), 1, "success"),
        (timestamp_at(offset_s), 99, "failed"),
    ]:
        tables = generate_edge_case_tables()
        tables["feed_metadata"] += [
            (9000, "New", timestamp_at(0), 200, make_poll_response(timestamp_at(0))),
            (9001, "New", timestamp_at(offset_s), 200, make_poll_response(version)),
        ]
        tables["progress"] += [
            ("New", "new", 0, "new", timestamp_at(offset_s), "chunk", 5),
            ("New", "new", 1, "new", timestamp_at(offset_s + seconds), "finish", None),
        ]
        # The end timestamp precedes the start timestamp to simulate a clock being set back.
        tables["update_history"] += [
            (9000, "new", "ada", "ftp", "updating", timestamp_at(offset_s), None),
            (9001, "new", "ada", "ftp", status, timestamp_at(offset_s - 1), None),
        ]
        results.append(
            sorted(
                model(
                    spark,
                    write_tables(tmp_path / status, **tables),
                    timestamp_at(100_000),
                ).collect()
            )
        )
    assert results[0] != results[1]
    assert [row[-1] for row in results[0]] == [row[-1] for row in results[1]]
