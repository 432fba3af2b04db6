"""Compare each job that reads CSV or ZIP content with its pure-Python reference implementation."""

import pytest

from tests import brute_force
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    "name",
    [
        "alias_feed_groups",
        "archive_extraction",
        "archive_members",
        "carrier_record_history",
        "downstream_carrier_analysis",
        "extracted_lines",
        "monthly_reports_load",
        "monthly_reports_upsert",
        "snapshot_changes",
        "snapshot_header_drift",
        "snapshot_load",
        "snapshot_quality",
        "snapshot_quarantine",
        "unknown_carriers",
    ],
)
def test_job_matches_brute_force(job_result, tables_dir, name):
    expected = list(getattr(brute_force, name)(tables_dir))
    assert expected
    assert_rows(job_result[1], expected)
