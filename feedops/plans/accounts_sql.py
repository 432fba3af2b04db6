"""DuckDB reference queries for the downloads a run is expected to perform."""

from feedops.plans.freshness_sql import REFRESH_PLAN

# Feeds that need an update, with the payload `size` where the payload can be fetched.
DUE_DOWNLOADS = f"""
SELECT plan.feed, family, local_version, remote_version, size
FROM ({REFRESH_PLAN}) plan
LEFT JOIN (
    SELECT DISTINCT feed, strftime(version_ts, '%Y-%m-%dT%H:%M:%S') AS name, strlen(body) AS size, NULL AS content_type
    FROM csv_snapshots WHERE version_ts = date_trunc('second', version_ts)
    UNION ALL
    SELECT feed, file_name, octet_length(body), content_type FROM archives
) payloads ON payloads.feed = plan.feed AND name = remote_version
    AND NOT coalesce(family = 'sms' AND contains(content_type, 'text/html'), false)
WHERE update_needed
"""

# The columns of `monitored_refresh` that do not depend on wall-clock time.
REPORTED_DOWNLOADS = f"""
SELECT feed, family, if(size IS NULL, 'failed', 'updated') AS outcome,
    2 + ceil(coalesce(size, 0) / 1048576)::BIGINT AS events, coalesce(size, 0) AS total_bytes
FROM ({DUE_DOWNLOADS})
"""
