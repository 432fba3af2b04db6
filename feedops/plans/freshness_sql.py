"""DuckDB SQL equivalents of the freshness reports."""

from feedops.plans.downloads_sql import SAMPLES_CTE
from feedops.plans.history_sql import (
    parse_iso_timestamp,
    extract_json_string,
    to_local_time,
    seconds_between,
)
from feedops.plans.listings_sql import FILES_CTE, AVAILABLE_ARCHIVES_CTE

POLLS_CTE = """
answers AS (
    SELECT DISTINCT poll_id, feed, polled_at, http_status, json_type(document) AS document_type,
        json_type(document, '$.rowsUpdatedAt') AS field_type,
        CASE WHEN field_type IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(document, '$.rowsUpdatedAt') AS BIGINT) END AS epoch_s
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_metadata)
),
polls AS (
    SELECT poll_id, feed, polled_at,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN document_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN field_type IS NULL OR field_type = 'NULL' OR epoch_s = 0 THEN 'missing'
            WHEN epoch_s IS NULL OR epoch_s NOT BETWEEN 1 AND 253402300799 THEN 'bad_value'
        END AS error,
        CASE WHEN error IS NULL THEN make_timestamp(epoch_s * 1000000) END AS version_ts
    FROM answers
)"""

COMMITS_CTE = f"""
commits AS (
    SELECT commit_id, feed, committed_at, {parse_iso_timestamp(extract_json_string("document", "$.rowsUpdatedAt"))} AS version_ts,
        CASE
            WHEN version_ts IS NOT NULL THEN 'ok'
            WHEN json_type(document) = 'OBJECT' AND NOT list_contains(json_keys(document), 'rowsUpdatedAt')
                THEN 'no_version'
            ELSE 'unreadable'
        END AS state,
        row_number() OVER (PARTITION BY feed ORDER BY committed_at DESC, commit_id DESC) AS age
    FROM (SELECT *, CASE WHEN json_valid(sidecar) THEN sidecar END AS document FROM feed_state)
)"""

CHECKS_CTE = f"""{POLLS_CTE}, {COMMITS_CTE}, {FILES_CTE}, {AVAILABLE_ARCHIVES_CTE},
probes AS (SELECT feed, DATE '2025-03-31' + unnest([-60, -30, 0, 30, 60]) AS probed FROM feeds WHERE family = 'sms'),
remote_files AS (
    SELECT feed, file_name, period FROM files WHERE family = 'ftp' AND side = 'remote' AND age = 1
    UNION ALL
    SELECT feed, arg_max(file_name, probed), NULL FROM probes JOIN offers USING (feed)
    WHERE file_name = feed || strftime(probed, '_%Y%b.zip') GROUP BY feed
),
compared AS (
    SELECT feed, family, c.version_ts AS local_ts, p.version_ts AS remote_ts,
        CASE
            WHEN p.version_ts IS NULL THEN 'remote_error'
            WHEN c.state = 'unreadable' THEN 'local_error'
            WHEN c.version_ts IS NULL THEN 'no_local'
            WHEN p.version_ts > c.version_ts THEN 'stale'
            ELSE 'current'
        END AS reason
    FROM feeds
    LEFT JOIN (FROM polls QUALIFY row_number() OVER (PARTITION BY feed ORDER BY polled_at DESC, poll_id DESC) = 1) p
        USING (feed)
    LEFT JOIN (FROM commits WHERE age = 1) c USING (feed)
    WHERE family = 'socrata'
    UNION ALL BY NAME
    SELECT feed, feeds.family, l.file_name AS local_file, r.file_name AS remote_file,
        CASE
            WHEN r.file_name IS NULL THEN 'no_remote'
            WHEN l.file_name IS NULL THEN 'no_local'
            WHEN feeds.family = 'ftp' AND (l.period IS NULL OR r.period IS NULL OR r.period > l.period) THEN 'stale'
            WHEN feeds.family = 'sms' AND l.file_name <> r.file_name THEN 'stale'
            ELSE 'current'
        END AS reason
    FROM feeds
    LEFT JOIN remote_files r USING (feed)
    LEFT JOIN (FROM files WHERE side = 'local' AND age = 1) l USING (feed)
    WHERE feeds.family <> 'socrata'
),
checks AS (
    SELECT *, CASE WHEN NOT suffix(reason, 'error') THEN reason IN ('no_local', 'stale') END AS update_needed
    FROM compared
)"""

POLL_VERSIONS = f"""
WITH {POLLS_CTE} SELECT poll_id, feed, polled_at, version_ts, {to_local_time("version_ts")} AS version_local, error FROM polls
"""

VERSION_STORE_UPSERT = f"""
WITH {COMMITS_CTE}
SELECT feed, commit_id, committed_at, version_ts, state,
    arg_min(version_ts, age) OVER (PARTITION BY feed) AS last_good_version
FROM commits QUALIFY age = 1
"""

REFRESH_PLAN = f"""
WITH {CHECKS_CTE}
SELECT feed, family,
    coalesce(strftime(local_ts, '%Y-%m-%dT%H:%M:%S'), local_file) AS local_version,
    coalesce(strftime(remote_ts, '%Y-%m-%dT%H:%M:%S'), remote_file) AS remote_version,
    update_needed, reason, local_file <> remote_file AS names_differ
FROM checks
"""

CHECK_REPORT = f"""
WITH {CHECKS_CTE}
SELECT family, count(feed) AS feeds, count(feed) - count(update_needed) AS errors,
    count(*) FILTER (update_needed) AS needing_update, count(*) FILTER (NOT update_needed) AS not_needing_update
FROM (SELECT unnest(['socrata', 'sms', 'ftp']) AS family) LEFT JOIN checks USING (family) GROUP BY family
"""

DATASET_TABLE = f"""
WITH RECURSIVE {CHECKS_CTE}, {SAMPLES_CTE}
SELECT feed, upper(family) || ' DATASETS' AS section,
    coalesce(strftime({to_local_time("local_ts")}, '%b %-d, %Y, %I:%M %p'), local_file, 'Not Found') AS local_text,
    coalesce(strftime({to_local_time("remote_ts")}, '%b %-d, %Y, %I:%M %p'), remote_file, 'Not Found') AS server_text,
    CASE
        WHEN live.run_id IS NOT NULL THEN 'Updating'
        WHEN update_needed IS NULL THEN 'Error'
        WHEN update_needed THEN 'Needs Update'
        ELSE 'Updated'
    END AS status, mb, mb_per_s
FROM checks LEFT JOIN live USING (feed)
"""

FRESHNESS_REPLAY = f"""
WITH {POLLS_CTE}, {COMMITS_CTE}
SELECT poll_id, p.feed, p.version_ts AS remote_ts, commit_id, c.version_ts AS local_ts,
    CASE
        WHEN remote_ts IS NULL THEN 'remote_error'
        WHEN state = 'unreadable' THEN 'local_error'
        WHEN local_ts IS NULL THEN 'no_local'
        WHEN remote_ts > local_ts THEN 'behind'
        WHEN remote_ts < local_ts THEN 'ahead'
        ELSE 'current'
    END AS verdict
FROM polls p
ASOF LEFT JOIN (FROM commits QUALIFY commit_id = max(commit_id) OVER (PARTITION BY feed, committed_at)) c
    ON p.feed = c.feed AND polled_at >= committed_at
"""

REFRESH_LAG = f"""
WITH {POLLS_CTE}, {COMMITS_CTE},
seen AS (SELECT feed, version_ts, min(polled_at) AS first_seen FROM polls WHERE error IS NULL GROUP BY ALL)
SELECT s.feed, s.version_ts, first_seen, min(committed_at) AS caught_up_at,
    {seconds_between("s.version_ts", "caught_up_at")} AS lag_s,
    CASE
        WHEN caught_up_at IS NULL THEN 'pending'
        WHEN bool_or(date_trunc('second', c.version_ts) = s.version_ts) THEN 'stored'
        ELSE 'skipped'
    END AS state
FROM seen s LEFT JOIN commits c ON c.feed = s.feed AND c.version_ts >= s.version_ts
GROUP BY s.feed, s.version_ts, first_seen
"""

PUBLICATION_CADENCE = f"""
WITH {POLLS_CTE},
shown AS (
    SELECT *, max(version_ts) OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS highest,
        nullif({seconds_between("lag(version_ts) OVER (PARTITION BY feed ORDER BY version_ts)", "version_ts")}, 0) AS gap_s
    FROM polls WHERE error IS NULL
)
SELECT feed, count(DISTINCT version_ts) AS versions, max(version_ts) AS newest_version, median(gap_s) AS median_gap_s,
    count(*) FILTER (version_ts < highest) AS regressions,
    {seconds_between("newest_version", "max(polled_at)")} > 2 * median_gap_s AS overdue
FROM shown GROUP BY feed
"""
