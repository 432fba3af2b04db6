"""DuckDB SQL reference queries for the results of the refresh jobs."""

from feedops.plans.freshness_sql import CHECKS_CTE, POLLS_CTE

_SOCRATA_CTE = f"""{CHECKS_CTE},
refreshed AS (
    SELECT c.feed,
        CASE
            WHEN update_needed IS NULL THEN 'check_failed'
            WHEN NOT update_needed THEN 'no_update'
            WHEN body IS NULL THEN 'download_failed'
            ELSE 'updated'
        END AS outcome,
        local_ts AS version_before, if(outcome = 'updated', remote_ts, local_ts) AS version_after,
        if(outcome = 'updated', strlen(body), NULL) AS stored_bytes,
        if(outcome = 'updated', sha256(body), NULL) AS stored_sha256
    FROM checks c LEFT JOIN (SELECT DISTINCT * FROM csv_snapshots) s ON s.feed = c.feed AND s.version_ts = remote_ts
    WHERE family = 'socrata'
)"""

_MONTHLY_QUERY = f"""{CHECKS_CTE},
judged AS (
    SELECT c.feed, family, local_file, remote_file, body,
        CASE
            WHEN remote_file IS NULL THEN 'no_remote'
            WHEN NOT update_needed THEN 'no_update'
            WHEN body IS NULL OR (family = 'sms' AND contains(content_type, 'text/html')) THEN 'failed'
            ELSE 'updated'
        END AS outcome
    FROM checks c LEFT JOIN archives a ON a.feed = c.feed AND a.file_name = remote_file
)
SELECT feed, local_file, remote_file, outcome, if(outcome = 'updated', remote_file, local_file) AS held_file,
    if(outcome = 'updated', octet_length(body), NULL) AS stored_bytes,
    (SELECT count(*) FROM files f
     WHERE outcome = 'updated' AND f.feed = judged.feed AND side = 'local' AND file_name <> remote_file
        AND (f.family = 'ftp' OR suffix(file_name, '.zip'))) AS removed_files
FROM judged"""

SOCRATA_REFRESH = f"WITH {_SOCRATA_CTE} SELECT * FROM refreshed"

FTP_REFRESH = f"WITH {_MONTHLY_QUERY} WHERE family = 'ftp'"

SMS_REFRESH = f"WITH {_MONTHLY_QUERY} WHERE family = 'sms'"

REFRESH_RESTART = f"""
WITH {_SOCRATA_CTE}
SELECT feed, version_before AS version_at_stop, version_after AS version_at_end,
    (outcome = 'updated')::BIGINT AS new_commits, coalesce(stored_bytes, 0) AS stored_bytes
FROM refreshed
"""

TRIGGERED_REFRESH = f"""
WITH {_SOCRATA_CTE},
families AS (
    SELECT family, (SELECT count(*) FROM refreshed WHERE outcome = 'updated' AND family = 'socrata') AS feeds_updated,
        (SELECT count(*) FROM update_history WHERE update_type = family) AS old_entries
    FROM (SELECT unnest(['socrata', 'sms', 'ftp']) AS family)
)
SELECT family, feeds_updated, feeds_updated > 0 AS updated,
    CASE WHEN family = 'socrata' THEN if(updated, 'success', 'no_update') END AS final_status,
    old_entries + if(family = 'socrata', 2, 0) AS history_entries
FROM families
"""

REFRESH_BACKFILL = f"""
WITH RECURSIVE {POLLS_CTE},
days AS MATERIALIZED (
    SELECT feed, round_date, version_ts, row_number() OVER (PARTITION BY feed ORDER BY round_date) AS n,
        EXISTS (FROM csv_snapshots s WHERE s.feed = p.feed AND s.version_ts = p.version_ts AND body IS NOT NULL)
            AS fetchable
    FROM (
        SELECT *, polled_at::DATE AS round_date FROM polls
        QUALIFY row_number() OVER (PARTITION BY feed, round_date ORDER BY polled_at DESC, poll_id DESC) = 1
    ) p
),
replay AS (
    SELECT feed, 0::BIGINT AS n, NULL::DATE AS round_date, NULL::VARCHAR AS outcome, NULL::TIMESTAMP AS held_version
    FROM feeds WHERE family = 'socrata'
    UNION ALL
    SELECT d.feed, d.n, d.round_date,
        CASE
            WHEN version_ts IS NULL THEN 'check_failed'
            WHEN version_ts <= held_version THEN 'no_update'
            WHEN NOT fetchable THEN 'download_failed'
            ELSE 'updated'
        END AS result,
        if(result = 'updated', version_ts, held_version)
    FROM replay r JOIN days d ON d.feed = r.feed AND d.n = r.n + 1
)
SELECT feed, round_date, outcome, held_version FROM replay WHERE n > 0
"""

REFRESH_AND_RECHECK = f"""
WITH {CHECKS_CTE},
judged AS (
    SELECT *,
        coalesce(update_needed, false) AND (
            EXISTS (FROM csv_snapshots s WHERE s.feed = c.feed AND s.version_ts = remote_ts AND body IS NOT NULL)
            OR EXISTS (
                FROM archives a WHERE a.feed = c.feed AND a.file_name = remote_file AND body IS NOT NULL
                    AND NOT (family = 'sms' AND contains(coalesce(content_type, ''), 'text/html'))
            )
        ) AS updated,
        EXISTS (FROM remote_files r WHERE r.feed = c.feed AND r.period IS NOT NULL) AS has_month
    FROM checks c
)
SELECT feed, family, reason AS reason_before, updated,
    CASE
        WHEN NOT updated THEN reason
        WHEN NOT suffix(remote_file, '.zip') THEN 'no_local'
        WHEN family = 'ftp' AND NOT has_month THEN 'stale'
        ELSE 'current'
    END AS reason_after,
    coalesce(
        strftime(if(updated, remote_ts, local_ts), '%Y-%m-%dT%H:%M:%S'),
        CASE WHEN NOT updated THEN local_file WHEN suffix(remote_file, '.zip') THEN remote_file END
    ) AS local_after
FROM judged
"""
