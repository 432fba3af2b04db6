"""DuckDB reference queries for the expected result of each streaming job after it has processed all input."""

from feedops.plans.downloads_sql import EVENTS_CTE, SAMPLES_CTE
from feedops.plans.freshness_sql import COMMITS_CTE
from feedops.plans.history_sql import STEPS_CTE
from feedops.plans.liveness_sql import HEARTBEATS_CTE

INCREMENTAL_REFRESH = f"""
WITH {COMMITS_CTE},
newest AS (
    SELECT feed, max(version_ts) AS version_ts, arg_max(body, version_ts) AS body
    FROM csv_snapshots WHERE body IS NOT NULL GROUP BY feed
),
judged AS (
    SELECT feed, c.version_ts AS version_before, n.version_ts AS offered, body,
        offered IS NOT NULL AND state IS DISTINCT FROM 'unreadable'
            AND (version_before IS NULL OR offered > version_before) AS updated
    FROM feeds LEFT JOIN (FROM commits WHERE age = 1) c USING (feed) LEFT JOIN newest n USING (feed)
    WHERE family = 'socrata'
)
SELECT feed, version_before, if(updated, offered, version_before) AS version_after, updated,
    if(updated, sha256(body), NULL) AS stored_sha256
FROM judged
"""

ACTIVE_DOWNLOADS = f"""
WITH RECURSIVE {SAMPLES_CTE}
SELECT *, printf('%.1fMB', round(mb, 1)) AS progress_text, printf('%.1fMB/s', round(mb_per_s, 1)) AS speed_text
FROM live
"""

STATUS_TICKS = f"""
WITH RECURSIVE {SAMPLES_CTE}
SELECT worker, 'download' AS tick_type, list(feed ORDER BY feed) AS feeds, sum(mb) AS total_mb,
    NULL::BIGINT AS seq, NULL::VARCHAR AS update_type, NULL::VARCHAR AS status
FROM live GROUP BY worker
UNION ALL
SELECT worker, 'status', [], NULL, seq, update_type, status FROM update_history ANTI JOIN live USING (worker)
QUALIFY row_number() OVER (PARTITION BY worker ORDER BY ts DESC, seq) = 1
"""

OPEN_STEPS = f"""
WITH {STEPS_CTE},
unended AS (
    SELECT worker, run_id, update_type, started_at, (
        SELECT min(o.started_at) FROM steps o
        WHERE o.worker = s.worker AND o.run_id <> s.run_id AND o.started_at > s.started_at) AS superseded_at
    FROM steps s WHERE started_at IS NOT NULL AND ended_at IS NULL
)
SELECT *, if(superseded_at IS NULL, 'running', 'abandoned') AS state FROM unended
"""

LIVENESS = f"""
WITH {HEARTBEATS_CTE}
SELECT b.worker, min(b.last_beat) AS first_beat, max(b.last_beat) AS last_beat, count(*) AS beats, dead_at
FROM beats b ASOF LEFT JOIN outages o ON b.worker = o.worker AND b.last_beat <= o.last_beat
GROUP BY b.worker, dead_at
"""

THROUGHPUT = f"""
WITH {EVENTS_CTE}
SELECT coalesce(family, 'unknown') AS family, date_trunc('minute', ts) AS minute_start, count(*) AS chunks,
    sum(bytes)::BIGINT AS total_bytes, sum(bytes) / 1048576 / 60 AS mb_per_s
FROM chunks LEFT JOIN feeds USING (feed) GROUP BY ALL
"""

CONFIRMED_DEATHS = """
WITH beats AS (
    SELECT worker, ts AS last_beat, ts + INTERVAL 20 SECOND AS dead_at, min(arrived_at) AS arrived_at
    FROM heartbeat_arrivals WHERE ts IS NOT NULL GROUP BY worker, ts
),
rescued AS (
    SELECT *, (
        SELECT min(other.arrived_at) FROM beats other
        WHERE other.worker = beat.worker AND other.last_beat > beat.last_beat AND other.last_beat <= beat.dead_at
    ) AS revoked_at
    FROM beats beat
),
suspected AS (
    SELECT *, (
        SELECT min(greatest(look.arrived_at, beat.arrived_at)) FROM heartbeat_arrivals look
        WHERE look.worker = beat.worker AND look.checked_at > beat.dead_at
    ) AS suspected_at
    FROM rescued beat WHERE revoked_at IS NULL OR revoked_at > arrived_at + INTERVAL 10 SECOND
)
SELECT worker, last_beat, dead_at, suspected_at, suspected_at + INTERVAL 10 SECOND AS confirmed_at, revoked_at
FROM suspected
WHERE confirmed_at < (SELECT max(arrived_at) FROM heartbeat_arrivals) AND coalesce(revoked_at > confirmed_at, true)
"""
