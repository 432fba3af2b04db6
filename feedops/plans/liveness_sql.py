"""DuckDB SQL equivalents of the liveness reports."""

from feedops.plans.downloads_sql import EVENTS_CTE
from feedops.plans.history_sql import seconds_between

HEARTBEATS_CTE = f"""
beats AS (
    SELECT worker, ts AS last_beat, lead(ts) OVER (PARTITION BY worker ORDER BY ts) AS next_beat
    FROM (SELECT DISTINCT worker, ts FROM heartbeats WHERE ts IS NOT NULL)
),
outages AS (
    SELECT beats.*, last_beat + INTERVAL 20 SECOND AS dead_at, {seconds_between("last_beat", "silent_until")} AS gap_s
    FROM (SELECT *, coalesce(next_beat, (SELECT max(checked_at) FROM heartbeats)) AS silent_until FROM beats) beats
    WHERE gap_s > 20
)"""

HEARTBEAT_GAPS = f"WITH {HEARTBEATS_CTE} SELECT worker, last_beat, next_beat, dead_at, gap_s FROM outages"

WATCHDOG_VERDICTS = f"""
WITH checks AS (
    SELECT DISTINCT worker, checked_at, {seconds_between("ts", "checked_at")} AS age_s,
        CASE WHEN ts IS NULL THEN 'no_flag' WHEN age_s > 20 THEN 'too_old' END AS reason
    FROM heartbeats
)
SELECT worker, checked_at, reason, age_s,
    lag(reason) OVER (PARTITION BY worker ORDER BY checked_at) IS NULL AS first_of_series
FROM checks QUALIFY reason IS NOT NULL
"""

WORKER_AVAILABILITY = f"""
WITH {HEARTBEATS_CTE},
watched AS (SELECT *, (SELECT greatest(max(checked_at), max(ts)) FROM heartbeats) AS horizon FROM beats),
gaps AS (SELECT *, {seconds_between("last_beat", "coalesce(next_beat, horizon)")} AS gap_s FROM watched)
SELECT worker, count(*) AS beats, count(*) FILTER (gap_s > 20) AS outages,
    round(coalesce(sum(gap_s - 20) FILTER (gap_s > 20), 0), 6) AS down_s,
    {seconds_between("min(last_beat)", "max(horizon)")} AS observed_s,
    (observed_s - down_s) / nullif(observed_s, 0) AS availability
FROM gaps GROUP BY worker
"""

DOWNLOADS_HIT_BY_OUTAGE = f"""
WITH {HEARTBEATS_CTE}, {EVENTS_CTE}
SELECT feed, run_id, last_beat, worker, last_event_at, total_bytes AS lost_bytes,
    (SELECT min(r.started_at) FROM downloads r
     WHERE r.finished AND r.feed = d.feed AND r.worker = d.worker AND r.started_at > d.last_event_at) AS retried_at
FROM downloads d JOIN outages USING (worker)
WHERE NOT finished AND abs({seconds_between("last_beat", "last_event_at")}) <= 20
"""
