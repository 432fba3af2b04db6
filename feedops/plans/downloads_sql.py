"""DuckDB SQL implementations of the download reports and the status reports that include active downloads."""

from feedops.plans.history_sql import STEPS_CTE, seconds_between

EVENTS_CTE = f"""
transfer_events AS (
    SELECT *, if(kind = 'chunk', coalesce(chunk_bytes, 0), 0) AS bytes,
        sum(bytes) OVER download::BIGINT AS total_bytes, row_number() OVER download AS n,
        first(ts) OVER download AS started_at, first(worker) OVER download AS owner, lag(ts) OVER download AS ts_before
    FROM (SELECT DISTINCT * FROM progress)
    WINDOW download AS (PARTITION BY feed, run_id ORDER BY ts, seq)
),
chunks AS (
    SELECT *, {seconds_between("started_at", "ts")} AS elapsed_s, total_bytes / 1048576 AS mb,
        mb / greatest(elapsed_s, 0.1) AS mb_per_s
    FROM transfer_events WHERE kind = 'chunk'
),
downloads AS (
    SELECT feed, run_id, owner AS worker, started_at, max(ts) AS last_event_at,
        {seconds_between("started_at", "max(ts)")} AS duration_s, count(*) FILTER (kind = 'chunk') AS chunks,
        sum(bytes)::BIGINT AS total_bytes, sum(bytes) / 1048576 / greatest(duration_s, 0.1) AS mb_per_s,
        bool_or(kind = 'finish') AS finished
    FROM transfer_events GROUP BY feed, run_id, owner, started_at
)"""

# Requires `WITH RECURSIVE`. `hops` links each event to the first chunk at least 500 ms later,
# and `walk` follows those links from the download's first event.
SAMPLES_CTE = f"""{EVENTS_CTE},
hops AS MATERIALIZED (
    SELECT e.feed, e.run_id, e.n, c.n AS next_n
    FROM (SELECT *, ts + INTERVAL 500 MILLISECOND AS due FROM transfer_events) e
    ASOF JOIN (SELECT feed, run_id, ts, min(n) AS n FROM chunks GROUP BY ALL) c
        ON e.feed = c.feed AND e.run_id = c.run_id AND e.due <= c.ts
),
walk AS (
    SELECT feed, run_id, next_n AS n FROM hops WHERE n = 1
    UNION ALL
    SELECT feed, run_id, next_n FROM walk JOIN hops USING (feed, run_id, n)
),
samples AS (FROM walk JOIN chunks USING (feed, run_id, n)),
live AS (
    SELECT feed, run_id, owner AS worker, ts, mb, mb_per_s
    FROM samples SEMI JOIN (
        FROM downloads QUALIFY row_number() OVER (PARTITION BY feed ORDER BY started_at DESC, run_id DESC) = 1
            AND NOT finished
    ) USING (feed, run_id)
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY n DESC) = 1
)"""

RUNNING_BYTES = f"WITH {EVENTS_CTE} SELECT feed, run_id, seq, ts, total_bytes, elapsed_s, mb, mb_per_s FROM chunks"

PROGRESS_SAMPLES = f"WITH RECURSIVE {SAMPLES_CTE} SELECT feed, run_id, seq, ts, mb, mb_per_s FROM samples"

HISTORY_REPORT = f"""
WITH RECURSIVE {SAMPLES_CTE}
SELECT row_number() OVER (ORDER BY ts DESC, seq)::INT AS entry_no, seq, update_type, status, ts, details,
    NULL::BIGINT AS active_feeds
FROM update_history QUALIFY entry_no <= 50
UNION ALL
SELECT 0, NULL, 'in_progress', 'downloading', max(ts), NULL, count(*) FROM live HAVING count(*) > 0
"""

CURRENT_STATUS = f"""
WITH RECURSIVE {SAMPLES_CTE}
SELECT worker, 'download' AS update_type, 'downloading' AS status, feed, ts, mb, mb_per_s, NULL::VARCHAR AS details
FROM live
UNION ALL
SELECT worker, update_type, status, NULL, ts, NULL, NULL, details
FROM update_history ANTI JOIN live USING (worker)
QUALIFY row_number() OVER (PARTITION BY worker ORDER BY ts DESC, seq) = 1
"""

DOWNLOAD_SUMMARY = f"""
WITH {EVENTS_CTE}, {STEPS_CTE}
SELECT feed, d.run_id, d.worker, family, started_at, duration_s, chunks, total_bytes, mb_per_s, finished,
    end_status AS step_status
FROM downloads d LEFT JOIN feeds USING (feed)
LEFT JOIN ends e ON e.worker = d.worker AND e.run_id = d.run_id AND e.update_type = family
"""

DOWNLOAD_STALLS = f"""
WITH {EVENTS_CTE}
SELECT feed, run_id, seq, ts_before AS stalled_at, ts AS resumed_at, {seconds_between("ts_before", "ts")} AS stall_s,
    kind AS ended_by, total_bytes - bytes AS bytes_before
FROM transfer_events WHERE stall_s > 60
"""

SLOW_DOWNLOADS = f"""
WITH {EVENTS_CTE}
SELECT feed, run_id, worker, family, mb_per_s,
    median(mb_per_s) OVER alike AS median_mb_per_s, count(*) OVER alike AS peers
FROM downloads JOIN feeds USING (feed) WHERE finished AND total_bytes > 0
WINDOW alike AS (PARTITION BY worker, family)
QUALIFY peers >= 5 AND mb_per_s < median_mb_per_s / 4
"""

DOWNLOAD_CONCURRENCY = f"""
WITH {EVENTS_CTE},
hours AS (
    SELECT started_at, last_event_at,
        unnest(range(date_trunc('hour', started_at), last_event_at, INTERVAL 1 HOUR)) AS hour_start
    FROM downloads WHERE duration_s > 0
),
instants AS (
    SELECT hour_start, greatest(started_at, hour_start) AS instant, count(*) AS begun FROM hours GROUP BY ALL
),
levels AS (
    SELECT *, (
        SELECT count(*) FROM hours h
        WHERE h.hour_start = i.hour_start AND started_at <= instant AND instant < last_event_at) AS running
    FROM instants i
)
SELECT hour_start, sum(begun)::BIGINT AS downloads, max(running) AS peak,
    first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels GROUP BY hour_start
"""

HOST_TRAFFIC = f"""
WITH {EVENTS_CTE},
hosts AS (
    SELECT coalesce(nullif(lower(regexp_extract(url, '://([^/:?]*)', 1)), ''), 'unknown') AS host, ts::DATE AS utc_date,
        sum(bytes)::BIGINT AS total_bytes, count(DISTINCT (feed, run_id)) AS downloads, count(DISTINCT feed) AS feeds
    FROM chunks LEFT JOIN feeds USING (feed) GROUP BY ALL
)
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY utc_date), 0) AS day_share FROM hosts
"""

SKEWED_FEEDS = """
SELECT feed, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM progress GROUP BY feed QUALIFY estimated_rows * 200 >= total_rows
"""
