"""DuckDB SQL equivalents of the history reports."""


def to_local_time(ts: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {ts}))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def extract_json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def parse_iso_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    is_iso = f"regexp_full_match({text}, '{iso_pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS TIMESTAMP) END"


def _extract_detail_fields(document: str, path: str) -> str:
    return f"""
        CASE WHEN json_type({document}, '{path}.updated') = 'BOOLEAN'
            THEN json_extract_string({document}, '{path}.updated') = 'true' END AS updated,
        {extract_json_string(document, path + ".message")} AS message,
        {extract_json_string(document, path + ".error")} AS error"""


ENTRIES_CTE = f"""
entries AS (
    SELECT *, {_extract_detail_fields("document", "$")}
    FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS document FROM update_history)
)"""

STEPS_CTE = f"""{ENTRIES_CTE},
ends AS (
    SELECT worker, run_id, update_type, ts AS ended_at, seq AS end_seq, status AS end_status, error
    FROM entries WHERE run_id IS NOT NULL AND status IN ('success', 'no_update', 'failed')
    QUALIFY row_number() OVER (PARTITION BY worker, run_id, update_type ORDER BY ts, seq) = 1
),
steps AS (
    FROM (
        SELECT worker, run_id, update_type, min(ts) FILTER (status = 'updating') AS started_at,
            min(ts) AS first_ts, max(ts) AS last_ts, coalesce(bool_or(updated), false) AS any_updated,
            update_type IN ('socrata', 'sms', 'ftp') AS is_family
        FROM entries WHERE run_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN ends USING (worker, run_id, update_type)
)"""

_SAVED_LOGS_CTE = f"""
arrays AS (
    SELECT file_path, worker, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM history_files
),
elements AS (
    SELECT file_path, worker, unnest(range(len(elements))) AS entry_no, unnest(elements) AS element FROM arrays
),
saved AS (
    SELECT file_path, entry_no, worker,
        {extract_json_string("element", "$.type")} AS update_type,
        {extract_json_string("element", "$.status")} AS status,
        {parse_iso_timestamp(extract_json_string("element", "$.timestamp"))} AS ts,
        {_extract_detail_fields("element", "$.details")}
    FROM elements WHERE update_type IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL
)"""

HISTORY_IMPORT = f"WITH {_SAVED_LOGS_CTE} SELECT * FROM saved"

HISTORY_MERGE = f"""
WITH {_SAVED_LOGS_CTE}
SELECT worker, update_type, status, ts, 'log' AS origin, seq AS log_seq, NULL::VARCHAR AS file_path FROM update_history
UNION ALL
SELECT worker, update_type, status, ts, 'file', NULL, min(file_path)
FROM saved ANTI JOIN update_history USING (worker, update_type, status, ts)
GROUP BY worker, update_type, status, ts
"""

SAVED_LOG_PAIRING = f"""
WITH {_SAVED_LOGS_CTE},
paired AS (
    SELECT *, lead(status) OVER log AS next_status, lead(ts) OVER log AS next_ts
    FROM (SELECT DISTINCT worker, update_type, status, ts FROM saved)
    WHERE status IN ('updating', 'success', 'no_update', 'failed')
    WINDOW log AS (PARTITION BY worker, update_type ORDER BY ts, status = 'updating' DESC, status)
)
SELECT worker, update_type, ts AS started_at,
    CASE WHEN next_status = 'updating' THEN 'abandoned' ELSE coalesce(next_status, 'open') END AS outcome,
    CASE WHEN next_status <> 'updating' THEN next_ts END AS ended_at,
    {seconds_between("ts", "ended_at")} AS duration_s
FROM paired WHERE status = 'updating'
"""

STATUS_REPORT = """
WITH wanted AS (SELECT DISTINCT worker, unnest(['socrata', 'sms', 'ftp']) AS update_type FROM update_history)
SELECT worker, update_type, ts AS last_update, coalesce(status, 'unknown') AS status, details
FROM wanted LEFT JOIN update_history USING (worker, update_type)
QUALIFY row_number() OVER (PARTITION BY worker, update_type ORDER BY ts DESC, seq) = 1
"""

LATEST_STATUS_BY_TYPE = """
SELECT update_type, seq, run_id, worker, status, ts, details FROM update_history
QUALIFY row_number() OVER (PARTITION BY update_type ORDER BY ts DESC, seq) = 1
"""

RECENT_UPDATES = f"""
WITH {ENTRIES_CTE}
SELECT worker, row_number() OVER (PARTITION BY worker ORDER BY ts DESC, seq)::INT AS entry_no,
    seq, update_type, status, ts, {to_local_time("ts")} AS local_ts, updated, message, error
FROM entries QUALIFY entry_no <= 10
"""

HISTORY_DETAIL_FIELDS = f"""
WITH {ENTRIES_CTE},
names AS (SELECT seq, status, document, unnest(json_keys(document)) AS field_name FROM entries),
fields AS (
    SELECT *, json_extract(document, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS item FROM names
)
SELECT seq, field_name, status,
    CASE
        WHEN json_type(item) = 'VARCHAR' THEN 'string'
        WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(item), 'null'))
    END AS json_type,
    {extract_json_string("item", "$")} AS text_value,
    CASE WHEN json_type(item) = 'BOOLEAN' THEN try_cast(item AS BOOLEAN) END AS bool_value,
    CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(item AS DOUBLE) END AS number_value
FROM fields
"""

ANY_UPDATED_ROLLUP = f"""
WITH {STEPS_CTE}
SELECT CASE grouping(worker, run_id, update_type)
        WHEN 0 THEN 'step' WHEN 1 THEN 'run' WHEN 3 THEN 'worker' ELSE 'all' END AS scope,
    worker, run_id, update_type, coalesce(bool_or(any_updated), false) AS any_updated,
    count(*) AS step_count, count(*) FILTER (any_updated) AS updated_steps
FROM steps WHERE is_family GROUP BY ROLLUP (worker, run_id, update_type)
"""

RUN_RESULTS = f"""
WITH {STEPS_CTE}
SELECT worker, run_id, min(first_ts) AS started_at,
    count(*) FILTER (update_type = 'socrata' AND end_status = 'success') > 0 AS socrata,
    count(*) FILTER (update_type = 'sms' AND end_status = 'success') > 0 AS sms,
    count(*) FILTER (update_type = 'ftp' AND end_status = 'success') > 0 AS ftp,
    CASE
        WHEN bool_or(end_status = 'failed') FILTER (is_family) THEN 'failed'
        WHEN bool_or(steps.started_at IS NOT NULL AND ended_at IS NULL) FILTER (is_family) THEN 'unfinished'
        WHEN bool_or(end_status = 'success') FILTER (is_family) THEN 'success'
        ELSE 'no_update'
    END AS outcome
FROM steps GROUP BY worker, run_id
"""

STEP_DURATIONS = f"""
WITH {STEPS_CTE}
SELECT worker, run_id, update_type, started_at, ended_at, coalesce(end_status, 'unfinished') AS outcome,
    {seconds_between("started_at", "ended_at")} AS duration_s, error
FROM steps WHERE started_at IS NOT NULL OR ended_at IS NOT NULL
"""

DAILY_OUTCOMES = f"""
WITH {STEPS_CTE}
SELECT {to_local_time("started_at")}::DATE AS local_date, update_type, count(*) AS started,
    count(*) FILTER (end_status = 'success') AS succeeded, count(*) FILTER (end_status = 'no_update') AS unchanged,
    count(*) FILTER (end_status = 'failed') AS failed, count(*) FILTER (end_status IS NULL) AS unfinished,
    count(DISTINCT worker) AS workers, avg({seconds_between("started_at", "ended_at")}) AS mean_duration_s
FROM steps WHERE is_family AND started_at IS NOT NULL GROUP BY ALL
"""

FAILURE_STREAKS = f"""
WITH {STEPS_CTE},
spells AS (
    SELECT *, count(*) FILTER (end_status <> 'failed') OVER log AS spell, lead(ended_at) OVER log AS next_end
    FROM ends WINDOW log AS (PARTITION BY worker, update_type ORDER BY ended_at, end_seq)
)
SELECT worker, update_type, first(end_seq ORDER BY ended_at, end_seq) AS first_seq,
    min(ended_at) AS first_failed_at, max(ended_at) AS last_failed_at, count(*) AS failures,
    last(error ORDER BY ended_at, end_seq) AS last_error, last(next_end ORDER BY ended_at, end_seq) AS recovered_at
FROM spells WHERE end_status = 'failed' GROUP BY worker, update_type, spell HAVING count(*) >= 2
"""

FAILURE_REASONS = f"""
WITH {ENTRIES_CTE},
failed AS (
    SELECT DISTINCT run_id, worker, update_type, ts, details,
        coalesce(nullif(split_part(error, chr(10), 1), ''), '(none)') AS reason
    FROM entries WHERE status = 'failed'
)
SELECT update_type, reason, count(*) AS failures, count(DISTINCT worker) AS workers, max(ts) AS last_seen,
    row_number() OVER (PARTITION BY update_type ORDER BY count(*) DESC, reason)::INT AS place
FROM failed GROUP BY update_type, reason
"""

MISSED_NIGHTLY_RUNS = """
WITH workers AS (SELECT worker, min(ts) AS since, max(max(ts)) OVER () AS log_end FROM update_history GROUP BY worker),
days AS (
    SELECT *, unnest(generate_series(since::DATE - 2, log_end::DATE, INTERVAL 1 DAY))::DATE AS local_date FROM workers
),
due AS (SELECT *, timezone('UTC', timezone('America/Los_Angeles', local_date + TIME '22:00')) AS due_at FROM days),
starts AS (SELECT worker, ts FROM update_history WHERE status = 'updating')
SELECT worker, local_date, due_at,
    (SELECT max(ts) FROM starts s WHERE s.worker = due.worker AND ts < due_at) AS previous_start
FROM due
WHERE due_at BETWEEN since AND log_end - INTERVAL 1 HOUR AND NOT EXISTS (
    FROM starts s WHERE s.worker = due.worker AND ts >= due_at AND ts < due_at + INTERVAL 1 HOUR)
"""

CRASH_RECOVERY = f"""
WITH {STEPS_CTE},
runs AS (
    SELECT worker, run_id, min(first_ts) AS began, max(last_ts) AS last_ts,
        bool_or(started_at IS NOT NULL AND ended_at IS NULL) AS broken,
        row_number() OVER (PARTITION BY worker ORDER BY min(first_ts), run_id) AS n,
        count(*) OVER (PARTITION BY worker) AS total
    FROM steps GROUP BY worker, run_id
)
SELECT b.worker, b.run_id, b.began AS started_at, r.run_id AS recovery_run_id,
    coalesce(r.n - b.n, b.total - b.n + 1) AS broken_in_row, {seconds_between("b.began", "r.last_ts")} AS recovery_s
FROM (FROM runs WHERE broken) b ASOF LEFT JOIN (FROM runs WHERE NOT broken) r ON b.worker = r.worker AND b.n < r.n
"""

HISTORY_EXPORT = f"""
WITH {ENTRIES_CTE}
SELECT worker, row_number() OVER (PARTITION BY worker ORDER BY seq) - 1 AS entry_no, update_type, status,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text,
    CASE WHEN json_type(document) = 'OBJECT' THEN len(json_keys(document))::INT END AS detail_fields,
    updated, message, error
FROM entries
"""
