"""DuckDB SQL equivalents of the listing reports."""

# `files`: the listed files of monthly feeds. `age` ranks eligible files per feed and side, with 1 as the latest.
FILES_CTE = r"""
tokens AS (
    SELECT DISTINCT feed, family, side, file_name, size_bytes,
        CASE family
            WHEN 'ftp' THEN nullif(regexp_extract(file_name, '_([0-9]{4}[A-Za-z]{3})', 1), '')
            ELSE string_split(string_split(file_name, '_')[-1], '.')[1]
        END AS token
    FROM file_manifest JOIN feeds USING (feed)
    WHERE family IN ('ftp', 'sms')
),
named AS (
    SELECT *,
        CASE WHEN regexp_full_match(token, '[0-9]{4}[A-Za-z]{3}') AND token NOT LIKE '0000%'
            THEN try_strptime(token, '%Y%b')::DATE END AS period,
        CASE side
            WHEN 'remote' THEN regexp_matches(file_name, '^' || regexp_escape(feed) || '_[0-9]{4}[A-Za-z]{3}\.zip')
            ELSE suffix(file_name, '.zip') AND (family = 'sms' OR prefix(file_name, feed || '_'))
        END AS eligible
    FROM tokens
),
files AS (
    SELECT *, CASE WHEN eligible THEN
        row_number() OVER (PARTITION BY feed, side, eligible ORDER BY period DESC NULLS LAST, file_name) END AS age
    FROM named
)"""

AVAILABLE_ARCHIVES_CTE = "offers AS (SELECT feed, file_name FROM archives WHERE http_status = 200 AND hex(body) LIKE '504B%')"

FILE_NAME_MONTHS = f"""
WITH {FILES_CTE}
SELECT feed, side, file_name, token, period, strftime(period, '%Y%b') AS period_text, eligible FROM files
"""

NEWEST_FILES = f"""
WITH {FILES_CTE}
SELECT feed, side, file_name, period, size_bytes,
    count(*) OVER listing AS eligible_files,
    max(file_name) OVER listing <> file_name AS alphabetical_differs
FROM files WHERE eligible
WINDOW listing AS (PARTITION BY feed, side)
QUALIFY age = 1
"""

CANDIDATE_MONTH_PROBES = f"""
WITH {AVAILABLE_ARCHIVES_CTE},
days AS (
    SELECT feed, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS check_date
    FROM feeds WHERE family = 'sms'
),
probes AS (SELECT feed, check_date, check_date + unnest([-60, -30, 0, 30, 60]) AS probed FROM days)
SELECT p.feed, check_date,
    count(DISTINCT strftime(probed, '%Y%b'))::INT AS candidates,
    count(DISTINCT o.file_name)::INT AS on_offer,
    arg_max(o.file_name, probed) AS chosen_file
FROM probes p LEFT JOIN offers o ON o.feed = p.feed AND o.file_name = p.feed || strftime(probed, '_%Y%b.zip')
GROUP BY ALL
"""

RETENTION_LIST = f"""
WITH {FILES_CTE}
SELECT f.feed, f.file_name, f.period, f.size_bytes,
    if(f.eligible, 'superseded', 'stray') AS reason, kept.file_name AS kept_file
FROM files f JOIN files kept USING (feed, side)
WHERE side = 'local' AND kept.age = 1 AND f.file_name <> kept.file_name
    AND (f.family = 'ftp' OR suffix(f.file_name, '.zip'))
"""

MIRROR_RECONCILIATION = f"""
WITH {FILES_CTE}
SELECT feed, file_name, r.size_bytes AS remote_bytes, l.size_bytes AS local_bytes,
    CASE
        WHEN l.side IS NULL THEN 'remote_only'
        WHEN r.side IS NULL THEN 'local_only'
        WHEN l.size_bytes IS NULL OR r.size_bytes IS NULL THEN 'size_unknown'
        WHEN l.size_bytes < r.size_bytes THEN 'cut_short'
        WHEN l.size_bytes > r.size_bytes THEN 'oversize'
        ELSE 'same_size'
    END AS state,
    CASE WHEN l.size_bytes < r.size_bytes THEN r.size_bytes - l.size_bytes END AS missing_bytes
FROM (FROM files WHERE family = 'ftp' AND side = 'remote') r
FULL JOIN (FROM files WHERE family = 'ftp' AND side = 'local') l USING (feed, file_name)
"""

MISSING_MONTHS = f"""
WITH {FILES_CTE},
published AS (
    SELECT DISTINCT feed, period FROM files WHERE family = 'ftp' AND side = 'remote' AND eligible AND period IS NOT NULL
),
months AS (
    SELECT feed, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM published GROUP BY feed
)
SELECT feed, period,
    (SELECT max(p.period) FROM published p WHERE p.feed = m.feed AND p.period < m.period) AS previous_period,
    (SELECT min(p.period) FROM published p WHERE p.feed = m.feed AND p.period > m.period) AS next_period
FROM (FROM months EXCEPT FROM published) m
"""

CATALOGUE_AUDIT = """
SELECT feed, family,
    coalesce(p.n, 0) AS polls, coalesce(c.n, 0) AS commits, coalesce(s.n, 0) AS snapshots,
    coalesce(f.n, 0) AS files, coalesce(a.n, 0) AS archives, coalesce(d.n, 0) AS downloads,
    CASE
        WHEN family IS NULL THEN 'uncatalogued'
        WHEN coalesce(p.n, c.n, s.n, f.n, a.n, d.n) IS NULL THEN 'unused'
        ELSE 'in_use'
    END AS state
FROM feeds
FULL JOIN (SELECT feed, count(DISTINCT poll_id) AS n FROM feed_metadata GROUP BY feed) p USING (feed)
FULL JOIN (SELECT feed, count(*) AS n FROM feed_state GROUP BY feed) c USING (feed)
FULL JOIN (SELECT feed, count(DISTINCT version_ts) AS n FROM csv_snapshots GROUP BY feed) s USING (feed)
FULL JOIN (SELECT feed, count(DISTINCT (side, file_name)) AS n FROM file_manifest GROUP BY feed) f USING (feed)
FULL JOIN (SELECT feed, count(DISTINCT file_name) AS n FROM archives GROUP BY feed) a USING (feed)
FULL JOIN (SELECT feed, count(DISTINCT run_id) AS n FROM progress GROUP BY feed) d USING (feed)
"""
