WITH g AS (SELECT DISTINCT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL),
caps AS (SELECT account_id, captured_at, lag(captured_at) OVER (PARTITION BY account_id ORDER BY captured_at) AS prev_capture
         FROM (SELECT DISTINCT account_id, captured_at FROM g UNION SELECT DISTINCT account_id, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') FROM library_snapshots)),
f AS (SELECT account_id, appid, min(captured_at) AS first_seen, (array_agg(playtime_forever ORDER BY captured_at, playtime_forever IS NULL, playtime_forever))[1] AS minutes FROM g GROUP BY ALL)
SELECT f.account_id, f.appid, f.first_seen, caps.prev_capture, f.minutes
FROM f JOIN caps ON caps.account_id = f.account_id AND caps.captured_at = f.first_seen
WHERE caps.prev_capture IS NOT NULL
