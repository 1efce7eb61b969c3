WITH g AS (SELECT DISTINCT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL),
latest AS (SELECT account_id, max(strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S')) AS latest FROM library_snapshots GROUP BY account_id),
l AS (SELECT account_id, appid, max(captured_at) AS last_seen, (array_agg(playtime_forever ORDER BY captured_at DESC, playtime_forever IS NULL, playtime_forever DESC))[1] AS minutes_at_last_seen FROM g GROUP BY ALL)
SELECT l.* FROM l JOIN latest USING (account_id) WHERE last_seen < latest
