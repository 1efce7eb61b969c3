WITH g AS (SELECT DISTINCT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL),
caps AS (SELECT account_id, min(strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S')) AS first_cap FROM library_snapshots GROUP BY account_id),
f AS (SELECT account_id, appid, min(captured_at) AS first_seen, (array_agg(playtime_forever ORDER BY captured_at, playtime_forever IS NULL, playtime_forever DESC))[1] AS start FROM g GROUP BY ALL),
acq AS (SELECT f.* FROM f JOIN caps USING (account_id) WHERE f.first_seen > caps.first_cap),
lat AS (SELECT acq.account_id, acq.appid, (array_agg(g.playtime_forever ORDER BY g.captured_at DESC, g.playtime_forever IS NULL, g.playtime_forever DESC))[1] AS later
        FROM acq JOIN g ON g.account_id = acq.account_id AND g.appid = acq.appid
        AND g.captured_at >= acq.first_seen AND g.captured_at <= acq.first_seen + INTERVAL 14 DAY GROUP BY ALL)
SELECT acq.appid, count(*) AS acquisitions, count(CASE WHEN later > start THEN 1 END) AS engaged,
  CAST(coalesce(sum(later - start), 0) AS BIGINT) AS minutes_14d
FROM acq LEFT JOIN lat USING (account_id, appid) GROUP BY acq.appid
