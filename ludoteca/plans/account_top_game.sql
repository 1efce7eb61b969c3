WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at)),
r AS (SELECT * FROM cur WHERE appid IS NOT NULL AND playtime_forever IS NOT NULL),
a AS (SELECT account_id, arg_max(appid, (playtime_forever, -appid)) AS appid, max(playtime_forever) AS m, sum(playtime_forever) AS total FROM r GROUP BY account_id)
SELECT account_id, appid, round((m) / 60.0, 2) AS hours, round((total) / 60.0, 2) AS total_hours, round(100.0 * m / total, 2) AS share_pct
FROM a WHERE m > 0
