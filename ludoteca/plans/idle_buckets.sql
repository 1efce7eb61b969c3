WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at)),
p AS (SELECT account_id, playtime_forever,
        date_diff('day', CAST(to_timestamp(rtime_last_played) AT TIME ZONE 'UTC' AS DATE), DATE '2026-03-01') AS idle
      FROM cur WHERE playtime_forever > 0 AND rtime_last_played > 0)
SELECT account_id, CASE WHEN idle <= 7 THEN '0-7' WHEN idle <= 30 THEN '8-30' WHEN idle <= 90 THEN '31-90'
  WHEN idle <= 365 THEN '91-365' ELSE '366+' END AS bucket, count(*) AS games, round((sum(playtime_forever)) / 60.0, 2) AS hours
FROM p GROUP BY ALL
