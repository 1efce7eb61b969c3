WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at))
SELECT appid, count(DISTINCT account_id) AS owners,
  round((sum(coalesce(playtime_windows_forever,0))) / 60.0, 2) AS windows_hours, round((sum(coalesce(playtime_mac_forever,0))) / 60.0, 2) AS mac_hours,
  round((sum(coalesce(playtime_linux_forever,0))) / 60.0, 2) AS linux_hours, round((sum(coalesce(playtime_deck_forever,0))) / 60.0, 2) AS deck_hours
FROM cur WHERE appid IS NOT NULL GROUP BY appid
