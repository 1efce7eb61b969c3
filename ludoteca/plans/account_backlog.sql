WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at))
SELECT account_id, max(captured_at) AS captured_at, count(DISTINCT appid) AS owned,
  count(DISTINCT CASE WHEN playtime_forever = 0 THEN appid END) AS never_played,
  count(DISTINCT CASE WHEN playtime_forever > 0 THEN appid END) AS played,
  round(100.0 * count(DISTINCT CASE WHEN playtime_forever = 0 THEN appid END) / nullif(count(DISTINCT appid), 0), 2) AS backlog_pct
FROM cur GROUP BY account_id
