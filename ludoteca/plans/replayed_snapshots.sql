WITH r AS (SELECT snapshot_file, landed_at, account_id, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever,
  playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected, playtime_2weeks, count(*) AS c FROM library_snapshots GROUP BY ALL),
d AS (SELECT snapshot_file, landed_at, sum(c) AS n_rows, count(*) AS n_distinct FROM r GROUP BY ALL),
f AS (SELECT snapshot_file, count(*) AS fd FROM (SELECT DISTINCT snapshot_file, account_id, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever,
  playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected, playtime_2weeks FROM library_snapshots) GROUP BY ALL)
SELECT d.snapshot_file, count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  CAST(sum(n_rows) - any_value(fd) AS BIGINT) AS repeated_rows, bool_and(n_distinct = fd) AS identical
FROM d JOIN f USING (snapshot_file) GROUP BY d.snapshot_file HAVING count(*) > 1 OR bool_or(n_rows > n_distinct)
