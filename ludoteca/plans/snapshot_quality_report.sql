SELECT snapshot_file, landed_at, any_value(account_id) AS account_id, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at,
  CAST(epoch(landed_at) - epoch(strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S')) AS BIGINT) AS delay_seconds, count(*) AS rows, count(DISTINCT appid) AS distinct_games,
  count(*) - count(appid) AS null_appid, count(*) - count(playtime_forever) AS null_playtime,
  count(*) - count(rtime_last_played) AS null_last_played, bool_or(playtime_deck_forever IS NOT NULL) AS has_deck,
  (count(*) = count(appid) AND count(*) = count(playtime_forever) AND count(*) = count(rtime_last_played) AND count(*) = count(DISTINCT appid)) AS ok
FROM library_snapshots GROUP BY snapshot_file, landed_at
