WITH cand AS (SELECT *, CAST(regexp_extract(path, '^inbound/playtime/(\d+)/[^/]+\.json$', 1) AS BIGINT) AS acc
   FROM landing_files WHERE regexp_full_match(path, 'inbound/playtime/\d+/[^/]+\.json')),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acc ORDER BY modified_at DESC, path DESC) AS rn FROM cand) WHERE rn = 1 AND size_bytes > 0)
SELECT DISTINCT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever,
  playtime_deck_forever, rtime_last_played, playtime_disconnected, playtime_2weeks
FROM library_snapshots WHERE snapshot_file IN (SELECT path FROM n)
