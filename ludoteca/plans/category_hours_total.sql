WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at)), cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
lab AS (SELECT DISTINCT steam_appid, trim(g.description) AS category FROM cd, unnest(cd.data.categories) AS t(g) WHERE g.description IS NOT NULL)
SELECT category, count(DISTINCT appid) AS games, count(DISTINCT account_id) AS owners, round((sum(coalesce(playtime_forever,0))) / 60.0, 2) AS hours
FROM cur JOIN lab ON lab.steam_appid = cur.appid GROUP BY category
