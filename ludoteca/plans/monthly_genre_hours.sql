WITH g AS (SELECT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, max(playtime_forever) AS playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL AND playtime_forever IS NOT NULL GROUP BY ALL),
c AS (SELECT account_id, appid, captured_at, playtime_forever AS minutes,
        lag(captured_at) OVER w AS prev_captured_at, lag(playtime_forever) OVER w AS prev_minutes
      FROM g WHERE playtime_forever IS NOT NULL
      WINDOW w AS (PARTITION BY account_id, appid ORDER BY captured_at)),
deltas AS (SELECT account_id, appid, captured_at, prev_captured_at, prev_minutes, minutes,
        minutes - prev_minutes AS minutes_delta FROM c
        WHERE prev_captured_at IS NOT NULL AND minutes <> prev_minutes),
cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
lab AS (SELECT DISTINCT steam_appid, trim(g.description) AS genre FROM cd, unnest(cd.data.genres) AS t(g) WHERE g.description IS NOT NULL)
SELECT date_trunc('month', captured_at)::DATE AS month, genre, round(sum(minutes_delta) / 60.0, 2) AS hours_gained,
  count(DISTINCT account_id) AS players, count(DISTINCT appid) AS games
FROM deltas JOIN lab ON lab.steam_appid = deltas.appid WHERE minutes_delta > 0 GROUP BY ALL
