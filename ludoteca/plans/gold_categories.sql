WITH r AS (SELECT DISTINCT account_id, snapshot_file, landed_at, CAST(appid AS VARCHAR) AS appid, CAST(playtime_forever AS VARCHAR) AS playtime_forever, CAST(playtime_windows_forever AS VARCHAR) AS playtime_windows_forever, CAST(playtime_mac_forever AS VARCHAR) AS playtime_mac_forever, CAST(playtime_linux_forever AS VARCHAR) AS playtime_linux_forever, CAST(playtime_deck_forever AS VARCHAR) AS playtime_deck_forever, CAST(rtime_last_played AS VARCHAR) AS rtime_last_played, CAST(playtime_disconnected AS VARCHAR) AS playtime_disconnected FROM library_snapshots),
rk AS (SELECT *, rank() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY landed_at, snapshot_file) AS k
       FROM r WHERE account_id IS NOT NULL AND appid IS NOT NULL AND rtime_last_played IS NOT NULL),
bronze AS (SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM rk WHERE k = 1
           UNION ALL SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM r WHERE account_id IS NULL OR appid IS NULL OR rtime_last_played IS NULL),
silver AS (SELECT account_id, TRY_CAST(appid AS INTEGER) AS appid, round(TRY_CAST(playtime_forever AS BIGINT) / 60.0, 2) AS playtime_forever,
           to_timestamp(TRY_CAST(rtime_last_played AS BIGINT)) AS rtime_last_played FROM bronze),
p AS (SELECT DISTINCT account_id, appid, playtime_forever, rtime_last_played FROM silver WHERE playtime_forever > 0 AND appid IS NOT NULL),
mx AS (SELECT account_id, appid, max(rtime_last_played) AS m FROM p GROUP BY ALL),
kept AS (SELECT p.* FROM p JOIN mx ON p.account_id = mx.account_id AND p.appid = mx.appid AND p.rtime_last_played = mx.m),
tot AS (SELECT account_id, sum(CAST(playtime_forever AS DECIMAL(20,2))) AS t FROM kept GROUP BY ALL),
gp AS (SELECT kept.*, CAST(date_diff('day', CAST(timezone('UTC', rtime_last_played) AS DATE), DATE '2026-03-01') AS INTEGER) AS time_without_play,
       CAST(round(CAST(playtime_forever AS DECIMAL(20,2)) * 100 / t, 2) AS DOUBLE) AS proporcao_tempo FROM kept JOIN tot USING (account_id)), cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
tags AS (SELECT CAST(steam_appid AS INTEGER) AS steam_appid, TRY_CAST(trim(CAST(t.x.id AS VARCHAR)) AS INTEGER) AS id_categories, trim(t.x.description) AS description_categories
         FROM cd, unnest(coalesce(nullif(cd.data.categories, []), [NULL::STRUCT(id BIGINT, description VARCHAR)])) AS t(x)),
mem AS (SELECT DISTINCT silver.account_id, silver.appid, tags.id_categories, tags.description_categories FROM silver LEFT JOIN tags ON tags.steam_appid = silver.appid),
pg AS (SELECT account_id, appid, sum(CAST(playtime_forever AS DECIMAL(20,2))) AS pt, count(*) AS n FROM gp GROUP BY ALL),
j AS (SELECT mem.*, pg.pt, pg.n FROM mem LEFT JOIN pg USING (account_id, appid))
SELECT account_id, description_categories AS categories, count(appid) AS qtd_games, CAST(round(sum(pt), 2) AS DOUBLE) AS playtime_total,
  list_sort(flatten(list(CASE WHEN appid IS NOT NULL THEN [appid for _ in range(CAST(coalesce(n, 1) AS BIGINT))] END))) AS appids
FROM j GROUP BY account_id, description_categories HAVING count(appid) > 0
