WITH r AS (SELECT DISTINCT account_id, snapshot_file, landed_at, CAST(appid AS VARCHAR) AS appid, CAST(playtime_forever AS VARCHAR) AS playtime_forever, CAST(playtime_windows_forever AS VARCHAR) AS playtime_windows_forever, CAST(playtime_mac_forever AS VARCHAR) AS playtime_mac_forever, CAST(playtime_linux_forever AS VARCHAR) AS playtime_linux_forever, CAST(playtime_deck_forever AS VARCHAR) AS playtime_deck_forever, CAST(rtime_last_played AS VARCHAR) AS rtime_last_played, CAST(playtime_disconnected AS VARCHAR) AS playtime_disconnected FROM library_snapshots),
rk AS (SELECT *, rank() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY landed_at, snapshot_file) AS k
       FROM r WHERE account_id IS NOT NULL AND appid IS NOT NULL AND rtime_last_played IS NOT NULL),
bronze AS (SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM rk WHERE k = 1
           UNION ALL SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM r WHERE account_id IS NULL OR appid IS NULL OR rtime_last_played IS NULL),
silver AS (SELECT account_id, TRY_CAST(appid AS INTEGER) AS appid, round(TRY_CAST(playtime_forever AS BIGINT) / 60.0, 2) AS playtime_forever,
           to_timestamp(TRY_CAST(rtime_last_played AS BIGINT)) AS rtime_last_played FROM bronze) SELECT * FROM silver
