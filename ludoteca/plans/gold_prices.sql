WITH r AS (SELECT DISTINCT account_id, snapshot_file, landed_at, CAST(appid AS VARCHAR) AS appid, CAST(playtime_forever AS VARCHAR) AS playtime_forever, CAST(playtime_windows_forever AS VARCHAR) AS playtime_windows_forever, CAST(playtime_mac_forever AS VARCHAR) AS playtime_mac_forever, CAST(playtime_linux_forever AS VARCHAR) AS playtime_linux_forever, CAST(playtime_deck_forever AS VARCHAR) AS playtime_deck_forever, CAST(rtime_last_played AS VARCHAR) AS rtime_last_played, CAST(playtime_disconnected AS VARCHAR) AS playtime_disconnected FROM library_snapshots),
rk AS (SELECT *, rank() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY landed_at, snapshot_file) AS k
       FROM r WHERE account_id IS NOT NULL AND appid IS NOT NULL AND rtime_last_played IS NOT NULL),
bronze AS (SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM rk WHERE k = 1
           UNION ALL SELECT account_id, snapshot_file, appid, playtime_forever, playtime_windows_forever, playtime_mac_forever, playtime_linux_forever, playtime_deck_forever, rtime_last_played, playtime_disconnected FROM r WHERE account_id IS NULL OR appid IS NULL OR rtime_last_played IS NULL),
silver AS (SELECT account_id, TRY_CAST(appid AS INTEGER) AS appid, round(TRY_CAST(playtime_forever AS BIGINT) / 60.0, 2) AS playtime_forever,
           to_timestamp(TRY_CAST(rtime_last_played AS BIGINT)) AS rtime_last_played FROM bronze), cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
q AS (SELECT currency, CAST(timezone('UTC', quoted_at) AS DATE) AS day, quoted_at, quote_id, status, bid FROM rate_quotes),
dr AS (SELECT currency, day, CASE WHEN status = 200 AND regexp_full_match(bid, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(bid) AS DOUBLE) END AS rate
       FROM (SELECT *, row_number() OVER (PARTITION BY currency, day ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1),
rates AS (SELECT c AS Currency, coalesce((SELECT rate FROM dr WHERE dr.currency = c AND dr.day = DATE '2026-02-28'), 1.0) AS Rate
          FROM (SELECT DISTINCT cd.data.price_overview.currency AS c FROM cd WHERE steam_appid IN (SELECT appid FROM library_snapshots)
          AND cd.data.price_overview.currency IS NOT NULL AND cd.data.price_overview.currency <> '-') UNION ALL SELECT '-', 1.0),
det AS (SELECT CAST(steam_appid AS INTEGER) AS steam_appid, cd.data.is_free AS is_free, coalesce(cd.data.price_overview.currency, '-') AS Currency,
        CASE WHEN cd.data.price_overview IS NULL THEN 0.0 ELSE coalesce(TRY_CAST(nullif(replace(regexp_replace(cd.data.price_overview.final_formatted, '[^0-9,.\-]', '', 'g'), ',', '.'), '') AS DOUBLE), 0.0) END AS Price FROM cd),
p AS (SELECT DISTINCT silver.appid, det.Currency, det.Price, det.is_free FROM silver LEFT JOIN det ON det.steam_appid = silver.appid)
SELECT p.Currency, p.appid, p.Price, CASE WHEN p.Price = 0 THEN true ELSE p.is_free END AS is_free, rates.Rate,
  CASE WHEN p.is_free THEN 0.0 ELSE CAST(round(CAST(p.Price AS DECIMAL(38,10)) * CAST(rates.Rate AS DECIMAL(38,10)), 2) AS DOUBLE) END AS PriceBRL
FROM p LEFT JOIN rates ON rates.Currency = p.Currency
