WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at)), cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1), q AS (SELECT currency, CAST(timezone('UTC', quoted_at) AS DATE) AS day, quoted_at, quote_id, status, bid FROM rate_quotes),
dr AS (SELECT currency, day, CASE WHEN status = 200 AND regexp_full_match(bid, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(bid) AS DOUBLE) END AS rate
       FROM (SELECT *, row_number() OVER (PARTITION BY currency, day ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1),
r AS (SELECT currency, rate FROM dr WHERE day = DATE '2026-02-28'),
pr AS (SELECT cd.steam_appid AS appid, cd.data.is_free AS is_free,
   CAST(cd.data.price_overview.final AS DECIMAL(38,10)) / 100 * CAST(coalesce(r.rate, 1.0) AS DECIMAL(38,10)) AS price_brl
   FROM cd LEFT JOIN r ON r.currency = cd.data.price_overview.currency),
o AS (SELECT DISTINCT account_id, appid FROM cur WHERE appid IS NOT NULL)
SELECT account_id, count(DISTINCT o.appid) AS games, count(DISTINCT CASE WHEN price_brl IS NOT NULL THEN o.appid END) AS priced_games,
  count(DISTINCT CASE WHEN is_free THEN o.appid END) AS free_games, coalesce(CAST(round(sum(price_brl), 2) AS DOUBLE), 0.0) AS value_brl
FROM o LEFT JOIN pr USING (appid) GROUP BY account_id
